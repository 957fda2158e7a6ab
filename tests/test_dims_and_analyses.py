"""Dimensions and season analyses on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import raw, table
from playmarts.operators.dims import dim_player, dim_team
from playmarts.operators.staging import stg_rosters
from playmarts.plans.refresh import mart_schemas
from playmarts.sources.raw import current_season_on, seasons_through


@pytest.fixture(scope="module")
def schemas(spark):
    return mart_schemas(spark)


def team_game(team, game, week, plays, total_epa, success_rate, season=2024, season_type="REG"):
    return {"team": team, "game_id": game, "season": season, "week": week, "season_type": season_type,
            "plays": plays, "total_epa": total_epa, "success_rate": success_rate}


def player_game(pid, team, game, pass_attempts=None, sacks=None, completions=None, passing_epa=None,
                cpoe=None, name=None, season=2024, week=1, carries=None):
    return {"player_id": pid, "player_name": name or pid, "team": team, "game_id": game,
            "season": season, "week": week, "season_type": "REG", "pass_attempts": pass_attempts,
            "sacks": sacks, "completions": completions, "passing_epa": passing_epa, "cpoe": cpoe,
            "carries": carries}


def test_latest_roster_row(spark):
    rows = [
        {"gsis_id": "P", "season": 2023, "week": 18, "team": "AAA", "full_name": "old"},
        {"gsis_id": "P", "season": 2024, "week": None, "team": "AAA", "full_name": "no week"},
        {"gsis_id": "P", "season": 2024, "week": 5, "team": "CCC", "full_name": "ccc"},
        {"gsis_id": "P", "season": 2024, "week": 5, "team": "BBB", "full_name": "bbb ", "birth_date": "1999-02-03"},
        {"gsis_id": None, "season": 2025, "week": 1, "team": "AAA", "full_name": "nobody"},
        {"gsis_id": "Q", "season": 2020, "week": None, "team": "AAA", "full_name": "only", "college": None},
    ]
    out = {r["player_id"]: r for r in dim_player(stg_rosters(raw(spark, "rosters", rows))).collect()}
    assert set(out) == {"P", "Q"}
    assert out["P"]["player_name"] == "bbb " and out["P"]["birth_date"] == dt.date(1999, 2, 3)
    assert out["Q"]["player_name"] == "only" and out["Q"]["college"] is None


def test_team_union(spark, schemas):
    fpg = table(spark, schemas["fct_player_game"], [player_game("A", "AAA", "G"), player_game("B", None, "G")])
    ftg = table(spark, schemas["fct_team_game"], [team_game("AAA", "G", 1, 1, 0.0, 0.0),
                                                  team_game("BBB", "G", 1, 1, 0.0, 0.0)])
    assert sorted(r["team"] for r in dim_team(fpg, ftg).collect()) == ["AAA", "BBB"]


def qb_inputs(spark, schemas, player_rows, team_games):
    fpg = table(spark, schemas["fct_player_game"], player_rows)
    ftg = table(spark, schemas["fct_team_game"], [
        team_game(t, f"G{i}", i, 50, 0.0, 0.5) for t, n in team_games.items() for i in range(1, n + 1)])
    return fpg, ftg


def test_season_rollover():
    assert current_season_on(dt.date(2026, 9, 9)) == 2025
    assert current_season_on(dt.date(2026, 9, 10)) == 2026
    assert seasons_through(dt.date(2026, 9, 10))[-1] == 2026
    assert seasons_through(dt.date(2013, 1, 1)) == []


def test_season_window_frame(spark):
    from pyspark.sql import functions as F
    from playmarts.sources.raw import season_window
    for as_of, last in [("2026-09-09", 2025), ("2026-09-10", 2026)]:
        frame = spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
        seasons = [r["season"] for r in season_window(frame).collect()]
        assert seasons[0] == 2014 and seasons[-1] == last
    early = spark.range(1).select(F.lit("2010-01-01").cast("date").alias("as_of"))
    assert season_window(early).count() == 0
