"""The two facts on a hand-worked game, and the fused player fact against its join form."""

from __future__ import annotations

import pytest

from builders import raw
from conftest import duck_over
from frames import assert_same_rows
from playmarts.operators.facts import (
    FCT_PLAYER_GAME_SQL,
    fct_player_game,
    fct_player_game_by_joins,
    fct_team_game,
)
from playmarts.operators.staging import stg_pbp


def play(n, posteam, play_type, passer=None, rusher=None, receiver=None, gain=None, air=None,
         epa=None, success=None, cpoe=None, **flags):
    base = {
        "game_id": "G1", "play_id": n, "season": 2024, "week": 1, "season_type": "REG",
        "posteam": posteam, "defteam": {"AAA": "BBB", "BBB": "AAA"}.get(posteam),
        "home_team": "AAA", "away_team": "BBB", "play_type": play_type,
        "passer_player_id": passer, "passer_player_name": passer and passer.lower(),
        "rusher_player_id": rusher, "rusher_player_name": rusher and rusher.lower(),
        "receiver_player_id": receiver, "receiver_player_name": receiver and receiver.lower(),
        "yards_gained": gain, "air_yards": air, "epa": epa, "success": success, "cpoe": cpoe,
    }
    if play_type is not None:
        is_pass = play_type == "pass"
        base.update({
            "pass_attempt": int(is_pass), "rush_attempt": int(play_type == "run"),
            "complete_pass": 0, "interception": 0, "sack": 0, "pass_touchdown": 0,
            "rush_touchdown": 0, "touchdown": 0, "first_down": 0, "fumble_lost": 0,
            "two_point_attempt": 0,
        })
    base.update(flags)
    return base


@pytest.fixture(scope="module")
def one_game(spark):
    rows = [
        play(1, "AAA", "pass", passer="QB", receiver="WR", gain=20, air=12, epa=1.5, success=1, cpoe=30.0,
             complete_pass=1, first_down=1, passing_yards=20, receiving_yards=20),
        play(2, "AAA", "pass", passer="QB", receiver="WR", gain=0, air=8, epa=-0.5, success=0, cpoe=-50.0,
             two_point_attempt=None),
        play(3, "AAA", "pass", passer="QB", gain=-7, epa=-1.0, success=0, sack=1),
        play(4, "AAA", "run", rusher="QB", gain=5, epa=2.0, success=1, rush_touchdown=1, touchdown=1,
             first_down=1, rushing_yards=5),
        play(5, "AAA", "pass", passer="QB", receiver="WR", gain=2, epa=1.0, success=1, complete_pass=1,
             two_point_attempt=1, passing_yards=2, receiving_yards=2),
        play(6, "AAA", "run", rusher="WR", gain=3, epa=-4.0, success=0, fumble_lost=1,
             fumbled_1_team="AAA", rushing_yards=3),
        play(7, "AAA", "pass", passer="QB", receiver="TE", gain=0, air=15, epa=-0.25, success=0, cpoe=-40.0,
             interception=1, fumble_lost=1, fumbled_1_team="BBB"),
        play(8, "AAA", "punt", gain=0, epa=3.0, success=1, fumble_lost=1, fumbled_1_team="BBB"),
        play(9, None, None),
        play(10, "BBB", "run", rusher="RB", gain=4, rushing_yards=4),
    ]
    return stg_pbp(raw(spark, "pbp", rows))


def test_team_game(one_game):
    rows = {r["team"]: r for r in fct_team_game(one_game).collect()}
    a = rows["AAA"]
    assert (a["plays"], a["total_yards"], a["pass_attempts"], a["passing_yards"], a["rush_attempts"]) == (6, 21, 4, 20, 2)
    assert (a["turnovers"], a["touchdowns"], a["first_downs"]) == (2, 1, 2)
    assert a["total_epa"] == pytest.approx(-2.25)
    assert a["epa_per_play"] == pytest.approx(-0.375)
    assert a["pass_epa"] == pytest.approx(-0.25)
    assert a["rush_epa"] == pytest.approx(-2.0)
    assert a["success_rate"] == pytest.approx(1 / 3)
    b = rows["BBB"]
    assert (b["plays"], b["total_yards"], b["pass_attempts"], b["rush_attempts"], b["turnovers"]) == (1, 4, 0, 1, 0)
    assert b["passing_yards"] is None and b["total_epa"] is None and b["epa_per_play"] is None
    assert b["pass_epa"] is None and b["rush_epa"] is None and b["success_rate"] is None
    assert set(rows) == {"AAA", "BBB"}


def test_player_game(one_game):
    rows = {r["player_id"]: r for r in fct_player_game(one_game).collect()}
    assert set(rows) == {"QB", "WR", "TE", "RB"}
    qb = rows["QB"]
    assert (qb["pass_attempts"], qb["completions"], qb["sacks"], qb["air_yards"]) == (4, 1, 1, 35)
    assert qb["cpoe"] == pytest.approx(-20.0)
    assert qb["passing_epa"] == pytest.approx(-0.25)
    assert (qb["carries"], qb["rushing_epa"]) == (1, pytest.approx(2.0))
    assert qb["targets"] is None and qb["receptions"] is None and qb["receiving_epa"] is None
    wr = rows["WR"]
    assert wr["pass_attempts"] is None and wr["cpoe"] is None and wr["passing_epa"] is None
    assert (wr["carries"], wr["rushing_epa"]) == (1, pytest.approx(-4.0))
    assert (wr["targets"], wr["receptions"], wr["receiving_yards"]) == (2, 1, 20)
    assert wr["receiving_epa"] == pytest.approx(1.0)
    te = rows["TE"]
    assert (te["targets"], te["receptions"], te["receiving_yards"]) == (1, 0, None)
    assert te["receiving_epa"] == pytest.approx(-0.25)
    assert te["carries"] is None and te["pass_attempts"] is None
    rb = rows["RB"]
    assert (rb["carries"], rb["rushing_epa"], rb["targets"]) == (1, None, None)
    assert rb["team"] == "BBB" and rb["opponent"] == "AAA" and qb["player_name"] == "qb"


def test_context_comes_from_the_first_role_that_has_it(spark):
    """A passing line with no offence recorded leaves the team to the same player's
    rushing line; the name still comes from the passing line."""
    rows = [
        play(1, None, "pass", passer="P1", epa=0.5),
        play(2, "AAA", "run", rusher="P1", epa=0.1),
        play(3, "AAA", "run", rusher="P2", receiver=None, epa=0.1),
        play(4, "AAA", "pass", passer=None, receiver="P2", epa=0.3),
    ]
    out = {r["player_id"]: r for r in fct_player_game(stg_pbp(raw(spark, "pbp", rows))).collect()}
    assert out["P1"]["team"] == "AAA"
    assert out["P1"]["player_name"] == "p1"
    assert out["P2"]["team"] == "AAA"


def test_repeated_plays_count_each_time(spark):
    rows = [play(1, "AAA", "run", rusher="R", epa=1.0, success=1)] * 3
    out = fct_team_game(stg_pbp(raw(spark, "pbp", rows))).collect()[0]
    assert out["plays"] == 3 and out["total_epa"] == pytest.approx(3.0)


def test_fused_player_fact_equals_join_form_on_odd_rows(spark, data_root):
    """The single-aggregation player fact gives the same rows as three role
    aggregates merged by two full outer joins, NULLs included."""
    data_dir = data_root / "odd"
    actual = fct_player_game(stg_pbp(spark.read.parquet(f"{data_dir}/pbp.parquet"))).toPandas()
    expected = duck_over(data_dir).sql(FCT_PLAYER_GAME_SQL).df()
    assert_same_rows(actual, expected)


def test_player_fact_plan_scans_plays_once(spark, data_root):
    df = fct_player_game(stg_pbp(spark.read.parquet(f"{data_root}/sf0.01/pbp.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_team_fact_scan_reads_only_needed_columns(spark, data_root):
    df = fct_team_game(stg_pbp(spark.read.parquet(f"{data_root}/sf0.01/pbp.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "desc" not in read_schema and "weather" not in read_schema and "passer_player_id" not in read_schema


def test_fused_player_fact_equals_spark_join_form(spark, data_root):
    plays = stg_pbp(spark.read.parquet(f"{data_root}/odd/pbp.parquet"))
    assert_same_rows(fct_player_game(plays).toPandas(), fct_player_game_by_joins(plays).toPandas())


def test_staging_views_prune_like_dataframes(spark, data_root):
    from playmarts.plans.jobs import register_staging_views
    assert set(register_staging_views(spark, str(data_root / "sf0.01"))) >= {"stg_pbp", "stg_schedules"}
    df = spark.sql("select posteam, count(*) as n from stg_pbp group by posteam")
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "posteam" in read_schema and "epa" not in read_schema


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_one_pass_and_two_phase_facts_agree(spark, data_root, scale):
    plays = stg_pbp(spark.read.parquet(f"{data_root}/{scale}/pbp.parquet"))
    assert_same_rows(fct_team_game(plays).toPandas(), fct_team_game(plays, two_phase=False).toPandas())
    assert_same_rows(fct_player_game(plays).toPandas(), fct_player_game(plays, two_phase=False).toPandas())


def test_team_fact_hash_aggregates_raw_plays(spark, data_root):
    """Only the partial rows go through the sort-based aggregate, never the raw plays."""
    df = fct_team_game(stg_pbp(spark.read.parquet(f"{data_root}/sf0.01/pbp.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan_side = plan[plan.rindex("HashAggregate"):]
    assert "SortAggregate" not in scan_side and "Scan parquet" in scan_side
