"""Ratings and projections against worked examples and brute force; jobs over stored marts.

All rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from builders import raw
from playmarts.operators.ratings import opponent_adjusted
from playmarts.operators.staging import stg_pbp, stg_schedules
from playmarts.plans import jobs, published, refresh
from playmarts.plans import season_tables as st
from playmarts.sources.store import TableStore

GAMES = "season int, team string, opponent string, plays bigint, total_epa double"


def test_ratings_of_one_game(spark):
    games = spark.createDataFrame([(2014, "A", "B", 50, 10.0), (2014, "B", "A", 100, 0.0), (2014, "B", None, 9, 5.0), (2014, "C", "A", 9, None)], GAMES)
    found = {r["team"]: tuple(r)[2:] for r in opponent_adjusted(games).collect()}
    assert found == {"A": pytest.approx((0.028571, -0.028571, 0.057143), abs=1e-6), "B": pytest.approx((-0.028571, 0.028571, -0.057143), abs=1e-6)}
    assert opponent_adjusted(games.limit(0)).count() == 0


def test_ratings_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(2)
    teams = [f"T{i}" for i in range(7)]
    games = [(2015 + i % 2, *rng.choice(teams, 2, replace=False).tolist(), int(rng.integers(30, 90)), float(rng.normal(0, 9))) for i in range(80)]
    found = {(r["season"], r["team"]): r for r in opponent_adjusted(spark.createDataFrame(games, GAMES), 40.0).collect()}
    for season in (2015, 2016):
        own = [g for g in games if g[0] == season]
        names = sorted({t for g in own for t in g[1:3]})
        k = len(names)
        # Least squares over the games, and one row per rating for the penalty.
        x, y = np.zeros((len(own) + 2 * k, 1 + 2 * k)), np.zeros(len(own) + 2 * k)
        for i, (_, team, opponent, plays, epa) in enumerate(own):
            x[i, [0, 1 + names.index(team), 1 + k + names.index(opponent)]] = plays**0.5
            y[i] = epa / plays * plays**0.5
        x[len(own):, 1:] = np.eye(2 * k) * 40**0.5
        best = np.linalg.lstsq(x, y, rcond=None)[0]
        for i, name in enumerate(names):
            r = found.pop((season, name))
            assert (r["offence_rating"], r["defence_rating"]) == pytest.approx((best[1 + i], best[1 + k + i]), abs=1e-9)
    assert not found


def test_projection_learns_from_earlier_seasons_alone(spark):
    points = [("A", 2014, 1.0, 2.0, 5, 5), ("B", 2014, 2.0, 4.5, 5, 5), ("A", 2015, 3.0, 5.0, 5, 5), ("B", 2015, 4.0, 9.0, 5, 5),
              ("C", 2015, 9.0, 9.0, 5, 2), ("A", 2016, 5.0, None, 3, 0), ("B", 2016, 5.0, None, 2, 0), ("C", 2016, None, 1.0, 4, 4)]
    splits = spark.createDataFrame(points, "team string, season int, early_epa double, late_epa double, early_games bigint, late_games bigint")
    found = {(r["team"], r["season"]): tuple(r)[3:] for r in st.late_season_projection(splits).collect()}
    assert found.pop(("A", 2016)) == (pytest.approx(10.5), pytest.approx(3.570525, abs=1e-5), pytest.approx(17.429475, abs=1e-5), None, 4)
    assert found.pop(("C", 2015)) == (pytest.approx(22.0), None, None, 9.0, 2)
    assert found.pop(("A", 2014)) == (None, None, None, 2.0, 0)
    assert set(found) == {("B", 2014), ("A", 2015), ("B", 2015)}
    assert st.late_season_projection(splits.limit(0)).count() == 0


def test_coverage_of_games_filed_under_another_season(spark):
    def game(name, season, score):
        return {"game_id": name, "season": season, "game_type": "REG", "home_score": score, "away_score": score}

    schedules = raw(spark, "schedules", [game("a", 2014, 3), game("b", 2014, None), game("c", 2014, 0), game("d", 2016, 1)])
    plays = raw(spark, "pbp", [{"game_id": g, "play_id": p, "season": s} for g, s in [("a", 2014), ("A ", 2015), ("d", 2015)] for p in (1, 1, 2)])
    found = sorted(tuple(r[c] for c in ["season", "scheduled_games", "played_games", "loaded_games", "missing_games", "unscheduled_games", "complete"])
                   for r in st.season_load_coverage(stg_pbp(plays), stg_schedules(schedules)).collect())
    assert found == [(2014, 3, 2, 1, 1, 0, False), (2015, 0, 0, 2, 0, 1, False), (2016, 1, 1, 0, 0, 0, True)]


@pytest.fixture(scope="module")
def warehouse(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    for build in [refresh.build_dim_team, refresh.build_dim_player]:
        build(spark, str(data_root / "sf0.001"), root)
    return root


def test_the_catalog_describes_every_column(spark, data_root, warehouse):
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in published.warehouse_catalog(spark, str(data_root / "sf0.001"), warehouse).collect()}
    assert len(found) == 350 and {k for k, *_ in found.values()} == {"view", "table"}
    rosters = spark.read.parquet(str(data_root / "sf0.001" / "rosters.parquet"))
    assert found["stg_rosters", "birth_date"] == ("view", "date", rosters.count(), rosters.where("birth_date is null").count())
    rows, empty = spark.sql("select count(*), count_if(cpoe is null) from FCT_player_game").first()
    assert found["fct_player_game", "cpoe"] == ("table", "double", rows, empty) and empty > 0


def test_the_audit_reads_marts_as_they_are_stored(spark, warehouse, tmp_path):
    source = TableStore(spark, warehouse)
    store = TableStore(spark, str(tmp_path))
    fact = refresh.read_table(source, "fct_team_game")
    store.commit("fct_team_game", store.write("fct_team_game", fact.unionByName(fact.limit(1)), by_season=True))
    teams = refresh.read_table(source, "dim_team")
    store.commit("dim_team", store.write("dim_team", teams.limit(0), by_season=False))
    # There are no raw tables to go back to.
    found = {tuple(r)[:3]: tuple(r)[3:] for r in published.audit_published_marts(spark, str(tmp_path / "none"), str(tmp_path)).collect()}
    assert len(found) == 19
    assert found["fct_team_game", "unique_combination", "team,game_id"] == (1, False)
    assert found["fct_team_game", "not_null", "team"] == (0, True)
    assert found["fct_team_game", "relationships", "team"] == (fact.count() + 1, False)
    assert {v for k, v in found.items() if k[0] in ("fct_player_game", "dim_player")} == {(None, False)}


def test_the_snapshot_needs_no_raw_plays(spark, warehouse, tmp_path):
    found = published.dashboard_snapshot(spark, str(tmp_path / "none"), warehouse).collect()
    teams = jobs.published_marts(spark, warehouse)["fct_team_game"].where("season_type = 'REG'").select("season", "team").distinct().count()
    assert sum(r["entries"] for r in found if r["dataset"] == "teams") == teams > 0
