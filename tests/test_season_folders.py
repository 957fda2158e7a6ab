"""Sources as folders, seasons that disappear, drifting types, and runs that fail in part.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import raw
from playmarts.operators.regression import residual_diagnostics
from playmarts.plans import jobs, refresh
from playmarts.sources.raw import read_source
from playmarts.sources.store import TableStore
from playmarts.streaming import facts_stream


def play(season, game, play_id, **more):
    return {"game_id": f"{season}_{game}", "play_id": play_id, "season": season, "week": 1, "season_type": "REG", "play_type": "pass",
            "posteam": "AAA", "defteam": "BBB", "home_team": "AAA", "away_team": "BBB", "passer_player_id": "P1", "passer_player_name": "A.One",
            "pass_attempt": 1, "complete_pass": 1, "epa": 0.5, "success": 1} | more


def by_season(spark, folder, name, rows):
    """Write a source as ``season=`` folders, each with the types Spark is given."""
    for season, frame in rows.items():
        frame.drop("season").write.mode("overwrite").parquet(f"{folder}/{name}.parquet/season={season}")


@pytest.fixture
def seasons_dir(spark, tmp_path):
    by_season(spark, tmp_path / "src", "pbp", {s: raw(spark, "pbp", [play(s, g, p) for g in "xy" for p in (1, 2)]) for s in (2014, 2015)})
    return tmp_path / "src"


def test_a_season_gone_from_the_source_goes_from_all_tables(spark, seasons_dir, tmp_path):
    root = str(tmp_path / "wh")
    assert refresh.refresh_seasons(spark, str(seasons_dir), [2015], root).count() == 2
    (seasons_dir / "pbp.parquet" / "season=2015").rename(tmp_path / "gone")
    for _ in range(2):
        assert refresh.refresh_seasons(spark, str(seasons_dir), [2015], root).count() == 0
    store = TableStore(spark, root)
    for table in ("pbp", "fct_player_game", "fct_team_game"):
        assert [r[0] for r in refresh.read_table(store, table).select("season").distinct().collect()] == [2014], table


def test_a_refresh_reads_only_seasons_of_the_games(spark, seasons_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    refresh.refresh_seasons(spark, str(seasons_dir), [2015], root)
    asked, real = [], TableStore.read
    monkeypatch.setattr(TableStore, "read", lambda self, t, schema, seasons=None, entries=None: asked.append(seasons) or real(self, t, schema, seasons, entries))
    refresh.refresh_seasons(spark, str(seasons_dir), [2015], root)
    assert asked == [[2015], None, [2015], [2015]]


def test_facts_without_plays_are_stored_empty(spark, tmp_path):
    raw(spark, "pbp", []).write.parquet(str(tmp_path / "pbp.parquet"))
    assert refresh.build_fct_team_game(spark, str(tmp_path)).count() == 0
    assert jobs.team_epa_rankings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name,column,key", [("rosters", "college", "gsis_id"), ("player_stats", "fg_made_list", "game_id"),
                                             ("schedules", "referee", "game_id"), ("pbp", "fumbled_1_team", "game_id")])
def test_types_that_drift_between_seasons_meet_in_the_declared_one(spark, tmp_path, name, column, key):
    first = spark.createDataFrame([("k1", None)], f"{key} string, {column} int")
    by_season(spark, tmp_path, name, {2014: first, 2015: spark.createDataFrame([("k2", "text")], f"{key} string, {column} string")})
    assert sorted((r["season"], r[column]) for r in read_source(spark, str(tmp_path), name).collect()) == [(2014, None), (2015, "text")]
    store = refresh.load_raw(spark, str(tmp_path), name, [2014, 2015])
    assert {r[column] for r in refresh.read_table(store, name).collect()} == {None, "text"}


def test_a_source_without_its_key_is_refused(spark, tmp_path):
    spark.createDataFrame([(2014, 1)], "season int, week int").write.parquet(str(tmp_path / "pbp.parquet"))
    with pytest.raises(ValueError, match="game_id"):
        read_source(spark, str(tmp_path), "pbp")


def test_a_folder_of_plays_streams_and_takes_late_files(spark, tmp_path):
    source, table = tmp_path / "src", str(tmp_path / "table")
    raw(spark, "pbp", [play(2014, g, p) for g in "xyz" for p in (1, 2, 3)]).repartition(3).write.parquet(str(source / "pbp.parquet"))
    for late in (None, play(2014, "x", 9, epa=-2.0)):
        if late:
            raw(spark, "pbp", [late]).write.mode("append").parquet(str(source / "pbp.parquet"))
        streamed = facts_stream.stream_fct_team_game(spark, str(source), table)
        batch = refresh.build_fct_team_game(spark, str(source))
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_one_season_reads_only_its_folders(spark, seasons_dir):
    plan = jobs.team_epa_rankings(spark, str(seasons_dir), 2015)
    assert all("season=2015" in f for f in plan.inputFiles())
    assert [(r["team"], r["games"], r["epa_per_play"]) for r in plan.collect()] == [("AAA", 2, 0.5)]


def test_analyses_of_a_published_warehouse(spark, seasons_dir, tmp_path):
    root = str(tmp_path / "wh")
    refresh.refresh_seasons(spark, str(seasons_dir), root=root)
    found = jobs.team_epa_rankings(spark, "no-raw-plays", 2014, root=root)
    assert [r["games"] for r in found.collect()] == [2]
    assert "season=2014" in "".join(found.inputFiles()) or "PartitionFilters: [isnotnull(season" in found._jdf.queryExecution().toString()
    assert set(jobs.register_mart_views(spark, root)) == set(refresh.MARTS)
    assert spark.sql("select count(*) from fct_team_game").first()[0] == 4


def good_source(spark, folder, **more):
    raw(spark, "pbp", [play(2014, "x", 1, **more), play(2014, "x", 2)]).write.parquet(f"{folder}/pbp.parquet")
    raw(spark, "rosters", [{"season": 2014, "gsis_id": "P1", "full_name": "Al One", "team": "AAA"}]).write.parquet(f"{folder}/rosters.parquet")
    raw(spark, "player_stats", [{"season": 2014, "player_id": "P1", "game_id": "2014_x"}]).write.parquet(f"{folder}/player_stats.parquet")
    raw(spark, "schedules", [{"season": 2014, "game_id": "2014_x", "game_type": "REG", "gameday": "2014-10-05"}]).write.parquet(f"{folder}/schedules.parquet")


def test_a_clean_refresh_succeeds_and_exits_with_zero(spark, tmp_path, capsys):
    good_source(spark, tmp_path)
    assert refresh.main([str(tmp_path), str(tmp_path / "wh")]) == 0
    assert "fct_team_game: rows=1 published=True" in capsys.readouterr().out


def test_a_bad_fact_holds_back_the_team_dimension(spark, tmp_path):
    good_source(spark, tmp_path, pass_attempt=0, success=1)  # completed, but not attempted
    spark.read.parquet(f"{tmp_path}/pbp.parquet").where("play_id = 1").write.parquet(f"{tmp_path}/one/pbp.parquet")
    for name in ("rosters", "player_stats", "schedules"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").write.parquet(f"{tmp_path}/one/{name}.parquet")
    found = {r["table_name"]: r for r in refresh.refresh_warehouse(spark, f"{tmp_path}/one", root=str(tmp_path / "wh")).collect()}
    assert found["fct_player_game"]["published"] and not found["dim_team"]["published"]
    assert not any(r["run_ok"] for r in found.values())


def test_unreadable_schedules_report_a_failed_run(spark, tmp_path):
    found = refresh.refresh_warehouse(spark, str(tmp_path / "nothing"), root=str(tmp_path / "wh")).collect()
    assert len(found) == 8 and not any(r["run_ok"] or r["published"] for r in found)
    assert refresh.main([str(tmp_path / "nothing"), str(tmp_path / "wh")]) == 1


def test_symmetric_residuals_score_no_skew(spark):
    points = spark.createDataFrame([(2014, f"t{i}", float(x)) for i, x in enumerate([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5])],
                                   "season int, team string, residual double")
    found = residual_diagnostics(points, ["season", "team"]).first()
    # As a limit: a skew too small to matter scores like none.
    nearly = residual_diagnostics(points.withColumn("residual", F.when(F.col("team") == "t9", 5 + 1e-9).otherwise(F.col("residual"))), ["season", "team"]).first()
    assert abs(found["skew"]) < 1e-12 and found["omnibus"] == pytest.approx(nearly["omnibus"], abs=1e-6)


def test_reconciliation_and_trend_by_hand(spark, tmp_path):
    plays = [play(2014, "x", 1), play(2014, "x", 2, epa=-1.5, sack=1, complete_pass=0), play(2014, "z", 3, week=2, epa=1.0),
             play(2014, "x", 4, passer_player_id="P2", two_point_attempt=1)]
    raw(spark, "pbp", plays).write.parquet(str(tmp_path / "pbp.parquet"))
    raw(spark, "player_stats", [{"player_id": "P1", "game_id": "2014_x", "season": 2014, "attempts": 1, "sacks_suffered": 1},
                                {"player_id": "P1", "game_id": "2014_z", "season": 2014, "attempts": 3}]).write.parquet(str(tmp_path / "player_stats.parquet"))
    found = jobs.official_stats_reconciliation(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("P1", "2014_z", 1, 3, None, -2)]
    trend = jobs.passer_weekly_trend(spark, str(tmp_path), 2014).orderBy("week").collect()
    assert [(r["week"], r["dropbacks_to_date"], r["epa_per_dropback_to_date"]) for r in trend] == [(1, 2, -0.5), (2, 3, 0.0)]
