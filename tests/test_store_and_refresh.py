"""Loads, season refreshes and gated publishing over a versioned store in a scratch folder."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import duck_over
from frames import assert_same_rows
from playmarts.operators.facts import FCT_TEAM_GAME_SQL
from playmarts.plans import refresh
from playmarts.sources.raw import conform
from playmarts.sources.schemas import RAW_PBP
from playmarts.sources.store import TableStore


def files_digest(path: str) -> dict[str, str]:
    root = Path(path.replace("file:", ""))
    return {str(p.relative_to(root)): hashlib.sha256(p.read_bytes()).hexdigest()
            for p in sorted(root.rglob("*.parquet"))}


def test_type_drift_between_seasons(spark, tmp_path):
    """A text column that is all NULL (and typed numeric) in one season still
    appends to the text values of the next."""
    early = spark.createDataFrame([(2014, "G1", None)], "season int, game_id string, passer_player_id int")
    late = spark.createDataFrame([(2015, "G2", "00-0000001")], "season int, game_id string, passer_player_id string")
    store = TableStore(spark, str(tmp_path / "wh"))
    entries = [store.write_season("pbp", conform(b, RAW_PBP), s, "v1") for s, b in [(2014, early), (2015, late)]]
    store.commit("pbp", entries)
    back = store.read("pbp", RAW_PBP)
    assert dict(back.dtypes)["passer_player_id"] == "string"
    assert sorted((r["season"], r["passer_player_id"]) for r in back.collect()) == [(2014, None), (2015, "00-0000001")]


def test_seasons_with_drifting_types_load_into_one_table(spark, tmp_path):
    """A source laid out by season, where one season's id column was inferred as a
    number (all NULL) and the next season's as text, loads into one text column."""
    src = tmp_path / "src" / "pbp.parquet"
    spark.createDataFrame([("G1", 1, 1, None, float("nan"))],
                          "game_id string, play_id bigint, week int, passer_player_id int, epa double") \
        .write.parquet(str(src / "season=2014"))
    spark.createDataFrame([("G2", 2, 1, "00-0000001", 0.5)],
                          "game_id string, play_id bigint, week int, passer_player_id string, epa double") \
        .write.parquet(str(src / "season=2015"))
    stored = refresh.load_raw_pbp(spark, str(tmp_path / "src"), seasons=[2014, 2015], root=str(tmp_path / "wh"))
    assert dict(stored.dtypes)["passer_player_id"] == "string"
    rows = sorted((r["season"], r["passer_player_id"], r["epa"]) for r in stored.collect())
    assert rows == [(2014, None, None), (2015, "00-0000001", 0.5)]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "epa double")
    out = [r["epa"] for r in conform(df, RAW_PBP).collect()]
    assert out == [None, 1.5]


def test_reload_replaces_and_never_duplicates(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    root = str(tmp_path / "wh")
    refresh.load_raw_pbp(spark, data_dir, seasons=[2014, 2015], root=root)
    again = refresh.load_raw_pbp(spark, data_dir, seasons=[2014], root=root)
    source = spark.read.parquet(f"{data_dir}/pbp.parquet")
    assert again.count() == source.where("season = 2014").count()
    assert again.where("season <> 2014").count() == 0


def test_stopped_load_keeps_previous_table(spark, data_root, tmp_path, monkeypatch):
    data_dir = str(data_root / "sf0.1")
    root = str(tmp_path / "wh")
    before = refresh.load_raw_pbp(spark, data_dir, seasons=[2014], root=root).count()
    real = TableStore.write_season

    def failing(self, table, df, season, version):
        if season == 2015:
            raise RuntimeError("executor lost")  # made-up failure for the test
        return real(self, table, df, season, version)

    monkeypatch.setattr(TableStore, "write_season", failing)
    with pytest.raises(RuntimeError):
        refresh.load_raw(spark, data_dir, "pbp", seasons=[2014, 2015], root=root)
    monkeypatch.undo()
    store = TableStore(spark, root)
    assert refresh.read_table(store, "pbp").count() == before
    rerun = refresh.load_raw_pbp(spark, data_dir, seasons=[2014, 2015], root=root)
    assert rerun.count() == spark.read.parquet(f"{data_dir}/pbp.parquet").count()


def test_load_counts_running_total(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    counts = refresh.pbp_load_counts(spark, data_dir, seasons=[2014, 2015, 2016], root=str(tmp_path / "wh"))
    rows = [(r["season"], r["rows"], r["running_total"]) for r in counts.orderBy("season").collect()]
    assert [r[0] for r in rows] == [2014, 2015]
    assert rows[1][2] == rows[0][1] + rows[1][1] == spark.read.parquet(f"{data_dir}/pbp.parquet").count()


def test_refresh_seasons_leaves_other_seasons_untouched(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    root = str(tmp_path / "wh")
    refresh.refresh_seasons(spark, str(data_dir), seasons=[2014, 2015], root=root)
    store = TableStore(spark, root)
    old = {t: [e for e in store.entries(t) if e.season == 2014] for t in ["pbp", "fct_team_game", "fct_player_game"]}
    digests = {t: {e.path: files_digest(e.path) for e in es} for t, es in old.items()}

    result = refresh.refresh_seasons(spark, str(data_dir), seasons=[2015], root=root)

    for t, es in old.items():
        assert [e for e in store.entries(t) if e.season == 2014] == es
        assert {e.path: files_digest(e.path) for e in es} == digests[t]
    expected = duck_over(data_dir).sql(f"select * from ({FCT_TEAM_GAME_SQL}) where season = 2015").df()
    assert_same_rows(result.toPandas(), expected)
    everything = refresh.read_table(store, "fct_team_game").toPandas()
    assert_same_rows(everything, duck_over(data_dir).sql(FCT_TEAM_GAME_SQL).df())


def test_gate_keeps_facts_when_staging_check_fails(spark, data_root, tmp_path):
    good_dir = str(data_root / "sf0.01")
    bad_dir = tmp_path / "bad"
    bad_dir.mkdir()
    plays = spark.read.parquet(f"{good_dir}/pbp.parquet")
    # A made-up preseason label on one play, to trip the season_type check.
    bad = plays.withColumn("season_type", F.when(F.col("play_id") == F.lit(13), F.lit("PRE"))
                           .otherwise(F.col("season_type")))
    bad.write.parquet(str(bad_dir / "pbp.parquet"))
    spark.read.parquet(f"{good_dir}/rosters.parquet").limit(100).write.parquet(str(bad_dir / "rosters.parquet"))

    root = str(tmp_path / "wh")
    first = {r["table_name"]: r for r in refresh.gated_publish_marts(spark, good_dir, root=root).collect()}
    assert all(r["published"] for r in first.values())
    store = TableStore(spark, root)
    before = {t: store.entries(t) for t in refresh.MARTS}

    second = {r["table_name"]: r for r in refresh.gated_publish_marts(spark, str(bad_dir), root=root).collect()}
    store = TableStore(spark, root)
    assert not second["fct_player_game"]["published"] and not second["fct_team_game"]["published"]
    assert not second["dim_team"]["published"] and second["dim_player"]["published"]
    for t in ["fct_player_game", "fct_team_game", "dim_team"]:
        assert store.entries(t) == before[t]
        assert second[t]["rows"] == first[t]["rows"]
    assert store.entries("dim_player") != before["dim_player"]
    assert second["dim_player"]["rows"] != first["dim_player"]["rows"]


def test_full_refresh_reports_every_table(spark, data_root, tmp_path):
    out = {r["table_name"]: r for r in refresh.refresh_warehouse(
        spark, str(data_root / "sf0.01"), root=str(tmp_path / "wh")).collect()}
    assert set(out) == set(refresh.RAW_TABLES + refresh.MARTS)
    assert out["pbp"]["rows"] == spark.read.parquet(f"{data_root}/sf0.01/pbp.parquet").count()
    assert len({r["run_ok"] for r in out.values()}) == 1


def test_rows_without_a_season_are_refused_not_dropped(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([(2024, 1), (None, 2)], "season int, x int")
    with pytest.raises(ValueError):
        store.write("t", df, by_season=True)
    assert store.entries("t") is None


def test_failed_load_publishes_nothing(spark, data_root, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    real = refresh.load_whole

    def failing(store, data_dir, name, seasons, commit=True):
        if name == "rosters":
            raise RuntimeError("source unreadable")  # made-up failure for the test
        return real(store, data_dir, name, seasons, commit)

    monkeypatch.setattr(refresh, "load_whole", failing)
    out = {r["table_name"]: r for r in refresh.refresh_warehouse(
        spark, str(data_root / "sf0.01"), root=root).collect()}
    assert not any(r["run_ok"] for r in out.values())
    assert all(r["rows"] == 0 and not r["published"] for r in out.values())


def test_upper_case_source_names_load(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([(2014, "BBB", "00-0000009")], "SEASON int, TEAM string, GSIS_ID string") \
        .write.parquet(str(src / "rosters.parquet"))
    stored = refresh.load_raw_rosters(spark, str(src), seasons=[2014], root=str(tmp_path / "wh"))
    assert [(r["season"], r["team"], r["gsis_id"]) for r in stored.collect()] == [(2014, "BBB", "00-0000009")]
