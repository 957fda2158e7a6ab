"""Each data check passes on clean input and fails on a bad one."""

from __future__ import annotations

import pytest

from builders import raw, table
from playmarts.operators import checks as ck
from playmarts.operators.staging import stg_pbp
from playmarts.plans.refresh import mart_schemas


@pytest.fixture(scope="module")
def schemas(spark):
    return mart_schemas(spark)


def test_accepted_values_ignores_null(spark):
    plays = stg_pbp(raw(spark, "pbp", [
        {"game_id": "G", "season_type": "REG"}, {"game_id": "G", "season_type": "PRE"},
        {"game_id": "G", "season_type": None}, {"game_id": "G", "season_type": "reg"},
    ]))
    out = {r["value"]: r["n"] for r in ck.season_type_values(plays).collect()}
    assert out == {"PRE": 1, "reg": 1}


def test_accepted_range_counts_two_failures(spark, schemas):
    rows = [{"player_id": f"P{i}", "game_id": "G", "passing_success_rate": v}
            for i, v in enumerate([0.0, 1.0, None, -0.1, 1.1])]
    fpg = table(spark, schemas["fct_player_game"], rows)
    assert ck.accepted_range(fpg, "passing_success_rate").count() == 2


def test_keys_grains_and_relationships(spark, schemas):
    fpg = table(spark, schemas["fct_player_game"], [
        {"player_id": "P1", "game_id": "G1", "team": "AAA"},
        {"player_id": "P1", "game_id": "G1", "team": "AAA"},
        {"player_id": None, "game_id": "G2", "team": "AAA"},
        {"player_id": "P9", "game_id": "G2", "team": "AAA"},
    ])
    ftg = table(spark, schemas["fct_team_game"], [{"team": "AAA", "game_id": "G1"}])
    dp = table(spark, schemas["dim_player"], [{"player_id": "P1"}])
    dteam = table(spark, schemas["dim_team"], [{"team": "AAA"}])
    marts = {"fct_player_game": fpg, "fct_team_game": ftg, "dim_player": dp, "dim_team": dteam}
    grains = ck.fact_grain_unique(marts).collect()
    assert [(r["table_name"], r["key_1"], r["n"]) for r in grains] == [("fct_player_game", "P1", 2)]
    nulls = {(r["table_name"], r["column_name"]): r["failures"] for r in ck.keys_not_null(marts).collect()}
    assert nulls[("fct_player_game", "player_id")] == 1 and sum(nulls.values()) == 1
    rel = [(r["check_name"], r["value"], r["rows"]) for r in ck.fact_relationships(marts).collect()]
    assert rel == [("fct_player_game.player_id", "P9", 1)]


def test_counts_checks(spark, schemas):
    fpg = table(spark, schemas["fct_player_game"], [
        {"player_id": "A", "game_id": "G", "completions": 3, "pass_attempts": 2},
        {"player_id": "B", "game_id": "G", "receptions": 2, "targets": 1},
        {"player_id": "C", "game_id": "G", "completions": 3, "pass_attempts": None},
    ])
    assert [r["player_id"] for r in ck.completions_lte_attempts(fpg).collect()] == ["A"]
    assert [r["player_id"] for r in ck.receptions_lte_targets(fpg).collect()] == ["B"]


def test_quality_report_has_21_rows_and_counts_distinct_values(spark, schemas):
    fpg = table(spark, schemas["fct_player_game"], [
        {"player_id": "P1", "game_id": "G1", "team": "AAA", "completions": 3, "pass_attempts": 2},
        {"player_id": "P1", "game_id": "G1", "team": "AAA"},
        {"player_id": "P1", "game_id": "G1", "team": "AAA"},
    ])
    ftg = table(spark, schemas["fct_team_game"], [{"team": "AAA", "game_id": "G1", "success_rate": 1.5}])
    dp = table(spark, schemas["dim_player"], [{"player_id": "P1"}, {"player_id": "P1"}])
    dteam = table(spark, schemas["dim_team"], [{"team": "AAA"}])
    plays = stg_pbp(raw(spark, "pbp", [{"game_id": "G1", "season_type": "PRE"},
                                      {"game_id": "G1", "season_type": "PRE"}]))
    sched = spark.createDataFrame([("G1", "REG")], "game_id string, game_type string")
    report = ck.quality_report({"fct_player_game": fpg, "fct_team_game": ftg, "dim_player": dp,
                                "dim_team": dteam}, plays, sched).collect()
    assert len(report) == 21
    got = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"] for r in report}
    assert len(got) == 21
    assert got[("fct_player_game", "unique_combination", "player_id,game_id")] == 1
    assert got[("dim_player", "unique", "player_id")] == 1
    assert got[("stg_pbp", "accepted_values", "season_type")] == 1
    assert got[("fct_team_game", "accepted_range", "success_rate")] == 1
    assert got[("fct_player_game", "completions_lte_attempts", "completions,pass_attempts")] == 1
    assert sum(got.values()) == 5
