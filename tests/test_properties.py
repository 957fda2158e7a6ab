"""Invariants of the facts on generated plays: every form agrees, and how the
plays are partitioned or ordered changes nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import raw
from frames import assert_same_rows
from playmarts.operators.facts import fct_player_game, fct_player_game_by_joins, fct_team_game
from playmarts.operators.staging import stg_pbp

maybe = lambda s: st.one_of(st.none(), s)

play = st.fixed_dictionaries({
    "game_id": st.sampled_from(["G1", "G2"]),
    "play_id": st.integers(1, 50),
    "season": st.just(2024),
    "week": st.integers(1, 3),
    "season_type": maybe(st.sampled_from(["REG", "POST"])),
    "posteam": maybe(st.sampled_from(["AAA", "BBB"])),
    "defteam": maybe(st.sampled_from(["AAA", "BBB"])),
    "home_team": st.just("AAA"),
    "away_team": st.just("BBB"),
    "play_type": maybe(st.sampled_from(["pass", "run", "punt"])),
    "passer_player_id": maybe(st.sampled_from(["P1", "P2"])),
    "passer_player_name": maybe(st.sampled_from(["A.One", "B.Two"])),
    "rusher_player_id": maybe(st.sampled_from(["P1", "R1"])),
    "rusher_player_name": maybe(st.sampled_from(["A.One", "C.Three"])),
    "receiver_player_id": maybe(st.sampled_from(["R1", "W1"])),
    "receiver_player_name": maybe(st.sampled_from(["C.Three", "D.Four"])),
    "epa": maybe(st.sampled_from([-1.5, -0.25, 0.0, 0.5, 2.0])),
    "cpoe": maybe(st.sampled_from([-10.0, 5.0])),
    "success": maybe(st.integers(0, 1)),
    "pass_attempt": maybe(st.integers(0, 1)),
    "rush_attempt": maybe(st.integers(0, 1)),
    "complete_pass": maybe(st.integers(0, 1)),
    "sack": maybe(st.integers(0, 1)),
    "interception": maybe(st.integers(0, 1)),
    "fumble_lost": maybe(st.integers(0, 1)),
    "fumbled_1_team": maybe(st.sampled_from(["AAA", "BBB"])),
    "two_point_attempt": maybe(st.integers(0, 1)),
    "yards_gained": maybe(st.integers(-5, 30)),
    "passing_yards": maybe(st.integers(0, 30)),
})


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(play, min_size=1, max_size=25))
def test_fact_forms_agree_and_ignore_partitioning(spark, rows):
    plays = stg_pbp(raw(spark, "pbp", rows))
    reshuffled = plays.repartition(3).orderBy("play_id")
    player = fct_player_game(plays).toPandas()
    assert_same_rows(player, fct_player_game_by_joins(plays).toPandas())
    assert_same_rows(player, fct_player_game(plays, two_phase=False).toPandas())
    assert_same_rows(player, fct_player_game(reshuffled).toPandas())
    team = fct_team_game(plays).toPandas()
    assert_same_rows(team, fct_team_game(plays, two_phase=False).toPandas())
    assert_same_rows(team, fct_team_game(reshuffled).toPandas())
