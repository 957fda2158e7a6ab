"""Drives, drive values, stabilised rates, forecasts, player versions and fact changes on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from builders import raw
from playmarts.operators.dims import dim_player, player_history
from playmarts.operators.drives import drive_outcome_values, fct_drive
from playmarts.operators.facts import fct_team_game
from playmarts.operators.forecast import game_forecast
from playmarts.operators.player_rates import stabilised_player_rates
from playmarts.operators.staging import stg_pbp, stg_rosters, stg_schedules
from playmarts.plans import jobs, published, refresh


def play(play_id, **more):
    return {"game_id": "g1", "play_id": play_id, "season": 2014, "week": 1, "season_type": "REG", "play_type": "run", "posteam": "AAA",
            "defteam": "BBB", "home_team": "AAA", "away_team": "BBB", "drive": 1, "down": 1, "ydstogo": 10, "yardline_100": 75, "yards_gained": 4} | more


def test_how_drives_end(spark):
    plays = [
        play(3, yardline_100=71, epa=0.5, first_down=1), play(1, yardline_100=75), play(1, yardline_100=76), play(9, play_type="punt"),
        play(20, drive=2, interception=1), play(21, drive=2, play_type="field_goal"),
        play(30, drive=3, fumble_lost=1, fumbled_1_team="BBB"), play(31, drive=3, play_type="field_goal"),
        play(40, drive=4, two_point_attempt=1, pass_touchdown=1), play(41, drive=4),
        play(50, drive=5, play_type="punt"),
        play(60, drive=None, rush_touchdown=1), play(61, drive=None, interception=1),
    ]
    found = {r["drive"]: r for r in fct_drive(stg_pbp(raw(spark, "pbp", plays))).collect()}
    assert {d: r["result"] for d, r in found.items()} == {1: "punt", 2: "turnover", 3: "field_goal", 4: "other", None: "touchdown"}
    first = found[1]
    assert (first["start_yardline_100"], first["plays"], first["total_yards"], first["first_downs"], first["total_epa"]) == (76, 3, 12, 1, 0.5)
    assert found[2]["total_epa"] is None and found[2]["opponent"] == "BBB"


def test_two_drives_through_the_same_situations(spark):
    a, b = {"down": 1, "ydstogo": 10, "yardline_100": 75}, {"down": 2, "ydstogo": 14, "yardline_100": 80}
    plays = [play(1, **a), play(2, **b, rush_touchdown=1), play(3, drive=2, **b), play(4, drive=2, **a), play(5, drive=2, play_type="punt")]
    for rows in (plays, plays + plays[:3]):  # repeats change nothing
        found = {r["down"]: r for r in drive_outcome_values(stg_pbp(raw(spark, "pbp", rows))).collect()}
        assert (found[1]["to_go"], found[1]["zone"], found[1]["plays"], found[2]["to_go"], found[2]["zone"]) == (10, 8, 2, 10, 8)
        assert [found[d]["touchdown"] for d in (1, 2)] == pytest.approx([1 / 3, 2 / 3], abs=1e-12)
        assert [found[d]["punt"] for d in (1, 2)] == pytest.approx([2 / 3, 1 / 3], abs=1e-12)
    assert drive_outcome_values(stg_pbp(raw(spark, "pbp", []))).count() == 0


def test_drive_values_solve_the_chain(spark, data_root):
    """Chances by following the chain for many moves, from the drives as the fact has them."""
    plays = jobs.staged_pbp(spark, str(data_root / "sf0.1"))
    results = {(r["game_id"], r["team"], r["drive"]): r["result"] for r in fct_drive(plays).collect()}
    drives = defaultdict(dict)
    for r in plays.where("posteam is not null and play_type in ('pass', 'run') and coalesce(two_point_attempt, 0) <> 1 and drive is not null"
                         " and down is not null and ydstogo is not null and yardline_100 is not null").collect():
        own = drives[r["game_id"], r["posteam"], r["drive"]]
        own[r["play_id"]] = tuple(map(max, own.get(r["play_id"], (-99,) * 3), (r["down"], r["ydstogo"], r["yardline_100"])))
    moves = Counter()
    for drive, held in drives.items():
        states = [(d, min(g, 10), math.ceil(y / 10)) for _, (d, g, y) in sorted(held.items())]
        moves.update(zip(states, [*states[1:], results[drive]]))
    found = drive_outcome_values(plays).toPandas()
    ends = ["touchdown", "turnover", "field_goal", "punt", "other"]
    states = [tuple(map(int, s)) for s in found[["down", "to_go", "zone"]].to_numpy()]
    place = {s: i for i, s in enumerate(states + ends)}
    step = np.zeros((len(place), len(place)))
    for (start, end), count in moves.items():
        step[place[start], place[end]] = count
    assert step.sum(1)[: len(states)].tolist() == found["plays"].tolist()
    step[: len(states)] /= step[: len(states)].sum(1, keepdims=True)
    step[len(states) :, len(states) :] = np.eye(5)
    np.testing.assert_allclose(np.linalg.matrix_power(step, 2**14)[: len(states), len(states) :], found[ends], atol=1e-9)


def test_small_samples_are_drawn_to_the_average(spark):
    def run(player, epa, game="g1", **more):
        return play(1, rusher_player_id=player, rusher_player_name=player, game_id=game, epa=epa, **more)
    rows = [run("a", 1.0), run("a", 3.0, "g2"), run("b", 4.0), run("b", 6.0), run("b", None), run("c", 9.0, "g3", season_type="POST"),
            run("d", 5.0, season=2015, game="h1"), run("b", 7.0, two_point_attempt=1)]
    found = {(r["season"], r["player_id"]): r for r in stabilised_player_rates(stg_pbp(raw(spark, "pbp", rows))).collect()}
    assert set(found) == {(2014, "a"), (2014, "b"), (2015, "d")}
    for player, adjusted in [("a", 2.333333), ("b", 4.666667)]:
        r = found[2014, player]
        assert (r["role"], r["plays"]) == ("rusher", 2)
        assert (r["reliability"], r["adjusted_epa"]) == (pytest.approx(0.777778, abs=1e-6), pytest.approx(adjusted, abs=1e-6))
    assert found[2015, "d"]["reliability"] is None and found[2015, "d"]["epa_per_play"] == 5.0


def game(week, home, away, score=None, season=2014):
    return {"game_id": f"{season}_{week}_{away}_{home}", "season": season, "week": week, "game_type": "REG", "home_team": home, "away_team": away,
            "home_score": None if score is None else 20 + score, "away_score": None if score is None else 20, "gameday": "2014-09-07"}


def test_forecast_of_the_worked_example(spark):
    """Before week 2 the home teams' forms are 1, 2, 3, 4 and 5, their opponents' 0."""
    plays, games = [], []
    for k in range(1, 6):
        home, away = f"H{k}", f"A{k}"
        plays += [play(1, game_id=f"w1{home}", posteam=home, defteam="XXX", epa=float(k)), play(2, game_id=f"w1{home}", posteam="XXX", defteam=home, epa=0.0)]
        plays += [play(1, game_id=f"w1{away}", posteam=away, defteam="YYY", epa=1.0), play(2, game_id=f"w1{away}", posteam="YYY", defteam=away, epa=1.0)]
        games.append(game(2, home, away, [2, 4, 5, 9][k - 1]) if k < 5 else game(3, home, away))
    games.append(game(2, "NEW", "A1", 3))
    frame = lambda rows: stg_schedules(raw(spark, "schedules", rows))
    teams = fct_team_game(stg_pbp(raw(spark, "pbp", plays)))
    found = {r["home_team"]: r for r in game_forecast(frame(games), teams).collect()}
    last = found["H5"]
    assert (last["form_gap"], last["sample_size"], last["margin"]) == (5.0, 4, None)
    assert last["expected_margin"] == pytest.approx(10.5) and last["home_win_chance"] == pytest.approx(0.990098, abs=1e-6)
    assert found["H1"]["sample_size"] == 0 and found["H1"]["expected_margin"] is None and found["NEW"]["form_gap"] is None
    # Later games change nothing, and margins on a straight line leave no error to tell chances from.
    later = {r["home_team"]: r for r in game_forecast(frame([*games, game(4, "H1", "A2", 50)]), teams).collect()}
    assert later["H5"] == last
    straight = {r["home_team"]: r for r in game_forecast(frame([g | {"home_score": 20 + 2 * k} if k < 5 else g for k, g in enumerate(games[:5], 1)]), teams).collect()}
    assert straight["H5"]["expected_margin"] == pytest.approx(10) and straight["H5"]["home_win_chance"] is None


def roster(season, week, team, **more):
    return {"gsis_id": "p1", "season": season, "week": week, "team": team, "full_name": "Ann One", "height": 70} | more


def test_versions_of_a_player(spark):
    rows = [roster(2014, None, "AAA"), roster(2014, 5, "AAA"), roster(2014, 9, "BBB"), roster(2015, None, "AAA"), roster(2016, 1, "AAA"),
            roster(2016, 1, "AAA", height=None), roster(2016, 1, "AAB"), roster(2014, 5, "AAA"), roster(2014, 1, "AAA", gsis_id=None)]
    for order in (rows, rows[::-1] + rows):
        staged = stg_rosters(raw(spark, "rosters", order))
        found = player_history(staged).orderBy("version").collect()
        assert [(r["version"], r["team"], r["height"], r["first_season"], r["first_week"], r["last_season"], r["last_week"]) for r in found] == [
            (1, "AAA", 70, 2014, None, 2014, 5), (2, "BBB", 70, 2014, 9, 2014, 9), (3, "AAA", 70, 2015, None, 2015, None),
            (4, "AAB", 70, 2016, 1, 2016, 1), (5, "AAA", 70, 2016, 1, 2016, 1), (6, "AAA", None, 2016, 1, 2016, 1)]
        assert [r["is_current"] for r in found] == [False] * 5 + [True]
        assert dim_player(staged).first()["height"] is None


def test_what_a_reload_changes(spark, tmp_path):
    def write(name, rows):
        raw(spark, "pbp", rows).write.parquet(str(tmp_path / name / "pbp.parquet"))
        return str(tmp_path / name)
    kept = play(1, epa=0.25, rusher_player_id="p1", rusher_player_name="One")
    old = write("old", [kept, play(2, epa=0.5), play(1, game_id="g2", rusher_player_id="p2")])
    new = write("new", [kept, play(2, epa=0.75), play(1, game_id="g3", rusher_player_id="p2")])
    root = str(tmp_path / "warehouse")
    for build in (refresh.build_fct_player_game, refresh.build_fct_team_game):
        build(spark, old, root)
    before = published.open_store(spark, root).entries("fct_team_game")
    found = {(r["table_name"], r["id"], r["game_id"]): (r["change"], r["changed_columns"]) for r in published.refresh_changes(spark, new, root).collect()}
    assert found == {
        ("fct_team_game", "AAA", "g1"): ("changed", ["total_epa", "epa_per_play"]),
        ("fct_team_game", "AAA", "g2"): ("removed", []), ("fct_team_game", "AAA", "g3"): ("added", []),
        ("fct_player_game", "p2", "g2"): ("removed", []), ("fct_player_game", "p2", "g3"): ("added", [])}
    assert published.open_store(spark, root).entries("fct_team_game") == before
    assert published.refresh_changes(spark, old, root).count() == published.refresh_changes(spark, old).count() == 0


ALL_SEASON_JOBS = ["season_list", "team_epa_rankings_all_seasons", "qb_efficiency_all_seasons", "early_late_splits", "regression_points",
                   "early_late_regression", "regression_summary", "regression_diagnostics", "regression_headline", "player_season_lines",
                   "early_late_regression_by_season", "opponent_adjusted_epa", "late_season_projection"]


def test_jobs_of_all_seasons_need_only_the_warehouse(spark, data_root, tmp_path):
    root, data_dir = str(tmp_path / "warehouse"), str(data_root / "sf0.1")
    for build in (refresh.build_fct_player_game, refresh.build_fct_team_game, refresh.build_dim_player):
        build(spark, data_dir, root)
    for name in ALL_SEASON_JOBS:
        job = getattr(jobs, name)
        assert job(spark, str(tmp_path / "no raw plays"), root=root).count() == job(spark, data_dir).count() > 0, name
