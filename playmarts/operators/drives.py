"""Drives: where each possession began, what it gained, how it ended, and what a situation is worth.

A drive is all plays of a team, game and drive number. Its measures come from scrimmage
plays; how it ended also shows on the punt or kick that is none.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmarts.functions.expressions import not_two_point

# Ship this module's code with the function below, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The ways a drive can end, the first that applies.
RESULTS = ["touchdown", "turnover", "field_goal", "punt", "other"]
DRIVE = ["game_id", "team", "drive"]
STATE = ["down", "to_go", "zone"]
#: Distances from here on are one state.
LONG_TO_GO = 10


def _offence_plays(stg_pbp: DataFrame) -> DataFrame:
    """Plays with an offence, without two-point tries, and for each whether it is from scrimmage and what it ends."""
    ends = {
        "touchdown": (F.col("pass_touchdown") == 1) | (F.col("rush_touchdown") == 1),
        "turnover": (F.col("interception") == 1) | ((F.col("fumble_lost") == 1) & (F.col("fumbled_1_team") == F.col("posteam"))),
        "field_goal": F.col("play_type") == "field_goal",
        "punt": F.col("play_type") == "punt",
    }
    return (stg_pbp.where(F.col("posteam").isNotNull() & not_two_point())
            .withColumns({"scrimmage": F.coalesce(F.col("play_type").isin("pass", "run"), F.lit(False)),
                          **{name: F.coalesce(end, F.lit(False)) for name, end in ends.items()}})
            .withColumnRenamed("posteam", "team"))


def _result(reached) -> Column:
    """The first result that ``reached`` (a function of its name) says the drive had."""
    found = F.lit(None).cast("string")
    for name in RESULTS[:-1]:
        found = F.coalesce(found, F.when(reached(name), F.lit(name)))
    return F.coalesce(found, F.lit(RESULTS[-1]))


def fct_drive(stg_pbp: DataFrame) -> DataFrame:
    """One row per drive with a scrimmage play; a game's plays of a team without a drive number are one drive."""
    counted = F.col("scrimmage")
    of = lambda c: F.when(counted, F.col(c))
    # The first play's yard line: the greatest, should that play have been delivered more than once.
    first = F.max(F.when(counted, F.struct(-F.col("play_id"), "yardline_100")))
    drives = _offence_plays(stg_pbp).groupBy(*DRIVE).agg(
        *[F.max(of(c)).alias(name) for name, c in [("season", "season"), ("week", "week"), ("season_type", "season_type"), ("opponent", "defteam")]],
        first.alias("first"), F.count_if(counted).alias("plays"),
        F.sum(of("yards_gained")).alias("total_yards"), F.sum(of("first_down")).alias("first_downs"), F.sum(of("epa")).alias("total_epa"),
        *[F.max(name).alias(name) for name in RESULTS[:-1]])
    return drives.where("plays > 0").select(
        *DRIVE, "season", "week", "season_type", "opponent", F.col("first.yardline_100").alias("start_yardline_100"),
        "plays", "total_yards", "first_downs", "total_epa", _result(F.col).alias("result"))


def drive_moves(stg_pbp: DataFrame) -> DataFrame:
    """How often a drive went from each state (``down``, ``to_go``, ``zone``) to each next one, or to each ``result``."""
    situated = F.col("scrimmage") & F.col("down").isNotNull() & F.col("ydstogo").isNotNull() & F.col("yardline_100").isNotNull()
    # A play delivered more than once is one play.
    plays = _offence_plays(stg_pbp).where(F.col("drive").isNotNull()).groupBy(*DRIVE, "play_id").agg(
        F.max(situated).alias("situated"), F.max(F.when(situated, F.col("down"))).alias("down"),
        F.least(F.max(F.when(situated, F.col("ydstogo"))), F.lit(LONG_TO_GO)).alias("to_go"),
        F.ceil(F.max(F.when(situated, F.col("yardline_100"))) / 10).cast("int").alias("zone"),
        *[F.max(name).alias(name) for name in RESULTS[:-1]])
    drive = Window.partitionBy(*DRIVE)
    known = plays.withColumn("result", _result(lambda name: F.max(name).over(drive))).where("situated")
    then = F.lead(F.struct(*STATE)).over(drive.orderBy("play_id"))
    moves = known.select(*STATE, then.alias("then"), "result")
    return moves.groupBy(*STATE, "then", F.when(F.col("then").isNull(), F.col("result")).alias("result")).agg(F.count(F.lit(1)).alias("moves"))


def absorbed(moves: pd.DataFrame) -> pd.DataFrame:
    """Chances of each result from every state, if moves depend on the state alone.

    The chances of a state are those of its next states, weighted by how often they follow:
    a linear equation per state. Every play is part of a drive that ends, so there is one solution.
    """
    state = pd.MultiIndex.from_frame(moves[STATE])
    states = state.unique().sort_values()
    n = len(states)
    own, counts = states.get_indexer(state), moves["moves"].to_numpy(float)
    plays = np.bincount(own, counts, n)
    inside = moves["result"].isna().to_numpy()
    after = pd.MultiIndex.from_tuples([(t["down"], t["to_go"], t["zone"]) for t in moves["then"][inside]], names=STATE)
    left, right = np.diag(plays), np.zeros((n, len(RESULTS)))
    np.subtract.at(left, (own[inside], states.get_indexer(after)), counts[inside])
    np.add.at(right, (own[~inside], [RESULTS.index(r) for r in moves["result"][~inside]]), counts[~inside])
    out = states.to_frame(index=False)
    out["plays"] = plays.astype(np.int64)
    out[RESULTS] = np.linalg.solve(left, right)
    return out


def drive_outcome_values(stg_pbp: DataFrame) -> DataFrame:
    """The chance of each way a drive can end, one row per down, distance and ten-yard zone.

    Plays are reduced to counts of moves between a few hundred states before one task solves for the chances.
    """
    chances = ", ".join(f"{name} double" for name in RESULTS)
    return drive_moves(stg_pbp).withColumn("all", F.lit(0)).groupBy("all").applyInPandas(absorbed, f"down int, to_go int, zone int, plays bigint, {chances}")


# Reference SQL (DuckDB dialect) over the raw ``pbp`` table.
FCT_DRIVE_SQL = """
with p as (select *, play_type in ('pass', 'run') as counted from pbp
           where posteam is not null and coalesce(two_point_attempt, 0) <> 1),
starts as (select game_id, posteam, drive, min(play_id) as play_id from p where counted group by all)
select game_id, posteam as team, drive, max(season) filter (where counted) as season, max(week) filter (where counted) as week,
       max(season_type) filter (where counted) as season_type, max(defteam) filter (where counted) as opponent,
       max(yardline_100) filter (where counted and play_id = (
           select s.play_id from starts s where s.game_id = p.game_id and s.posteam = p.posteam and s.drive is not distinct from p.drive)) as start_yardline_100,
       count(*) filter (where counted) as plays, (sum(yards_gained) filter (where counted))::bigint as total_yards,
       (sum(first_down) filter (where counted))::bigint as first_downs, sum(epa) filter (where counted) as total_epa,
       case when max(pass_touchdown) = 1 or max(rush_touchdown) = 1 then 'touchdown'
            when bool_or(interception = 1 or (fumble_lost = 1 and fumbled_1_team = posteam)) then 'turnover'
            when bool_or(play_type = 'field_goal') then 'field_goal' when bool_or(play_type = 'punt') then 'punt' else 'other' end as result
from p group by game_id, posteam, drive having count(*) filter (where counted) > 0"""
