"""Team ratings that take account of the opponents faced.

A ridge regression per season explains each game's EPA per play by an average, the
offence and the defence. Games are first summed per pair of teams, which keeps all
that the fit needs, so one season's task gets at most a row per pair of teams.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the function below, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS = "season int, team string, offence_rating double, defence_rating double, net_rating double"
#: How many plays of average performance each rating is pulled towards.
PENALTY = 100.0


def solve_ratings(pairs: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Ratings of one season from ``team``, ``opponent``, ``plays`` and ``epa`` summed per pair of teams."""
    teams = np.unique(pairs[["team", "opponent"]].to_numpy(dtype=str))
    n = len(teams)
    offence, defence = (np.searchsorted(teams, pairs[c].to_numpy(dtype=str)) for c in ["team", "opponent"])
    plays, epa = np.zeros((n, n)), np.zeros((n, n))
    np.add.at(plays, (offence, defence), pairs["plays"])
    np.add.at(epa, (offence, defence), pairs["epa"])

    # The normal equations, the average first, then all offences, then all defences.
    by_offence, by_defence = plays.sum(1), plays.sum(0)
    left = np.block([
        [np.array([[plays.sum()]]), by_offence[None, :], by_defence[None, :]],
        [by_offence[:, None], np.diag(by_offence + penalty), plays],
        [by_defence[:, None], plays.T, np.diag(by_defence + penalty)],
    ])
    found = np.linalg.solve(left, np.concatenate([[epa.sum()], epa.sum(1), epa.sum(0)]))
    o, d = found[1 : n + 1], found[n + 1 :]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "offence_rating": o, "defence_rating": d,
                         "net_rating": o - d})


def opponent_adjusted(reg_team_games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each team's offence (higher is better), defence (lower is better) and net rating per season.

    They minimise the squared error of EPA per play, weighted by plays, plus
    ``penalty`` times the squared ratings. Games without an opponent or EPA don't count.
    """
    pairs = (reg_team_games.where(F.col("opponent").isNotNull() & F.col("total_epa").isNotNull())
             .groupBy("season", "team", "opponent").agg(F.sum("plays").alias("plays"), F.sum("total_epa").alias("epa")))
    return pairs.groupBy("season").applyInPandas(lambda season: solve_ratings(season, penalty), RATINGS)
