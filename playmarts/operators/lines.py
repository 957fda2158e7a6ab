"""Per-role game lines: one row per player and game for a single role.

A play is a passing line of its passer, a rushing line of its rusher and a
receiving line of its receiver. Two-point tries are left out, so the totals
agree with official box scores. These single-role aggregates are also the
pieces the player-game fact merges; the fact computes all three roles in one
pass over the plays (see ``facts.fct_player_game``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmarts.functions.expressions import not_two_point

# Context columns every line carries, each the greatest value in its group.
CONTEXT = ["player_name", "season", "week", "season_type", "team", "opponent"]

# Measures per role as (output column, aggregate, play column). "count" counts lines.
PASSING_MEASURES = [
    ("pass_attempts", "sum", "pass_attempt"),
    ("completions", "sum", "complete_pass"),
    ("passing_yards", "sum", "passing_yards"),
    ("passing_tds", "sum", "pass_touchdown"),
    ("interceptions", "sum", "interception"),
    ("sacks", "sum", "sack"),
    ("air_yards", "sum", "air_yards"),
    ("cpoe", "avg", "cpoe"),
    ("passing_epa", "sum", "epa"),
    ("passing_epa_per_play", "avg", "epa"),
    ("passing_success_rate", "avg", "success"),
]

RUSHING_MEASURES = [
    ("carries", "sum", "rush_attempt"),
    ("rushing_yards", "sum", "rushing_yards"),
    ("rushing_tds", "sum", "rush_touchdown"),
    ("rushing_epa", "sum", "epa"),
    ("rushing_epa_per_play", "avg", "epa"),
    ("rushing_success_rate", "avg", "success"),
]

RECEIVING_MEASURES = [
    ("targets", "count", None),
    ("receptions", "sum", "complete_pass"),
    ("receiving_yards", "sum", "receiving_yards"),
    ("receiving_tds", "sum", "pass_touchdown"),
    ("receiving_epa", "sum", "epa"),
    ("receiving_epa_per_play", "avg", "epa"),
    ("receiving_success_rate", "avg", "success"),
]

# role -> (id column, name column, measures), in the order roles are merged.
ROLES = {
    "passing": ("passer_player_id", "passer_player_name", PASSING_MEASURES),
    "rushing": ("rusher_player_id", "rusher_player_name", RUSHING_MEASURES),
    "receiving": ("receiver_player_id", "receiver_player_name", RECEIVING_MEASURES),
}


def measure_agg(kind: str, value: Column) -> Column:
    """Aggregate ``value`` (NULL where the row is not a line) the way ``kind`` says.

    A line count is a sum of ones rather than ``count``: it must stay NULL,
    not 0, for a player with no line in that role.
    """
    if kind == "sum":
        return F.sum(value)
    if kind == "avg":
        return F.avg(value)
    if kind == "count":
        return F.sum(value).cast("bigint")
    raise ValueError(kind)


def game_lines(stg_pbp: DataFrame, role: str) -> DataFrame:
    """One row per (player_id, game_id) for ``role``: passing, rushing or receiving."""
    id_col, name_col, measures = ROLES[role]
    inputs = sorted({src for _, _, src in measures if src})
    plays = stg_pbp.where(F.col(id_col).isNotNull() & not_two_point()).select(
        F.col(id_col).alias("player_id"),
        "game_id",
        F.col(name_col).alias("player_name"),
        "season", "week", "season_type",
        F.col("posteam").alias("team"),
        F.col("defteam").alias("opponent"),
        *inputs,
    )
    return plays.groupBy("player_id", "game_id").agg(
        *[F.max(c).alias(c) for c in CONTEXT],
        *[measure_agg(kind, F.col(src) if src else F.lit(1)).alias(name)
          for name, kind, src in measures],
    )


def passing_game_lines(stg_pbp: DataFrame) -> DataFrame:
    """Passing totals and rates per passer and game."""
    return game_lines(stg_pbp, "passing")


def rushing_game_lines(stg_pbp: DataFrame) -> DataFrame:
    """Rushing totals and rates per rusher and game."""
    return game_lines(stg_pbp, "rushing")


def receiving_game_lines(stg_pbp: DataFrame) -> DataFrame:
    """Targets, receiving totals and rates per receiver and game."""
    return game_lines(stg_pbp, "receiving")


# Reference SQL over the raw ``pbp`` table (DuckDB dialect), used to test the lines.
def _lines_sql(id_col: str, name_col: str, measures_sql: str) -> str:
    return f"""
select {id_col} as player_id, game_id, max({name_col}) as player_name, max(season) as season,
       max(week) as week, max(season_type) as season_type, max(posteam) as team,
       max(defteam) as opponent, {measures_sql}
from pbp
where {id_col} is not null and coalesce(two_point_attempt, 0) = 0
group by {id_col}, game_id
"""


PASSING_GAME_LINES_SQL = _lines_sql("passer_player_id", "passer_player_name", """
       sum(pass_attempt)::bigint as pass_attempts, sum(complete_pass)::bigint as completions,
       sum(passing_yards)::bigint as passing_yards, sum(pass_touchdown)::bigint as passing_tds,
       sum(interception)::bigint as interceptions, sum(sack)::bigint as sacks,
       sum(air_yards)::bigint as air_yards, avg(cpoe) as cpoe, sum(epa) as passing_epa,
       avg(epa) as passing_epa_per_play, avg(success) as passing_success_rate""")

RUSHING_GAME_LINES_SQL = _lines_sql("rusher_player_id", "rusher_player_name", """
       sum(rush_attempt)::bigint as carries, sum(rushing_yards)::bigint as rushing_yards,
       sum(rush_touchdown)::bigint as rushing_tds, sum(epa) as rushing_epa,
       avg(epa) as rushing_epa_per_play, avg(success) as rushing_success_rate""")

RECEIVING_GAME_LINES_SQL = _lines_sql("receiver_player_id", "receiver_player_name", """
       count(*) as targets, sum(complete_pass)::bigint as receptions,
       sum(receiving_yards)::bigint as receiving_yards, sum(pass_touchdown)::bigint as receiving_tds,
       sum(epa) as receiving_epa, avg(epa) as receiving_epa_per_play,
       avg(success) as receiving_success_rate""")
