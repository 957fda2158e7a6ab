"""Staging: thin, lazy projections over the raw tables.

Staging fixes names and the two text-to-date/time casts; it never filters,
deduplicates or trims. Because these are plain projections, Catalyst folds
them into whatever reads them and prunes the Parquet scan to the columns the
final query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmarts.functions.expressions import cast_date, cast_time_text
from playmarts.sources.schemas import (
    PLAYER_STATS_SHOWN_COLUMNS,
    RAW_PLAYER_STATS,
    RAW_ROSTERS,
    RAW_SCHEDULES,
    STAGED_PBP_COLUMNS,
)


def stg_pbp(raw_pbp: DataFrame) -> DataFrame:
    """The 51 play columns the marts read; every row kept as it is."""
    return raw_pbp.select(*STAGED_PBP_COLUMNS)


def stg_player_stats(raw_player_stats: DataFrame) -> DataFrame:
    """All 150 box-score columns, values and types unchanged."""
    return raw_player_stats.select(*RAW_PLAYER_STATS.fieldNames())


def stg_rosters(raw_rosters: DataFrame) -> DataFrame:
    """The 36 roster columns with ``birth_date`` as a date."""
    return raw_rosters.select(*[
        cast_date("birth_date").alias("birth_date") if name == "birth_date" else F.col(name)
        for name in RAW_ROSTERS.fieldNames()
    ])


def stg_schedules(raw_schedules: DataFrame) -> DataFrame:
    """The 46 schedule columns, ``gameday`` as a date and ``gametime`` as ``HH:mm:ss`` text."""
    casts = {
        "gameday": cast_date("gameday").alias("gameday"),
        "gametime": cast_time_text("gametime").alias("gametime"),
    }
    return raw_schedules.select(*[casts.get(name, F.col(name)) for name in RAW_SCHEDULES.fieldNames()])


# Reference SQL (DuckDB dialect) over the raw tables.
STG_PBP_SQL = f"select {', '.join(STAGED_PBP_COLUMNS)} from pbp"

STG_PLAYER_STATS_SQL = f"select {', '.join(PLAYER_STATS_SHOWN_COLUMNS)} from player_stats"

STG_ROSTERS_SQL = "select {} from rosters".format(", ".join(
    "try_cast(birth_date as date) as birth_date" if c == "birth_date" else c
    for c in RAW_ROSTERS.fieldNames()))

STG_SCHEDULES_SQL = "select {} from schedules".format(", ".join(
    {"gameday": "try_cast(gameday as date) as gameday",
     "gametime": "cast(try_cast(gametime as time) as varchar) as gametime"}.get(c, c)
    for c in RAW_SCHEDULES.fieldNames()))
