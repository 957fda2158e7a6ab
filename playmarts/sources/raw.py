"""Reading the four raw sources and conforming them to their declared schemas."""

from __future__ import annotations

import datetime as dt
import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmarts.functions.expressions import current_season
from playmarts.sources.schemas import FIRST_SEASON, RAW_SCHEMAS

log = logging.getLogger(__name__)

SOURCES = tuple(RAW_SCHEMAS)
# Without these a source cannot be used at all.
KEY_COLUMNS = {"pbp": "game_id", "player_stats": "game_id", "rosters": "gsis_id", "schedules": "game_id"}


def source_path(data_dir: str, name: str) -> str:
    """Where a source table lives under ``data_dir``: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def normalize_names(df: DataFrame) -> DataFrame:
    """Fold column names to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def _conformed(present: dict[str, str], field: T.StructField) -> str:
    """SQL text for one declared column; all of them go to Spark in one ``selectExpr``."""
    type_sql = field.dataType.simpleString()
    if field.name not in present:
        return f"CAST(NULL AS {type_sql}) AS `{field.name}`"
    value = f"CAST(`{present[field.name]}` AS {type_sql})"
    if isinstance(field.dataType, T.DoubleType):
        # NaN is not a value here: treat it like the NULL it stands for.
        value = f"nanvl({value}, CAST(NULL AS DOUBLE))"
    return f"{value} AS `{field.name}`"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a batch to the declared schema, column by column.

    Names are matched case-insensitively; a declared column missing from the
    batch becomes a typed NULL, and a column that happens to be all NULL keeps
    its declared type. That is what lets seasons with drifting inferred types
    be appended to one table. Columns not in the declaration are not stored.
    """
    present = {c.lower(): c for c in df.columns}
    return df.selectExpr(*[_conformed(present, f) for f in schema.fields])


def season_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The ``season=<year>`` folders of a table, by year; none for a table that isn't split by season."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = ((re.fullmatch(r"season=(\d+)", s.getPath().getName()), s) for s in files.listStatus(folder) if s.isDirectory())
    return {int(m[1]): s.getPath().toString() for m, s in found if m}


def _checked(df: DataFrame, name: str) -> DataFrame:
    """``df`` conformed; missing columns are logged, and a missing key is an error."""
    df = normalize_names(df)
    missing = [c for c in RAW_SCHEMAS[name].fieldNames() if c not in df.columns]
    if KEY_COLUMNS[name] in missing:
        raise ValueError(f"{name} has no column {KEY_COLUMNS[name]}")
    if missing:
        log.warning("%s lacks columns, which are NULL: %s", name, ", ".join(missing))
    return conform(df, RAW_SCHEMAS[name])


def read_source(spark: SparkSession, data_dir: str, name: str, seasons: list[int] | None = None) -> DataFrame:
    """One raw source, or some seasons of it, conformed to its declared schema.

    A source split into ``season=<year>`` folders is read and cast folder by
    folder, because a column that is all NULL in one season may be typed as a
    number there and as text in the next.
    """
    path = source_path(data_dir, name)
    folders = season_folders(spark, path)
    if not folders:
        return scan_seasons(_checked(spark.read.parquet(path), name), seasons)
    parts = [_checked(spark.read.parquet(folder).withColumn("season", F.lit(season)), name)
             for season, folder in sorted(folders.items()) if seasons is None or season in seasons]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_SCHEMAS[name])


def scan_seasons(df: DataFrame, seasons: list[int] | None) -> DataFrame:
    """Keep rows of the given seasons (all rows when ``seasons`` is None).

    The filter reaches the Parquet scan, so a source split by season skips
    the other seasons' folders and a single table skips row groups by their
    season statistics.
    """
    if seasons is None:
        return df
    return df.where(F.col("season").isin([int(s) for s in seasons]))


def season_window(as_of: DataFrame, first: int = FIRST_SEASON) -> DataFrame:
    """Seasons ``first`` through the season current on each ``as_of`` date, ascending.

    ``as_of`` is a frame with a date column ``as_of`` (normally one row). The
    season of year Y starts on the Thursday after Labor Day; no rows come out
    when the current season is before ``first``.
    """
    last = current_season(F.col("as_of"))
    seasons = F.when(last >= F.lit(first), F.sequence(F.lit(first), last)).otherwise(
        F.array().cast("array<int>"))
    return as_of.select(F.explode(seasons).alias("season")).select(F.col("season").cast("int"))


def latest_gameday(stg_schedules: DataFrame) -> DataFrame:
    """One row: the latest ``gameday`` date in the schedules, as ``as_of``."""
    return stg_schedules.agg(F.max("gameday").alias("as_of"))


def current_season_on(as_of: dt.date) -> int:
    """Plain-Python form of the season rollover, used to choose what a load covers."""
    labor_day = dt.date(as_of.year, 9, 1)
    while labor_day.weekday() != 0:
        labor_day += dt.timedelta(days=1)
    kickoff = labor_day + dt.timedelta(days=3)
    return as_of.year if as_of >= kickoff else as_of.year - 1


def seasons_through(as_of: dt.date, first: int = FIRST_SEASON) -> list[int]:
    """``first`` through the season current on ``as_of``; empty if that is before ``first``."""
    return list(range(first, current_season_on(as_of) + 1))
