"""Small typed inputs built inside tests; every column not given is NULL.

All ids, names, teams and games in these inputs are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmarts.sources.schemas import RAW_SCHEMAS


def table(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return table(spark, RAW_SCHEMAS[name], rows)
