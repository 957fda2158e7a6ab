"""A folder of versioned Parquet tables with an append-only commit log.

Every write goes to a fresh version folder, ``<root>/<table>/v<version>/``,
that no reader looks at until a commit names it. A commit appends one small
file to ``<root>/_commits/`` listing, per season (or once for a table that is
not split by season), the version folder that holds those rows and how many
rows it has. The current state of a table is its latest commit.

That gives, with plain Parquet and no table format:

* atomic replacement: a job that dies before its commit leaves the table as it was;
* reruns that never duplicate: a rerun writes a new version and commits it;
* season-level replacement: a commit may point some seasons at a new version
  and keep the others on their old folders, which stay byte for byte the same;
* gating: a mart that fails its checks is simply not committed, and readers
  keep seeing the last published version.

Season-split tables are written with ``partitionBy("season")`` so reads of a
few seasons prune to those folders.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmarts.session import shared_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("commit_id", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("season", T.IntegerType(), True),
    T.StructField("rows", T.LongType(), False),
    T.StructField("committed_at_ms", T.LongType(), False),
])


@dataclass(frozen=True)
class Entry:
    """Where the rows of one season (None: the whole table) of a table live."""
    path: str
    season: int | None
    rows: int


def new_id() -> str:
    """Sortable unique id: zero-padded nanoseconds, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def materialized(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it from there.

    For an intermediate result that several branches of one job read: each
    branch would otherwise prune it differently and recompute it from the raw
    plays, one full scan per branch. Written as Parquet (rather than an RDD
    checkpoint) each branch still reads only its columns, and a table split by
    ``partition_by`` lets season filters, even ones only known at run time,
    skip folders. It also cuts the lineage: a lost executor never forces a
    recompute from the raw tables.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/playmarts-materialized/{new_id()}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


class TableStore:
    """Versioned tables under ``root`` (a shared folder every executor can reach).

    One job writes to a warehouse at a time (refreshes are serialised, as a
    weekly full reload would be); a store object reads the commit log once and
    then keeps its own commits in memory, so open a new one (or call
    ``reload``) to see commits made elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, list[Entry]] | None = None

    # --- writing ---------------------------------------------------------------------------------

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v{version}"

    @staticmethod
    def _counted_write(df: DataFrame, path: str, partition_by: str | None = None) -> int:
        """Write ``df`` to ``path`` and return its row count, observed during the write."""
        seen = Observation()
        if partition_by:
            df = df.hint("rebalance", partition_by)
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return int(seen.get["rows"])

    def write(self, table: str, df: DataFrame, by_season: bool) -> list[Entry]:
        """Write ``df`` as a new, uncommitted version; return its entries with row counts.

        A season-split version is counted per season from the written files'
        footers (no pass over the data); a whole table is counted while written.
        """
        path = self.version_path(table, new_id())
        if by_season:
            if not self._counted_write(df, path, "season"):
                return []
            counts = self.spark.read.parquet(path).groupBy("season").count().collect()
            if any(r["season"] is None for r in counts):
                # Never drop rows silently: a season-split table cannot place them.
                raise ValueError(f"{table}: rows without a season cannot be stored by season")
            return [Entry(path, int(r["season"]), int(r["count"])) for r in counts]
        return [Entry(path, None, self._counted_write(df, path))]

    def write_season(self, table: str, df: DataFrame, season: int, version: str) -> Entry:
        """Write one season's rows into ``version`` of a season-split table."""
        path = self.version_path(table, version)
        rows = self._counted_write(df.drop("season"), f"{path}/season={int(season)}")
        return Entry(path, int(season), rows)

    def commit(self, table: str, entries: list[Entry]) -> None:
        """Make ``entries`` the table's current state in one appended commit file."""
        self.commit_many({table: entries})

    def commit_many(self, tables: dict[str, list[Entry]]) -> None:
        """Replace several tables at once: one appended commit file names them all."""
        commit_id, now = new_id(), int(time.time() * 1000)
        rows = []
        for table, entries in tables.items():
            rows += [(table, commit_id, e.path, e.season, int(e.rows), now) for e in entries]
            if not entries:
                # An empty table still needs a commit, so that it replaces older content.
                rows.append((table, commit_id, "", None, 0, now))
        # Built from literals on the JVM side; one task writes the one commit file.
        records = F.array(*[
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, COMMIT_SCHEMA.fields)])
            for r in rows])
        (self.spark.range(1).select(F.inline(records)).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        for table, entries in tables.items():
            self._log()[table] = [e for e in entries if e.path]

    # --- reading ---------------------------------------------------------------------------------

    def _log(self) -> dict[str, list[Entry]]:
        """Latest entries of every table, read from the commit log on first use."""
        if self._current is None:
            current: dict[str, list[Entry]] = {}
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
                latest = log.groupBy("table_name").agg(F.max("commit_id").alias("commit_id"))
                for r in log.join(latest, ["table_name", "commit_id"]).collect():
                    entries = current.setdefault(r["table_name"], [])
                    if r["path"]:
                        entries.append(Entry(r["path"], r["season"], r["rows"]))
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
            self._current = current
        return self._current

    def reload(self) -> None:
        """Forget what was read from the commit log; the next read sees every commit."""
        self._current = None

    def entries(self, table: str) -> list[Entry] | None:
        """The latest commit's entries, or None if the table was never committed."""
        entries = self._log().get(table)
        return None if entries is None else list(entries)

    def exists(self, table: str) -> bool:
        return self.entries(table) is not None

    def rows(self, table: str) -> int:
        entries = self.entries(table)
        return sum(e.rows for e in entries) if entries else 0

    def read(self, table: str, schema: T.StructType, seasons: list[int] | None = None,
             entries: list[Entry] | None = None) -> DataFrame:
        """The table's current rows, optionally only some seasons, in ``schema`` column order.

        ``entries`` reads a version that is written but not committed yet.
        """
        entries = (self.entries(table) or []) if entries is None else entries
        if seasons is not None:
            wanted = {int(s) for s in seasons}
            entries = [e for e in entries if e.season is None or e.season in wanted]
        by_path: dict[str, list[int | None]] = {}
        for e in entries:
            by_path.setdefault(e.path, []).append(e.season)
        parts = []
        for path, path_seasons in by_path.items():
            part = self.spark.read.schema(schema).parquet(path)
            if None not in path_seasons:
                part = part.where(F.col("season").isin(path_seasons))
            elif seasons is not None:
                part = part.where(F.col("season").isin(list(seasons)))
            parts.append(part.select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)
