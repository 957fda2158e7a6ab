"""The two facts maintained continuously from plays arriving as files.

Plays are read with Structured Streaming from a landing folder. The same fact
definitions as the batch build aggregate them, in their single-aggregation
form (a streaming query allows one stateful aggregate); Spark keeps the running sums,
counts and maxima per (player or team, game) in its state store, so a late
play of an old game simply updates that game's row, and repeated rows count
each time as in the batch build. No watermark is set: a game stays open to
late plays for good, and the state holds one entry per fact row.

Each micro-batch emits the rows whose aggregates changed (update mode). They
are appended to a change log under ``<table>/changes/epoch=<id>``, written
with overwrite for that epoch only, so a micro-batch replayed after a restart
rewrites the same folder instead of adding to it. Together with the query's
checkpoint this makes restarts lose and double-count nothing. The current
table is the latest change per key, chosen with ``max_by`` (an aggregate
Spark combines map-side, so a hot key never lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.operators.facts import (
    FCT_PLAYER_GAME_COLUMNS,
    FCT_TEAM_GAME_COLUMNS,
    fct_player_game,
    fct_team_game,
)
from playmarts.operators.staging import stg_pbp
from playmarts.session import shared_dir
from playmarts.sources.raw import conform
from playmarts.sources.schemas import RAW_PBP
from playmarts.sources.store import new_id

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FACTS = {
    "fct_team_game": (fct_team_game, ["team", "game_id"], FCT_TEAM_GAME_COLUMNS),
    "fct_player_game": (fct_player_game, ["player_id", "game_id"], FCT_PLAYER_GAME_COLUMNS),
}


def play_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays appended as Parquet files to ``landing_dir``, conformed to the plays schema."""
    reader = spark.readStream.schema(RAW_PBP)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return conform(reader.parquet(landing_dir), RAW_PBP)


def _append_changes(table_dir: str):
    def write_batch(changed: DataFrame, epoch_id: int) -> None:
        (changed.write.mode("overwrite")
         .parquet(f"{table_dir}/changes/epoch={int(epoch_id)}"))
    return write_batch


def run_fact_stream(spark: SparkSession, fact: str, landing_dir: str, table_dir: str,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None,
                    checkpoint_dir: str | None = None) -> None:
    """Process every play file now in ``landing_dir`` into ``fact`` and stop.

    Uses the available-now trigger, so a scheduler can run it repeatedly;
    call it again after new files land (or after a crash) and it picks up
    exactly where its checkpoint left off.
    """
    build, _, _ = FACTS[fact]
    plays = stg_pbp(play_stream(spark, landing_dir, file_glob, max_files_per_trigger))
    # The state holds a row of sums per fact row for good: keep it on disk, not in the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (
        build(plays, two_phase=False).writeStream
        .outputMode("update")
        .foreachBatch(_append_changes(table_dir))
        .option("checkpointLocation", checkpoint_dir or f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Epoch covered by the newest compacted snapshot, if any (read from its commit files)."""
    try:
        marks = spark.read.parquet(f"{table_dir}/snapshot_commits")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return marks.agg(F.max("upto")).first()[0]


def current_fact(spark: SparkSession, fact: str, table_dir: str) -> DataFrame:
    """The fact as of the latest processed micro-batch: the newest change per key.

    Reads the newest compacted snapshot (if any) plus only the change folders
    after it; partition pruning on ``epoch`` skips everything older.
    """
    _, keys, columns = FACTS[fact]
    upto = _latest_snapshot(spark, table_dir)
    changes = spark.read.parquet(f"{table_dir}/changes")
    if upto is not None:
        snapshot = (spark.read.parquet(f"{table_dir}/snapshots/upto={upto}")
                    .withColumn("epoch", F.lit(upto).cast(changes.schema["epoch"].dataType)))
        changes = changes.where(F.col("epoch") > F.lit(upto)).unionByName(snapshot)
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), F.col("epoch"))
    return (changes.groupBy(*keys).agg(latest.alias("row"))
            .select(*keys, "row.*").select(*columns))


def compact_fact(spark: SparkSession, fact: str, table_dir: str) -> int | None:
    """Write the current fact as a snapshot so later reads skip the older changes.

    The snapshot is written to its own folder first and becomes visible only
    when its commit file is appended, so a compaction that dies half-way
    changes nothing. Returns the epoch the snapshot covers.
    """
    changes = spark.read.parquet(f"{table_dir}/changes")
    upto = changes.agg(F.max("epoch")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, table_dir):
        return upto
    snapshot = current_fact(spark, fact, table_dir)
    snapshot.write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={int(upto)}")
    (spark.createDataFrame([(int(upto),)], "upto bigint").coalesce(1)
     .write.mode("append").parquet(f"{table_dir}/snapshot_commits"))
    return int(upto)


def _stream_job(spark: SparkSession, data_dir: str, fact: str, table_dir: str | None) -> DataFrame:
    table_dir = table_dir or f"{shared_dir(spark)}/playmarts-stream-{fact}-{new_id()}"
    # A path with a wildcard is listed whether it is one file or a folder of them.
    run_fact_stream(spark, fact, f"{data_dir.rstrip('/')}/pbp.parque[t]", table_dir)
    return current_fact(spark, fact, table_dir)


def stream_fct_team_game(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Maintain the team-game fact from the plays in ``data_dir`` read as a stream."""
    return _stream_job(spark, data_dir, "fct_team_game", table_dir)


def stream_fct_player_game(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Maintain the player-game fact from the plays in ``data_dir`` read as a stream."""
    return _stream_job(spark, data_dir, "fct_player_game", table_dir)
