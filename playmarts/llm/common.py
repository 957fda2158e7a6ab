"""Helpers shared by the training-data operators."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.session import shared_dir

HOT_KEYS = 1000
BROADCAST_KEYS = 1_000_000


@cache
def _ship(application: str) -> None:
    top = Path(__file__).parents[2]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/playmarts", "zip", top, "playmarts")
    SparkSession.active().sparkContext.addPyFile(archive)


def ship() -> None:
    """Give the executors this package, once per application, so that their Python workers can import it."""
    _ship(SparkSession.active().sparkContext.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder: computed once, safe from lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_hot(rows: DataFrame, found: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``found`` by ``key``, whose row in ``found`` says in ``count`` how many rows have it.

    A key may hold much of all rows, and a shuffle would bring them to one task. Keys with more than
    one in ``HOT_KEYS`` of the rows are fewer than that, so they are broadcast and their rows stay where they are.
    """
    hot = F.col(count) > (found.agg(F.sum(count)).first()[0] or 0) / HOT_KEYS
    few = F.broadcast(found.where(hot).drop(count))
    rest = rows.join(few.select(key), key, "left_anti").join(found.where(~hot).drop(count), key)
    return rows.join(few, key).unionByName(rest)


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key is among ``keys``, a stored table with one column of different numbers.

    Up to ``BROADCAST_KEYS`` of them are broadcast, so that the other rows aren't shuffled.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, keys.columns[0], "left_semi")


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of each row: the CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def slices(batches, max_bytes: int = 8 << 20):
    """Arrow batches cut so that each holds about ``max_bytes``, or a single row if that is longer.

    Keeps the memory of a Python worker in proportion to a slice rather than to
    a batch, which may hold thousands of long texts.
    """
    for batch in batches:
        if isinstance(batch, pa.RecordBatch) and batch.num_rows:
            rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class, the same ones every time.

    The ids are chosen from the narrow labels table by hash; only the chosen
    documents' texts leave the scan. NULL texts count as empty, NULL labels are left out.
    """
    of_class = [labels.where(F.col(label) == k).groupBy("doc_id").agg(F.min(label).alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(of_class[0].unionByName(of_class[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").collect()
    return [(r["text"] or "", r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"] or ""))]
