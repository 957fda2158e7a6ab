"""Approximate nearest neighbours by inner product with a permutation index.

A vector is represented by the order of its nearest pivots. Every pivot has an
inverted file of the vectors that count it among their nearest, with its place in
their order. A query reads the files of its own nearest pivots, ranks vectors by
the footrule distance of the two orders, and compares the best with the exact
inner product in double precision.

The index is split by vector into shards of bounded size and the queries into
blocks, so each task holds one shard and one block. Equal vectors are one entry of
the index that stands for all of them. Vectors are first lifted by one dimension
to equal length, which makes the largest inner product the nearest direction.

Vectors that are NULL, zero, hold a NULL or non-finite component or differ from the
most common length take no part. Rows that repeat an id count once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmarts.llm.common import read_table, ship, stored

PIVOTS = 256
#: A vector is posted under an eighth of the pivots; a query reads the files of a quarter of them.
VECTOR_PIVOTS, QUERY_PIVOTS = 32, 64
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192
#: How much of a shard is compared exactly: this share of it, and at least so many vectors for each one asked for.
COMPARED_SHARE, COMPARED_LEAST = 0.15, 10
QUERY_EVERY = 20


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled into the unit ball with a further component that makes them unit length."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.clip(1 - (scaled**2).sum(1, keepdims=True), 0, None))]).astype(np.float32)


class PermutationIndex:
    """The inverted files of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.vectors, entry = np.unique(vectors[order], axis=0, return_inverse=True)
        by_entry = np.argsort(entry.ravel(), kind="stable")
        self.ids = np.split(ids[order][by_entry], np.cumsum(np.bincount(entry.ravel()))[:-1])
        self.pivots = pivots
        places = self.order(lifted(self.vectors, longest), VECTOR_PIVOTS)
        entries, place = np.indices(places.shape).reshape(2, -1)
        by_pivot = np.argsort(places.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(places.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(entries[by_pivot], ends), np.split(place[by_pivot].astype(np.int32), ends)))

    def order(self, lifted_vectors: np.ndarray, nearest: int) -> np.ndarray:
        return np.argsort(-(lifted_vectors @ self.pivots.T), axis=1, kind="stable")[:, :nearest]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, nearest first, without the query's own.

        With absent pivots placed after the last, two orders' footrule distance is a
        constant less twice the sum, over shared pivots, of how far the later of both
        places is from the end; that sum is what the files add up.
        """
        shared = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            entries, places = self.files[pivot]
            shared[entries] += QUERY_PIVOTS - np.maximum(places, place)
        compared = min(len(shared), max(COMPARED_LEAST * top, math.ceil(COMPARED_SHARE * len(shared))))
        entries = np.argpartition(-shared, compared - 1)[:compared]
        scores = self.vectors[entries] @ query
        if len(scores) > top + 1:
            best = scores >= np.partition(scores, -top - 1)[-top - 1]
            entries, scores = entries[best], scores[best]
        groups = [self.ids[e][: top + 1] for e in entries]
        ids, scores = np.concatenate(groups), np.repeat(scores, [len(g) for g in groups])
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        first = np.lexsort((ids, -scores))[:top]
        return ids[first], scores[first]


def _vectors(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part in a search."""
    fine = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id is not null and exists(vector, x -> x <> 0)"
                   " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    common = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("vector") == (common["n"] if common else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(vectors: DataFrame, is_query: str, top: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row whose ``id`` meets the SQL condition ``is_query``, its ``top`` nearest other rows."""
    ship()
    rows = stored(usable_vectors(vectors, id_col, vector_col))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, queries, longest = rows.agg(F.count("*"), F.count_if(F.expr(is_query)), F.max(length)).first()
    result = "query_id long, vec_id long, score double"
    if not queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id")).limit(4 * PIVOTS).collect()])
    distinct = np.sort(np.unique(sample, axis=0, return_index=True)[1])[:PIVOTS]
    pivots = lifted(sample[distinct], longest)
    shards, blocks = math.ceil(count / SHARD_VECTORS), math.ceil(queries / BLOCK_QUERIES)

    def search(group: pa.Table) -> pa.Table:
        ids, asked, own = group.column("id").to_numpy(), group.column("asked").to_numpy(), _vectors(group)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.any() and not asked.all():
            index = PermutationIndex(ids[~asked], own[~asked], pivots, longest)
            queries = own[asked]
            lengths = np.linalg.norm(queries, axis=1, keepdims=True)
            orders = index.order(np.hstack([queries / lengths, np.zeros_like(lengths)]).astype(np.float32), QUERY_PIVOTS)
            for i, query, order in zip(ids[asked].tolist(), queries, orders):
                near, scores = index.search(i, query, order, top)
                found.append((np.full(len(near), i), near, scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    place = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("id", "vector", F.lit(False).alias("asked"), place(shards, 1).alias("shard"), spread(blocks).alias("block"))
    asked = rows.where(is_query).select("id", "vector", F.lit(True).alias("asked"), spread(shards).alias("shard"),
                                        place(blocks, 2).alias("block"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (held.unionByName(asked).groupBy("shard", "block").applyInArrow(search, result)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), f"id % {QUERY_EVERY} = 0", 20)
