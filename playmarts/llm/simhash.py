"""Near-duplicate detection on 64-bit SimHash fingerprints with vantage-point trees.

A fingerprint's bit is set when more than half of the text's word shingles have
it set in their XXH64. Two documents are linked when their fingerprints differ
in at most ``max_bits`` bits, and linked documents form groups.

Links are found exactly. A tree of vantage points splits the distinct
fingerprints into shards: each node keeps those within its radius on one side
and the rest on the other. By the triangle inequality a fingerprint q can only
have a neighbour on a side that lies within ``max_bits`` of q's own distance to
the vantage point, so q is sent to the shards that satisfy this at every node.
Each shard then splits its own members the same way until few are left.

Rows with a NULL or blank text have no shingles and the fingerprint zero, which
is linked like any other. Rows with equal fingerprints are linked without being
compared. An empty table gives an empty result; columns beside the id and the
text are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import join_hot, read_table, ship, stored
from playmarts.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SHINGLE_SEED = 42
#: Each level of the tree of shards sends fingerprints near its border to both sides. So there are
#: few, large shards, a megabyte of fingerprints each, which split further within their task.
LEAST_DEPTH = 5
SHARD_MEMBERS = 131_072
#: Queries that one task takes at once.
BLOCK_QUERIES = 1 << 20
#: Fingerprints the tree of shards is fitted on.
TREE_SAMPLE = 20_000
LEAF = 256
WORDS_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text.

    Only A-Z are lower-cased and only ASCII white space parts words, which is what
    ``bytes.lower`` and ``bytes.split`` do. A text of fewer words than a shingle is
    one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - size + 1
    for first in range(0, total, WORDS_AT_ONCE):
        part = words[first : first + WORDS_AT_ONCE + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SHINGLE_SEED)
                           for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column, as signed longs with the same bits."""
    ship()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def shard_tree(sample: np.ndarray, depth: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete binary tree, in level order.

    Fitted on a sample, which only decides how even the shards are; the search is
    exact for any vantage points and radii.
    """
    rng = np.random.default_rng(seed)
    points, radii = np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int16)
    held = {0: sample}
    for node in range(len(points)):
        own = held.pop(node)
        points[node] = rng.choice(own) if len(own) else rng.integers(0, 2**63, dtype=np.uint64)
        d = distances(own, points[node])
        radii[node] = int(np.median(d)) if len(own) else 32
        held[2 * node + 1], held[2 * node + 2] = own[d <= radii[node]], own[d > radii[node]]
    return points, radii


def shards_of(prints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) of every shard within ``reach`` bits of each fingerprint; reach 0 gives its own."""
    points, radii = tree
    found, at = [], [(0, np.arange(len(prints)))]
    while at:
        node, rows = at.pop()
        if node >= len(points):
            found.append((rows, np.full(len(rows), node - len(points), np.int64)))
            continue
        d = distances(prints[rows], points[node]).astype(np.int16)
        at.append((2 * node + 1, rows[d <= radii[node] + reach]))
        at.append((2 * node + 2, rows[d > radii[node] - reach]))
    return np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])


def links_within(members: np.ndarray, queries: np.ndarray, max_bits: int, rng=None) -> list[np.ndarray]:
    """Pairs of fingerprints that connect every query with all members within ``max_bits`` of it.

    Members that share a query are linked through its first one, so that a dense
    group gives about as many pairs as it has fingerprints, not their square.
    """
    rng = rng or np.random.default_rng(0)
    if not len(members) or not len(queries):
        return []
    if len(members) > LEAF:
        point = rng.choice(members)
        dm, dq = distances(members, point).astype(np.int16), distances(queries, point).astype(np.int16)
        radius = int(np.median(dm))
        radius -= radius == dm.max()
        near = dm <= radius
        if near.any():
            return (links_within(members[near], queries[dq <= radius + max_bits], max_bits, rng)
                    + links_within(members[~near], queries[dq > radius - max_bits], max_bits, rng))
    found = []
    for start in range(0, len(queries), 8 * LEAF):
        block = queries[start : start + 8 * LEAF]
        q, m = np.nonzero(distances(block[:, None], members[None, :]) <= max_bits)
        if len(q):
            first = m[np.searchsorted(q, np.arange(len(block)) , "left").clip(max=len(q) - 1)][q]
            found.append(np.stack([block[q], members[first]], axis=1)[np.r_[True, q[1:] != q[:-1]]])
            code = np.unique(first * len(members) + m)
            found.append(np.stack([members[code // len(members)], members[code % len(members)]], axis=1))
    return found


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints of column ``print`` that connect all links up to ``max_bits``."""
    ship()
    count = prints.count()
    depth = max(LEAST_DEPTH, math.ceil(math.log2(max(count, 1) / SHARD_MEMBERS)))
    sampled = prints.orderBy(F.xxhash64("print")).limit(TREE_SAMPLE).toPandas()["print"]
    tree = shard_tree(np.sort(sampled.to_numpy(np.int64)).view(np.uint64), depth)
    blocks = math.ceil(count / BLOCK_QUERIES)

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            row, shard = shards_of(own, tree, 0)
            member = [(own[row], shard, np.full(len(row), b), np.ones(len(row), bool)) for b in range(blocks)]
            row, shard = shards_of(own, tree, max_bits)
            asked = [(own[row], shard, (own[row] % np.uint64(blocks)).astype(np.int64), np.zeros(len(row), bool))]
            for p, s, b, m in member + asked:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s), pa.array(b), pa.array(p.view(np.int64)), pa.array(m)], ["shard", "block", "print", "member"])

    def join(group: pa.Table) -> pa.Table:
        own = group.column("print").to_numpy().view(np.uint64)
        member = group.column("member").to_numpy()
        pairs = links_within(own[member], own[~member], max_bits)
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.uint64)
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]].view(np.int64), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (prints.select("print")
            .mapInArrow(deal, "shard long, block long, print long, member boolean")
            .groupBy("shard", "block").applyInArrow(join, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group."""
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("rows")))
    roots = connected_components(linked_fingerprints(prints, max_bits))
    linked = roots.join(prints, roots.node == prints.print).select("node", "root", "least")
    least = linked.groupBy("root").agg(F.min("least").alias("group_least"))
    groups = linked.join(least, "root").select(F.col("node").alias("print"), "group_least")
    named = prints.join(groups, "print", "left").select("print", F.coalesce("group_least", "least").alias("component_id"), "rows")
    return join_hot(rows, stored(named), "print", "rows").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest ``doc_id`` stays, once.

    Rows are told apart by id and text together, so different texts under a NULL or
    repeated id are documents of their own. A row without an id only stays where its
    whole group has none.
    """
    # Hashes skip NULLs; the text's own one parts an id without a text from a text without an id.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("h"), F.hash("text").alias("g"))
    place = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row.doc_id", "h", "g")
    prints = stored(keyed.select(fingerprint(F.col("row.text"), shingle_words).alias("print"), place.alias("place"))
                    .groupBy("print").agg(F.min("place").alias("least")))
    roots = connected_components(linked_fingerprints(prints, max_bits))
    kept = (prints.join(roots, prints.print == roots.node, "left").groupBy(F.coalesce("root", "print").alias("root"))
            .agg(F.min("least").alias("least")).select("least.h", "least.g"))
    return keyed.dropDuplicates(["h", "g"]).join(kept, ["h", "g"], "left_semi").select("row.*")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
