"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Two documents link when at least ``LEAST_SHARE`` hundredths of their distinct shingles are
common to both. Sets are compared within tiles. A tile belongs to a band of set sizes, wide
enough that linked sets meet in the band of the larger one, where they differ in a known
number of shingles at most. The space of shingle hashes is cut into more parts than that, so
linked sets are equal in some part: a tile holds the sets of a band that are equal in one
part. A few parts are to spare, and no set posts its smallest ones: parts with few shingles or
none are equal in many sets that have little else in common.

A tile may hold a large group of copies. So every set is first compared with one set alone,
the one that leads most of its tiles. Where a tile's sets are in one component by then, there
is nothing left to find. In other tiles, the sets outside the largest component are compared
with all others, in chunks of bounded size. Hashed bitmaps come first, a tenth as long as the
texts: their bit counts bound the overlap from above. Only sets in pairs that pass are sent on
as texts, once for all tiles that leave the same ones, to have their sorted shingles
intersected. No link between components is lost, and links within one need not be listed.

Documents with equal texts are one set. NULL and blank texts have no shingles and link with
nothing, not even each other; a text with fewer words than a shingle is one shingle. A NULL id
is never a component's smallest unless there is no other. Repeated rows get the same answer
each. Texts are told apart by 64-bit hashes. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import join_hot, read_table, ship, slices, stored, with_keys
from playmarts.llm.components import connected_components
from playmarts.sources.store import materialized

SHINGLE_WORDS = 3
#: Hundredths of the shingles of both sets that must be common.
LEAST_SHARE = 90
#: Each band reaches to sets this much larger than the band before. It must be more than 100 / LEAST_SHARE.
BAND_GROWTH = 1.4
#: One task compares at most about this many sets with as many others.
CHUNK_SETS = 1024
#: For each shingle that linked sets may differ in, the hashes are cut into this many parts beyond those needed.
SPARE_PARTS = 0.25
#: An odd number that spreads hashes over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word, made when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingles(text: str | None, known: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; only A-Z are lower-cased and only ASCII white space parts words."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(codes))
    found = np.ones(len(codes) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        found = spread(found * SPREAD + codes[k : k + len(found)])
    return np.unique(found)


def spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * SPREAD
    return hashes ^ hashes >> np.uint64(29)


def band(size: int, least: int = LEAST_SHARE) -> tuple[int, int]:
    """The number of a set's band and how many shingles linked sets there differ in at most.

    Sets of s and t shingles with u in all have at most u (100 - least) / 100 of them in one
    set only, and s + t is at least u (100 + least) / 100.
    """
    number, top = 0, 8
    while top < size:
        number, top = number + 1, int(top * BAND_GROWTH) + 1
    return number, 2 * top * (100 - least) // (100 + least)


def tiles_of(found: np.ndarray, least: int = LEAST_SHARE) -> np.ndarray:
    """The tiles of a set: those of its own band, and of the next if a set it may link with is there.

    With k parts to spare, linked sets are equal in k + 1 parts or more. They rank these alike by
    size, so the largest has k smaller ones in both sets, and neither leaves it out with its k smallest.
    """
    tiles = [np.zeros(0, np.uint64)]
    if len(found):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread(found))))
        for number, differing in sorted({band(len(found), least), band(len(found) * 100 // least, least)}):
            spare = int(np.ceil(differing * SPARE_PARTS))
            # Parts are ranges of equal width, so each is a stretch of the sorted hashes.
            part = np.arange(differing + 1 + spare, dtype=np.uint64)
            cuts = np.append(np.searchsorted(found, part * np.uint64((2**64 - 1) // len(part))), len(found))
            posted = np.argsort(np.diff(cuts), kind="stable")[spare:]
            tiles.append(spread(sums[cuts[1:]] - sums[cuts[:-1]] + spread(part + np.uint64(number << 40)))[posted])
    return np.concatenate(tiles)


def bitmap(found: np.ndarray) -> np.ndarray:
    """A bit for each hash, among two to four times as many bits as the set has shingles."""
    width = max(64, 1 << (2 * len(found)).bit_length())
    bits = np.zeros(width, bool)
    bits[(found & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def folded(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows as wide as the smallest of them; wider ones are folded onto that width."""
    width = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, width)) for m in maps])


def passing(a: int, component: np.ndarray, sizes: np.ndarray, maps: np.ndarray, least: int) -> np.ndarray:
    """The sets outside the component of set ``a`` that it may link with, by the bound of their bitmaps."""
    other = np.flatnonzero(component != component[a])
    own, theirs = maps[a], maps[other]
    overlap = np.minimum(sizes[a] - np.bitwise_count(own & ~theirs).sum(axis=1, dtype=np.int64),
                         sizes[other] - np.bitwise_count(theirs & ~own).sum(axis=1, dtype=np.int64))
    return other[100 * overlap >= least * (sizes[a] + sizes[other] - overlap)]


def links(sets: list[np.ndarray], component: np.ndarray, asked: np.ndarray, least: int = LEAST_SHARE) -> list[tuple[int, int]]:
    """Linked pairs that connect the components of the ``asked`` sets with all others they have links to."""
    component, sizes, found = component.copy(), np.array([len(s) for s in sets]), []
    maps = folded([bitmap(s) for s in sets])
    for a in np.flatnonzero(asked):
        for b in passing(a, component, sizes, maps, least):
            if component[a] != component[b]:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= least * (sizes[a] + sizes[b] - common):
                    found.append((a, b))
                    component[component == component[b]] = component[a]
    return found


def described(docs: DataFrame, size: int, least: int) -> DataFrame:
    """``id``, ``node`` (a hash of the text), number of shingles ``n`` and ``tiles`` of every row."""
    ship()
    id_type = docs.schema["id"].dataType.simpleString()

    def describe(batches):
        for part in slices(batches):
            known, counts, tiles = WordHashes(), [], []
            for text in part.column(2):
                found = shingles(text.as_py(), known, size)
                counts.append(len(found))
                tiles.append(tiles_of(found, least))
            ends = pa.array(np.cumsum([0, *map(len, tiles)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tiles).view(np.int64)))], ["id", "node", "n", "tiles"])

    return docs.select("id", "node", "text").mapInArrow(describe, f"id {id_type}, node long, n long, tiles array<long>")


def compared(dealt: DataFrame, texts: DataFrame, size: int, least: int) -> DataFrame:
    """Links (a, b) between the sets of each ``tile`` and ``chunk``, of which those ``asked`` are compared with all."""

    def compare(group: pa.Table) -> pa.Table:
        known = WordHashes()
        sets = [shingles(t.as_py(), known, size) for t in group.column("text")]
        node, component, asked = (group.column(c).to_numpy() for c in ("node", "component", "asked"))
        pairs = np.array(links(sets, component, asked, least), np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    return dealt.join(texts, "node").groupBy("tile", "chunk").applyInArrow(compare, "a long, b long")


def possible(dealt: DataFrame, texts: DataFrame, size: int, least: int) -> DataFrame:
    """``dealt`` without the sets that link with no other component there, by their bitmaps; equal rests are one."""

    def describe(batches):
        for part in slices(batches):
            known = WordHashes()
            sets = [shingles(t.as_py(), known, size) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([bitmap(s).tobytes() for s in sets], pa.binary())], ["node", "n", "bits"])

    def sift(group: pa.Table) -> pa.Table:
        node, component, asked, n = (group.column(c).to_numpy() for c in ("node", "component", "asked", "n"))
        maps = folded([np.frombuffer(b.as_py(), np.uint64) for b in group.column("bits")])
        kept = np.zeros(len(node), bool)
        for a in np.flatnonzero(asked):
            close = passing(a, component, n, maps, least)
            kept[close] = True
            kept[a] |= len(close) > 0
        node, component = node[kept], component[kept]
        names, counts = np.unique(component, return_counts=True)
        members = np.bitwise_xor.reduce(spread(node.view(np.uint64))).view(np.int64)
        return pa.table({"tile": np.full(len(node), members), "chunk": np.full(len(node), len(node)), "node": node,
                         "component": component, "asked": component != names[counts.argmax()] if len(node) else kept[:0]})

    bits = texts.select("node", "text").mapInArrow(describe, "node long, n long, bits binary")
    return (dealt.join(bits, "node").groupBy("tile", "chunk")
            .applyInArrow(sift, "tile long, chunk long, node long, component long, asked boolean").distinct())


def chunks(sets: Column) -> Column:
    return F.floor(sets / CHUNK_SETS) + 1


def chunk_of(node: Column, sets: Column) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(1)), chunks(sets))


def linked_texts(rows: DataFrame, docs: DataFrame, size: int, least: int) -> DataFrame:
    """``node`` and ``root`` of every text that links with another."""
    posted = rows.where("n > 0").select("node", F.explode("tiles").alias("tile"))
    shared = (posted.groupBy("tile").agg(F.min("node").alias("leader"), F.max("node").alias("last"), F.count("*").alias("sets"))
              .where("leader < last").select("tile", "leader", "sets"))
    held = stored(posted.join(shared, "tile").distinct())
    texts = materialized(with_keys(docs.select("node", "text"), stored(held.select("node").distinct())).dropDuplicates(["node"]))

    led = (held.where("node <> leader").groupBy("node", "leader").agg(F.count("*").alias("tiles"), F.max("sets").alias("sets"))
           .groupBy("node").agg(F.max_by(F.struct("leader", "sets"), F.struct("tiles", "leader")).alias("l"))
           .select("node", F.col("l.leader").alias("tile"), chunk_of(F.col("node"), F.col("l.sets")).alias("chunk")))
    leaders = led.select(F.col("tile").alias("node"), "tile", "chunk").distinct()
    dealt = (led.withColumn("asked", F.lit(False)).unionByName(leaders.withColumn("asked", F.lit(True)))
             .withColumn("component", F.col("node")))
    first = connected_components(compared(dealt, texts, size, least))

    named = held.join(first, "node", "left").select("tile", "node", F.coalesce("root", "node").alias("component"))
    # Similar sets share many tiles, most with nobody else: of tiles with the same members one is enough.
    parted = (named.groupBy("tile", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .groupBy("tile").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("sets"),
                                   F.max("n").alias("most"), F.bit_xor("members").alias("members"), F.count("*").alias("parts"))
              .where("parts > 1").groupBy("members", "sets").agg(F.min(F.struct("tile", "largest", "most")).alias("t"))
              .select("t.tile", "t.largest", chunks(F.col("sets")).alias("alls"), chunks(F.col("sets") - F.col("t.most")).alias("outs")))
    # Chunk o * alls + a compares the o-th part of the sets outside the largest component with the a-th of all sets.
    outside, alls = F.col("component") != F.col("largest"), F.col("alls")
    own_all, own_out = F.pmod(F.xxhash64("node", F.lit(1)), alls), F.pmod(F.xxhash64("node", F.lit(2)), F.col("outs"))
    as_other = F.transform(F.sequence(F.lit(0).cast("long"), F.col("outs") - 1), lambda o: o * alls + own_all)
    as_asked = F.transform(F.sequence(F.lit(0).cast("long"), alls - 1), lambda a: own_out * alls + a)
    dealt = (named.join(parted, "tile")
             .select("tile", "node", "component", outside.alias("outside"), alls, own_out.alias("out"),
                     F.explode(F.when(outside, F.array_union(as_other, as_asked)).otherwise(as_other)).alias("chunk"))
             .select("tile", "chunk", "node", "component", (F.col("outside") & (F.floor(F.col("chunk") / alls) == F.col("out"))).alias("asked")))
    more = compared(possible(dealt, texts, size, least), texts, size, least)
    return connected_components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                       least_share: int = LEAST_SHARE) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``, the smallest id that links lead to, its own included.

    ``least_share`` must be more than 100 / ``BAND_GROWTH``, 72 or more.
    """
    if not 100 / BAND_GROWTH < least_share <= 100:
        raise ValueError(f"least_share must be from {int(100 / BAND_GROWTH) + 1} to 100, not {least_share}")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("node"),
                       F.col(text_col).cast("string").alias("text"))
    rows = stored(described(docs, shingle_words, least_share))
    roots = linked_texts(rows, docs, shingle_words, least_share)
    some = rows.where("n > 0").select("id", "node", "n")
    least = some.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    known = stored(least.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least", "rows"))
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = join_hot(some, known.join(groups, "root").select("node", "component_id", "rows"), "node", "rows")
    none = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return named.select("id", "n", "component_id").unionByName(none).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and its component of similar documents."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
