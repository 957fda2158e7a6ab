"""Ranked lexical search with geometrically blocked posting lists.

A document is a vector over terms; its score for an item is the inner product with
the item's term weights. Within a shard of documents, the posting list of each term
is clustered by document similarity into blocks, and a block is summarised by the
greatest value of every coordinate among its documents. No document of a block can
score above the summary's own score, so a block is skipped only when that bound is
below the item's worst result so far: results are exact.

Items are searched in groups of bounded size, each against all documents. Only terms
of the group's items are coordinates, the others can't add to a score. Shards keep
their items' best documents as they go through a partition, so later shards skip more.

Documents with a NULL text or without terms count for nothing and are never found;
those without an id count in the statistics but can't be named in a result. Rows that
repeat are found as often as they occur, items of equal ids each get their own results.
An empty table of documents or items gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmarts.llm.common import read_table, ship, slices, stored

TOP = 10
#: Items searched at once: it bounds what the driver and each task hold of them.
ITEMS_AT_ONCE = 256
#: A shard has as many documents as make this many cells over the items' terms.
SHARD_CELLS = 1 << 24
BLOCK_DOCUMENTS = 64
#: Dimensions of the sketch in which documents are compared for clustering.
SKETCH = 24

#: What `[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+` parts becomes a space, and A-Z small.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of digits, letters and all characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


@dataclass
class Items:
    """A group of items over their common vocabulary."""

    keys: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        vocabulary: dict[bytes, int] = {}
        terms = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}), np.int64) for _, text in rows]
        return cls([key for key, _ in rows], vocabulary, terms)


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms ``n``, and which of the vocabulary's ``terms`` each document has with their ``counts``."""
    ship()
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        place = known.value.get
        for part in slices(batches):
            sizes, terms, counts = [], [], []
            for text in part.column(1):
                words = terms_of(text.as_py())
                term, times = np.unique(np.array([i for i in map(place, words) if i is not None], np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                counts.append(times.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


@dataclass
class Corpus:
    """What a score needs to know about all documents."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, vocabulary: dict[bytes, int]) -> Corpus:
        documents, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(vocabulary))
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
        return cls(documents, terms, np.array(weights, float))

    def saturation(self, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """A term's worth by its occurrences in a document of ``n`` terms, at most a million."""
        m = 100 - 90 + 90 * n * self.documents // max(self.terms, 1)
        return 1_000_000_000 * counts // (1000 * counts + 8 * m)


class Search:
    """The best documents of each item among the shards seen so far.

    Terms are numbered from the rarest on and taken in that order. A document is decided on at
    the first of an item's terms that it has, so a bound only adds up that term and those after
    it. All values are whole numbers that doubles hold exactly, so sums don't depend on their order.
    """

    def __init__(self, items: Items, corpus: Corpus, top: int):
        order = np.argsort(-corpus.weights, kind="stable")
        self.corpus, self.top, self.number, self.weights = corpus, top, np.argsort(order), corpus.weights[order]
        self.terms = [np.sort(self.number[terms]) for terms in items.terms]
        self.ids = [np.zeros(0, np.int64) for _ in self.terms]
        self.scores = [np.zeros(0) for _ in self.terms]
        self.least = np.zeros(len(self.terms))
        self.holders: list[list[tuple[int, int]]] = [[] for _ in items.vocabulary]
        for item, terms in enumerate(self.terms):
            for k, term in enumerate(terms):
                self.holders[term].append((item, k))
        self.directions = np.random.default_rng(0).normal(size=(len(items.vocabulary), SKETCH)).astype(np.float32)

    def keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        found = scores > 0
        ids, scores = np.concatenate((self.ids[item], ids[found])), np.concatenate((self.scores[item], scores[found]))
        best = np.lexsort((ids, -scores))[: self.top]
        self.ids[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.top:
            self.least[item] = scores[best[-1]]

    def add(self, ids: np.ndarray, n: np.ndarray, row: np.ndarray, term: np.ndarray, counts: np.ndarray) -> None:
        """Search a shard: documents ``ids`` of ``n`` terms, with ``counts`` of ``term`` in document number ``row``."""
        weights, term = self.weights, self.number[term]
        values = np.zeros((len(ids), len(weights)), np.float32)
        values[row, term] = self.corpus.saturation(counts.astype(np.int64), n[row])
        sketch = (values * weights.astype(np.float32)) @ self.directions
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        postings = np.split(row[np.argsort(term, kind="stable")], np.cumsum(np.bincount(term, minlength=len(weights)))[:-1])
        most = values.max(axis=0) * weights
        bounds = [np.cumsum(most[terms][::-1])[::-1] for terms in self.terms]
        seen = np.zeros((len(self.terms), len(ids)), bool)
        for t, posting in enumerate(postings):
            holders = [item for item, k in self.holders[t] if bounds[item][k] >= self.least[item]]
            if holders and len(posting):
                self._search_postings(t, holders, *self.blocks(posting, sketch), values, ids, seen)

    @staticmethod
    def blocks(posting: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list ordered by cluster, and where each cluster begins: documents go to the most similar of some."""
        own = sketch[posting]
        nearest = np.argmax(own @ own[::BLOCK_DOCUMENTS].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return posting[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def _search_postings(self, t, holders, posting, begins, values, ids, seen) -> None:
        """Look into those blocks of term ``t``'s posting list whose summary reaches an item's worst result."""
        summaries = np.maximum.reduceat(values[posting, t:], begins, axis=0).astype(float)
        weights = np.zeros((len(self.weights) - t, len(holders)))
        for column, item in enumerate(holders):
            later = self.terms[item][np.searchsorted(self.terms[item], t) :]
            weights[later - t, column] = self.weights[later]
        reached = summaries @ weights >= self.least[holders]
        sizes = np.diff(begins, append=len(posting))
        for column in np.flatnonzero(reached.any(axis=0)):
            item = holders[column]
            docs = posting[np.repeat(reached[:, column], sizes)]
            docs = docs[~seen[item, docs]]
            seen[item, docs] = True
            terms = self.terms[item]
            self.keep(item, ids[docs], values[docs[:, None], terms].astype(float) @ self.weights[terms])


def search_items(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """``item`` (its number), ``rank``, ``id`` and ``score`` of each item's best documents."""
    vectors = stored(term_vectors(docs, items.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((items, Corpus.of(vectors, items.vocabulary)))
    shard = max(1, SHARD_CELLS // max(len(items.vocabulary), 1))

    def search(batches):
        found = Search(*shared.value, top)
        for batch in batches:
            for part in (batch.slice(start, shard) for start in range(0, batch.num_rows, shard)):
                ids, n = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term, counts = (part.column(c).flatten().to_numpy() for c in (2, 3))
                found.add(ids, n, row, term, counts)
        item = np.repeat(np.arange(len(found.ids)), [len(i) for i in found.ids])
        scores = np.concatenate([np.zeros(0), *found.scores]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate([np.zeros(0, np.int64), *found.ids])), pa.array(scores)],
                                         ["item", "id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    named = vectors.where("id is not null and size(terms) > 0")
    return (named.mapInArrow(search, "item long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each item the ``top`` documents that score highest, best first, equal scores by ascending id."""
    spark, key_type = docs.sparkSession, items.schema[item_col].dataType.simpleString()
    wanted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = stored(items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("string").alias("text")))
    groups = max(1, math.ceil(asked.count() / ITEMS_AT_ONCE))
    found = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("key", "text"), F.lit(groups)) == group).collect()
        items_ = Items.of([tuple(r) for r in rows])
        names = spark.createDataFrame([(i, k) for i, k in enumerate(items_.keys)], f"item long, `{item_col}` {key_type}")
        found.append(search_items(wanted, items_, top).join(F.broadcast(names), "item")
                     .select(item_col, "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
