"""Ranked search, the Jaccard join and periodic runs against brute force on small, made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmarts.llm import block_search, jaccard_join
from playmarts.llm.periodic_runs import WaveletTree, periodic_runs, with_periodic_runs

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def some_words(rng, count, kinds=60):
    return " ".join(f"w{int(rng.expovariate(4 / kinds))}" for _ in range(count))


def slow_search(docs, items, top):
    held = {i: Counter(TERM.findall((t or "").translate(SMALL))) for i, t in docs}
    n_docs, n_terms = sum(1 for c in held.values() if c), sum(map(Counter.total, held.values()))
    df = Counter(t for c in held.values() for t in c)
    out = []
    for key, text in items:
        terms, scored = set(TERM.findall((text or "").translate(SMALL))), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms}
        for i, c in held.items():
            m = 100 - 90 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(key, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_search_finds_the_best_documents_in_order(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(i, some_words(rng, rng.randint(0, 80))) for i in range(700)]
    docs += [(1000 + i, docs[i % 9][1].upper()) for i in range(60)] + [(2000, None), (2001, " -\t"), (2002, "É_é w1's W1"), (2003, "x " * 3000)]
    items = [(k, some_words(rng, rng.randint(1, 12))) for k in range(30)] + [(90, docs[3][1]), (91, None), (92, "unheard of"), (93, "É X")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 as id", "2 as n")
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(block_search, "ITEMS_AT_ONCE", 12)  # several groups of items
    monkeypatch.setattr(block_search, "SHARD_CELLS", 5000)  # many shards, so that later ones are skipped by bounds
    found = sorted(tuple(r) for r in block_search.ranked_search(frame, asked, 7).collect())
    assert found == slow_search(docs, items, 7)
    assert block_search.ranked_search(frame.limit(0), asked).count() == block_search.ranked_search(frame, asked.limit(0)).count() == 0


def test_search_of_rows_without_an_id_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    found = block_search.ranked_search(frame, spark.createDataFrame([("k", "A"), ("k", "c")], "item_id string, text string")).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in found) == [("k", 1, 1), ("k", 1, 2), ("k", 2, 1)]


def slow_components(docs, least=90):
    sets = {}
    for i, t in docs:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    up = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((up[a], up[b]))
                up = {i: low if root == high else root for i, root in up.items()}
    return {(i, len(sets[i]), up[i]) for i in sets}


@pytest.mark.parametrize("least", [90, 75])
def test_components_of_similar_texts(spark, monkeypatch, least):
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", 8)  # large groups are compared in several chunks
    rng, docs = random.Random(5), []
    for group in range(12):
        words = [f"g{group}w{k}" for k in range(rng.choice([1, 2, 3, 9, 40, 200, 900]))]
        for _ in range(rng.choice([1, 3, 30])):
            own = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                own[rng.randrange(len(own))] = f"x{rng.random()}"
            docs.append((rng.randrange(10**9), " ".join(own)))
            words = own if group % 3 == 0 else words  # some groups drift, so that their ends no longer link
    docs += [(1, None), (2, ""), (3, " \n"), (5, "One TWO"), (4, "one\ttwo"), (6, "one two three"), (7, "ONE two  three")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    found = jaccard_join.jaccard_components(frame, least_share=least)
    assert {tuple(r) for r in found.collect()} == slow_components(docs, least)


def test_components_of_odd_tables(spark):
    rows = [(None, "a b c d"), (8, "a b c d"), (8, "a b c d"), (None, "e f g"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in jaccard_join.jaccard_components(frame).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, 8), (8, 2, 8), (8, 2, 8), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard_join.jaccard_components(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        jaccard_join.jaccard_components(frame, least_share=50)


def slow_runs(words):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def looping_words(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        period = [rng.randrange(rng.choice([1, 2, 3, 9, 1000])) for _ in range(rng.randint(1, 70))]
        if rng.random() < 0.4:  # a period that itself goes round before it breaks
            unit = period[: rng.randint(1, 5)]
            period = (unit * len(period))[: max(len(period) - rng.randint(1, 4), 1)] + period[-3:]
        words += (period * 6)[: rng.randint(0, 5 * len(period))]
    return words


def test_runs_are_found_as_by_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        words = looping_words(rng)
        assert [tuple(r) for r in periodic_runs(np.array(words, np.int64)).tolist()] == slow_runs(words)


def test_wavelet_tree_gives_the_next_number_of_a_range():
    rng = np.random.default_rng(7)
    values = rng.permutation(300)
    low, x = rng.integers(0, 300, 2000), rng.integers(0, 301, 2000)
    high = rng.integers(low, 301)
    expected = [min((v for v in values[a:b] if v >= y), default=300) for a, b, y in zip(low, high, x)]
    assert WaveletTree(values, 9).successor(low, high, x, 300).tolist() == expected


def test_runs_of_odd_rows(spark):
    rng = random.Random(8)
    texts = [None, "", "a " * 23, "a " * 24, "a\n" * 70_000, "a " * 24] + [" ".join(map(str, looping_words(rng))) for _ in range(40)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    found = with_periodic_runs(frame)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    for r in found.collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = [tuple(x) for x in r["runs"]]
        assert runs == ([(0, 70_000, 1)] if len(words) == 70_000 else slow_runs(words))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert with_periodic_runs(frame.limit(0)).count() == 0
