"""SimHash groups, repeated windows and nearest neighbours against brute force on small, made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playmarts.llm.components import connected_components
from playmarts.llm.line_dedup import later_windows, lines_of, remove_repeated_windows
from playmarts.llm.permutation_index import nearest_neighbours
from playmarts.llm.simhash import keep_one_per_group, links_within, near_duplicate_groups, shard_tree, shards_of, simhash

DOCS = "doc_id long, text string, lang string, score double"


def roots(nodes, edges):
    """Union-find: each node's smallest reachable node."""
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {n: find(n) for n in nodes}


def slow_simhash(text):
    words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c", "a b c d", "A É x É b\x1cc d e f " * 7, "x " * 70_000])
def test_simhash_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == slow_simhash(text)


def test_vantage_point_search_connects_exactly_the_close_fingerprints():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 600, dtype=np.uint64)
    flips = np.array([np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(0, 6)).astype(np.uint64), initial=np.uint64(0))
                      for _ in range(1800)], np.uint64)
    prints = np.unique(np.concatenate([base, np.tile(base[:60], 30) ^ flips]))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    expected = roots(prints.tolist(), zip(prints[a].tolist(), prints[b].tolist()))
    tree, found = shard_tree(prints[:100], 3), []
    (row, own), (asked, near) = shards_of(prints, tree, 0), shards_of(prints, tree, 4)
    assert sorted(row) == list(range(len(prints)))
    for shard in range(8):
        found += links_within(prints[row[own == shard]], prints[asked[near == shard]], 4)
    assert roots(prints.tolist(), np.concatenate(found).tolist()) == expected


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "en", 1.0), (3, long + " more", None, None), (9, long, "en", 1.0), (4, None, None, 0.0), (7, " \n", "de", 0.0),
            (8, "quite another text of some words", "en", 2.0), (8, "quite another text of some words", "en", 2.0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 4), (8, 8)}
    named = docs.selectExpr("*", "'mine' as h", "'mine' as row", "'mine' as _row_h")
    kept = keep_one_per_group(named)
    assert kept.columns == named.columns and {v for r in kept.collect() for v in r[-3:]} == {"mine"}
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_under_a_missing_or_repeated_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(300)) for name in ("oak", "elm", "ash", "fir", "yew")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2] + " more"), (6, texts[2]),
            (7, texts[3]), (7, texts[4]), (2, texts[4] + " more")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[i] for i in (0, 1, 4, 5, 7)} and kept.count() == 5


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(2000, 7), (5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = roots({n for e in edges for n in e}, edges)
    assert found == {n: r for n, r in expected.items() if n != 5}


def slow_dedup(docs):
    """The first of equal windows stays; every line that a later one covers goes."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_repeated_windows_are_removed_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "", "dd"], rng.integers(1, 14)))) for i in range(60)] + [(100, "x\n" * 500)]
    found = remove_repeated_windows(spark.createDataFrame([(i, t, "en", 0.5) for i, t in docs], DOCS))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == slow_dedup(docs)


def test_passages_are_found_within_paragraphs(spark):
    passage = [f"clause number {i} of the passage that others quote{',.'[i % 2]}" for i in range(6)]
    docs = [(1, "Some words before " + " ".join(passage) + " and some after. Yes. No.\nAnother line."),
            (2, "Quite another begin\n" + " ".join(passage) + "\nand another end, with more to say. Yes. No."),
            (3, "A text of its own, with nothing that stands elsewhere in it. Yes. No.\nAnother line.")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_windows(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1] == docs[0][1] and found[3] == docs[2][1]
    assert found[2] == f"Quite another begin\n{passage[0]}\nand another end, with more to say. Yes. No."


@pytest.mark.parametrize("stop_every", [0, 3])
def test_passages_are_found_whatever_their_punctuation(spark, stop_every):
    words = ("stone river of market old house walk north green table with a long road and some people at home "
             "where grey birds sing about rain until night falls on the hills beyond our small village church "
             "as children run back from school to eat warm bread near an open fire").split()
    passage = " ".join(w + "." * (stop_every > 0 and i % stop_every == 0) for i, w in enumerate(words))
    docs = [(1, f"First comes this {passage} and then that"), (2, f"Another begin {passage} but quite another end")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_windows(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1] == docs[0][1]
    assert found[2].startswith("Another begin stone") and found[2].endswith("but quite another end")
    assert len(found[2]) < len(docs[1][1]) / 2


def test_lines_begin_where_the_plain_rule_says(spark):
    clause, word = r"(?<=[^,.;:!?\n]{20}[,.;:!?])", r"[eE0\u0430\u0435\u03B1\u03B9\u05D4\u0629\u0646\u0947\uB294\uC744\uC5D0]"
    chosen = rf"(?<={word})(?= [^\n]{{20}})(?<=[^\n]{{20}})(?<!{word} .{{0,19}})(?<!{clause} .{{0,19}})(?! .{{0,19}}{clause} )"
    rng = np.random.default_rng(5)
    letters = list("eeeeE0aaabbbb\u0430\u4e2d\U0001F600,.;\n\r\u0085") + [" "] * 5
    texts = [("".join(rng.choice(letters, n)),) for n in rng.integers(0, 400, 3000)] + [(None,), ("",), (" \n\n ",), ("word " * 100_000,)]
    text = F.col("text")
    plain = F.split(F.concat(F.lit("\n"), text), rf"(?=\n)|(?= )(?:{clause}|{chosen})", -1)
    assert spark.createDataFrame(texts, "text string").where(~lines_of(text).eqNullSafe(plain)).count() == 0


def test_windows_are_not_shuffled_for_a_join(spark):
    docs = spark.createDataFrame([(i, f"a\nb\nc\nd{i % 7}\ne\nf") for i in range(50)], "id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = later_windows(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_line_removal_of_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", 0.0), (None, "p\nq\nr", None, None), (3, "p\nq\nr\ns", None, 1.0), (3, "p\nq\nr\ns", None, 1.0)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as pos", "2 as at")
    found = remove_repeated_windows(docs)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect() if r["text"]) == [(0, "p\nq\nr"), (3, "s"), (3, "s")]
    assert remove_repeated_windows(docs.limit(0)).count() == 0


def test_neighbours_of_vectors_of_any_length(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[200:500] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [math.nan] * 12), (9060, [1.0, None] * 6), (9080, [math.inf] * 12), (9100, [1.0])]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, "id % 20 = 0", 20).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert near["rank"].tolist() == list(range(1, 21))
        np.testing.assert_allclose(near.score, scores[near.vec_id], rtol=1e-12)
        hits += len(set(best) & set(near.vec_id))
    assert hits / len(found) >= 0.9
    assert nearest_neighbours(frame.limit(0), "id % 20 = 0", 20).count() == 0


def test_neighbours_where_few_are_compared(spark):
    """Vectors without any order to them, of which about a seventh are compared with each query."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, "id % 50 = 0", 20).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(near.vec_id))
    assert len(found) == 120 * 20 and hits / len(found) >= 0.9


def test_different_vectors_under_one_id_count_as_the_least(spark):
    frame = spark.createDataFrame([(20, [1.0, 0.0]), (1, [5.0, 0.0]), (1, [3.0, 9.0]), (2, [4.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, "id = 20", 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 4.0), (1, 3.0)]


def test_neighbours_fewer_than_asked_with_ties(spark):
    frame = spark.createDataFrame([(20, [1.0, 0.0]), (3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, "id = 20", 20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, 0.0)]
