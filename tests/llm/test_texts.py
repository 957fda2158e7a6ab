"""Fingerprints, classifiers, mixing, packing and archives on small, made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmarts.llm import fingerprints as fp
from playmarts.llm import language, mixing, packing, quality, toxicity, warc


def prose(seed, words, letters="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def test_fingerprints_survive_shifts_and_measure_containment():
    text = prose(1, 600)
    whole = fp.fingerprint_of(text)
    assert fp.containment_of(whole, fp.fingerprint_of("Some new words first. " + text)) > 0.95
    assert 0.45 < fp.containment_of(whole, fp.fingerprint_of(text[: len(text) // 2] + prose(2, 300))) < 0.55
    assert fp.containment_of(whole, fp.fingerprint_of(prose(3, 600))) < 0.02
    assert fp.fingerprint_of(None) == fp.fingerprint_of("") == ""
    assert fp.containment_of("", "") == 1 and fp.containment_of("", whole) == fp.containment_of(whole, "") == 0


def test_gear_hash_and_cuts_are_the_same_byte_by_byte():
    data = os.urandom(5000) + b"a" * 3000
    h, hashes = 0, []
    for byte in data:
        h = (2 * h + int(fp.GEAR[byte])) % 2**32
        hashes.append(h)
    assert fp.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == hashes
    ends, start = [], 0
    for i, h in enumerate(hashes):
        size = i + 1 - start
        if size >= fp.MAX_CHUNK or (size >= fp.NORMAL_CHUNK and h < fp.COMMON) or (size >= fp.MIN_CHUNK and h < fp.RARE):
            start = i + 1
            ends.append(start)
    assert fp.cuts(data) == ends + [len(data)] * (start < len(data))


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdefghij", "bb": "efghijklmn", "cc": "ijklmnopqrüß"}
    rows = [(i * 3 + k, prose(i * 3 + k, 1 + i % 60, v), name) for i in range(80) for k, (name, v) in enumerate(letters.items())]
    docs = spark.createDataFrame(rows + [(999, None, "aa"), (998, "12 !?", "bb"), (997, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0 or doc_id > 990").select("*", language.language(F.col("text"), model, spark).alias("l")).collect()
    assert all(r["l"]["language"] == "und" and r["l"]["score"] == 0 for r in found if r["doc_id"] in (998, 999))
    told = [r["l"]["language"] == r["lang"] for r in found if r["doc_id"] < 990]
    assert np.mean(told) > 0.9 and all(0 <= r["l"]["score"] <= 1 for r in found)
    assert language.fit_languages(docs.limit(0)) is None


def test_quality_of_held_out_texts():
    sample = [(prose(i, 5 + i % 90), 1) for i in range(120)] + [(prose(i, 5 + i % 90).replace(" ", "%% "), 0) for i in range(60)]
    network = quality.train(sample[::2])
    pairs = network.pairs()
    told = [(network.probability(t, pairs) >= 0.5) == y for t, y in sample[1::2]]
    assert np.mean(told) > 0.95 and 0 <= network.probability(None, pairs) <= 1
    # A mark counts wherever it stands in a long text: every chunk is read.
    clean = prose(5, 40_000)
    assert network.probability(clean[:-9000] + "%% " * 3000, pairs) < network.probability(clean, pairs)
    assert quality.train([("a", 1)]) is None and quality.train([]) is None


def test_toxicity_of_held_out_texts(spark):
    abuse = ["zorgfool", "zorghead", "mudlump"]  # made-up insults
    rows = []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for k in range(3):
                words[10 * k + 3] = abuse[(i // 4 + k) % 3] + "!" * (i % 3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 <> 1"))
    held = toxicity.with_toxicity(docs, model, F.col("text"), "score").join(labels, "doc_id", "left").where("doc_id % 3 = 1 or doc_id >= 900")
    found = held.collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in found)
    kept = toxicity.without_toxic(docs.withColumn("toxicity", F.lit("x")), labels)
    assert kept.columns == ["doc_id", "text", "toxicity"] and kept.count() == 302
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None


def test_targets_stop_at_the_ceiling():
    assert mixing.target_words({"b": 100, None: 100, "a": 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert mixing.target_words({}) == {} and mixing.target_words({"a": 0}) == {"a": 0.0}


def test_flow_over_overlapping_sources_repeats_as_little_as_possible():
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("b", "c"): 10}, {"a": 10, "b": 10, "c": 10})
    assert [sum(v.values()) for v in flow.values()] == [10, 10, 10]
    flow = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 30, "b": 10})
    assert sum(f.get("a", 0) for f in flow.values()) == 30 and flow[("a", "b")]["b"] == 10
    assert mixing.route({("a",): 10}, {"a": 100}) == {("a",): {"a": 20}}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, prose(i, 1 + i % 37), ["s1", "s2", None, "s4"][i % 4 if i % 3 else 0]) for i in range(500)] + [(900, None, "s1"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    first, again = (sorted(r["doc_id"] for r in mixing.mix_documents(docs.repartition(n)).collect()) for n in (1, 5))
    assert first == again and max(map(first.count, first)) <= 2
    words = {i: len((t or "").split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(words[i] for i in words if source[i] == s) for s in set(source.values())}
    for s, target in mixing.target_words(sizes).items():
        assert abs(sum(words[i] for i in first if source[i] == s) - target) <= 2
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_packed_ids_are_the_tokenizers(spark):
    path = packing.default_tokenizer()
    texts = [None, "", "It's 12 o'clock now\x1cand then é É!", "x<|endoftext|>y\x85z", prose(1, 6000), "don't\r\n\tstop"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, "again")], "doc_id long, text string").withColumn("length", F.lit("x"))
    pieces = packing.pack_documents(docs.where("text is null or text <> 'again'"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert all(p["length"] == len(p["ids"]) // 4 <= 4096 and p["length"].bit_count() == 1 for p in own)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert packing.pack_documents(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, path, longest=1000)


def test_new_words_with_marks_behind_take_their_letters_from_the_vocabulary(monkeypatch):
    path = packing.default_tokenizer()
    tokenizer, asked = packing.WordTokenizer(path), []
    whole = tokenizer.encoded
    monkeypatch.setattr(tokenizer, "encoded", lambda text: asked.append(text) or whole(text))
    texts = ["Stone*** River%%% stone&&&", "\u00c9t\u00e9.$ \u041c\u0438\u0440?! river***", "it's 12!!"]
    assert tokenizer.ids(texts) == [np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert sorted(asked) == ["%%%", "&&&", "***", ".$", "12!!", "?!", "it's"]


def test_words_that_differ_in_capitals_or_marks_share_an_entry():
    path = packing.default_tokenizer()
    tokenizer, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    texts = ["Stone stone, STONE!\n\u00c9t\u00e9 \u00e9t\u00e9! \u00c9T\u00c9,", None, " stone ", "stone,"]
    assert tokenizer.ids(texts) == [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert sorted(tokenizer.known) == ["", "!", ",", "stone", "\u00e9t\u00e9"]
    # Letters whose small ones depend on their place or have accents apart, and marks within a word, are left to the tokenizer.
    odd = ["\u03a3\u0391\u03a3 \u0130x. \u212aa e\u0301. \u01c5! a.b, a'. 'S, <|endoftext|>. <|ENDOFTEXT|>. x\xa0Y!"]
    assert tokenizer.ids(odd) == [np.array(whole.encode(odd[0], add_special_tokens=False).ids, "<u4").tobytes()]


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 30, "<p>é</p>" * 30, None, "", "short", "short", "WARC/1.1\r\n\r\nnot a header" * 9, os.urandom(300_000).hex()]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    known = warc.with_revisits(pages, "page_id", F.col("html")).orderBy("page_id")
    name = lambda c: F.concat(F.lit("urn:p:"), F.col(c).cast("string"))
    texts = known.select(warc.record_text(name("page_id"), F.col("url"), name("refers_to"), F.col("payload"), F.col("payload_length"),
                                          F.col("payload_digest")).alias("r")).collect()
    folder = tempfile.mkdtemp()
    for i in range(2):  # the second archive is made of several members already
        with open(f"{folder}/in{i}.warc.gz", "wb") as out:
            out.write(b"".join(gzip.compress(r["r"].encode()) for r in texts) if i else gzip.compress("".join(r["r"] for r in texts).encode()))
    open(f"{folder}/in2.warc.gz", "wb").write(gzip.compress(b""))
    paths = spark.createDataFrame([(f"file:{folder}/in{i}.warc.gz",) for i in range(3)], "path string")
    archives = warc.normalise_archives(paths, f"file://{folder}/out")
    assert sorted(r["records"] for r in archives.collect()) == [0, 8, 8]
    records = warc.read_records(warc.read_index(archives).orderBy("length")).collect()
    assert len(records) == 16
    for r in records:
        i = int(r["record_id"].rpartition(":")[2])
        body = (html[i] or "").encode()
        assert r["refers_to"] == ("urn:p:0" if i == 1 else None) and r["record_type"] == ("revisit" if i == 1 else "response")
        assert r["payload"] == (b"" if i == 1 else body) and r["target_uri"] == f"http://a.example/{i}%20x"
        assert (r["payload_length"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    one = archives.where("records > 0").first()["archive"].removeprefix("file://")
    assert gzip.open(one).read() == "".join(r["r"] for r in texts).encode()


def test_a_cut_off_archive_is_an_error():
    folder = tempfile.mkdtemp()
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 900000\r\n\r\n" + os.urandom(900_000) + b"\r\n\r\n")
    open(f"{folder}/a.gz", "wb").write(whole[: len(whole) // 2])
    with pytest.raises(EOFError):
        warc.normalise(f"file://{folder}/a.gz", f"file://{folder}/out")
