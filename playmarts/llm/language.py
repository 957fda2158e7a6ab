"""Language identification with string kernels.

Texts are compared by a blended spectrum kernel: the 1-, 2- and 3-grams of bytes
that both contain, counted once each, over the geometric mean of how many each
contains. A Nyström map through landmark texts turns the kernel into coordinates,
on which one ridge regression per language separates it from the rest. New texts
are scored in batches by matrix products.

Digits, signs and control characters count as one separator, so only words matter,
and letter case is folded for A-Z. NULL texts and texts without a letter are
``und`` with score 0. Rows without a language are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import fold_of, read_table, ship

UNKNOWN = "und"
GRAMS = (1, 2, 3)
#: The model is fitted on so many texts of each language at most, chosen by a hash of the id.
FIT_TEXTS_PER_LANGUAGE = 400
#: Of these, so many of each language are the landmarks.
LANDMARKS_PER_LANGUAGE = 32
MAX_LANGUAGES = 1_000
RIDGE = 1e-2
HELD_OUT_FOLDS = 5
BATCH_TEXTS = 256
BLOCK = 1 << 20

#: Bytes as symbols: letters of ASCII, folded, and all bytes of longer characters stay apart; the rest is 0.
SYMBOLS = np.zeros(256, np.int32)
SYMBOLS[ord("a") : ord("z") + 1] = SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)
RADIX = 155


@cache
def _places() -> np.ndarray:
    """Room for one number per possible gram; what it holds between uses means nothing."""
    return np.zeros(RADIX ** max(GRAMS), np.int32)


def distinct(codes: np.ndarray) -> np.ndarray:
    """Each value once: every position writes itself at its value, and those that still stand there are kept."""
    places, own = _places(), np.arange(len(codes), dtype=np.int32)
    places[codes] = own
    return codes[places[codes] == own]


def grams(text: str, n: int) -> np.ndarray:
    """The distinct n-grams of a text, as numbers."""
    symbols, found = SYMBOLS[np.frombuffer(b" " + text.encode() + b" ", np.uint8)], []
    for start in range(0, max(1, len(symbols) - n + 1), BLOCK):
        part = symbols[start : start + BLOCK + n - 1]
        codes = part[: len(part) - n + 1].copy()
        for k in range(1, n):
            codes *= RADIX
            codes += part[k : k + len(codes)]
        found.append(distinct(codes))
    return found[0] if len(found) == 1 else distinct(np.concatenate(found))


@dataclass
class KernelClassifier:
    """Landmark grams, the whitening of their kernel, and the weights of every language."""

    languages: list[str]
    landmarks: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray

    @staticmethod
    def presence(texts: list[str], n: int, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which grams of the vocabulary each text has, and how many grams it has in all."""
        out, sizes = np.zeros((len(texts), len(vocabulary)), np.float32), np.ones(len(texts), np.float32)
        for row, text in enumerate(texts):
            own = grams(text, n)
            at = np.searchsorted(vocabulary, own).clip(max=len(vocabulary) - 1)
            out[row, at[vocabulary[at] == own]] = 1
            sizes[row] = max(len(own), 1)
        return out, sizes

    @classmethod
    def kernel(cls, texts: list[str], landmarks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = 0
        for n, (vocabulary, held) in zip(GRAMS, landmarks):
            has, sizes = cls.presence(texts, n, vocabulary)
            total = total + (has @ held.T) / np.sqrt(sizes)[:, None]
        return total / len(GRAMS)

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> KernelClassifier:
        languages, given = sorted(set(labels)), np.array(labels)
        chosen = [t for lang in languages for t in np.flatnonzero(given == lang)[:LANDMARKS_PER_LANGUAGE]]
        marks, landmarks = [texts[i] for i in chosen], []
        for n in GRAMS:
            vocabulary = np.unique(np.concatenate([grams(t, n) for t in marks]))
            has, sizes = cls.presence(marks, n, vocabulary)
            landmarks.append((vocabulary, has / np.sqrt(sizes)[:, None]))
        values, vectors = np.linalg.eigh(cls.kernel(marks, landmarks).astype(np.float64))
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        mapped = np.hstack([cls.kernel(texts, landmarks) @ whiten, np.ones((len(texts), 1))])
        goal = (given[:, None] == np.array(languages)).astype(float)
        balance = (1 / goal.sum(0))[goal.argmax(1)][:, None]
        ridge = RIDGE * np.diag([1.0] * whiten.shape[1] + [0.0]) * balance.mean()
        ridge[-1, -1] = 1e-9
        solved = np.linalg.solve(mapped.T @ (mapped * balance) + ridge, mapped.T @ (goal * balance))
        return cls(languages, landmarks, np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32))

    def scores(self, texts: list[str]) -> np.ndarray:
        """One score per text and language, near 1 for its own."""
        return self.kernel(texts, self.landmarks) @ self.weights[:-1] + self.weights[-1]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  language_col: str = "lang") -> KernelClassifier | None:
    """Fit on a bounded sample of each language; None when there is nothing to learn from."""
    letter = F.col(text_col).rlike(r"\p{L}")
    labelled = docs.where(F.col(language_col).isNotNull() & letter)
    counts = {r[0]: r[1] for r in labelled.groupBy(language_col).count().limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return None
    # A threshold on the hash picks the sample where the rows lie; half as many again, so that enough are found.
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1.5 * FIT_TEXTS_PER_LANGUAGE / n + 20 / n)]),
                         F.col(language_col))
    rows = sorted(labelled.where(part < share).select(part.alias("part"), language_col, text_col).collect())
    texts, labels, taken = [], [], dict.fromkeys(counts, 0)
    for _, language, text in rows:
        if taken[language] < FIT_TEXTS_PER_LANGUAGE:
            taken[language] += 1
            texts.append(text)
            labels.append(language)
    return KernelClassifier.fit(texts, labels) if texts else None


def language(text: Column, model: KernelClassifier | None, spark: SparkSession) -> Column:
    """``language`` and ``score`` (0 to 1) of a text column, as a struct."""
    ship()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, pd.DataFrame({"language": UNKNOWN, "score": 0.0}, index=texts.index)
        rows = np.array([i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))], int) if known else []
        for start in range(0, len(rows), BATCH_TEXTS):
            part = rows[start : start + BATCH_TEXTS]
            scores = known.scores([texts.iat[i] for i in part])
            out.iloc[part, 0] = np.array(known.languages, object)[scores.argmax(1)]
            out.iloc[part, 1] = scores.max(1).clip(0, 1).astype(float)
        return out

    return of(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", HELD_OUT_FOLDS) == 0
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
