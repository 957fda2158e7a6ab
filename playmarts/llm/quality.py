"""Document quality by a convolutional network over bytes.

Filters over eight bytes slide along the whole text, which is read in chunks of 256
bytes that overlap by half. Each filter's strongest response in a chunk is kept, and
the average over all chunks, so that every part of a document counts alike, is
combined into one probability. The network is trained here, in numpy, on a bounded
sample of labelled documents.

NULL counts as the empty text, which has a score like any other. Without any labelled
document of both classes every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import fold_of, labelled_sample, read_table, ship

WIDTH, FILTERS, STEP = 8, 16, 128
#: The network is trained on so many documents of each class at most, each this many times.
FIT_TEXTS_PER_CLASS, EPOCHS, BATCH, RATE, DECAY = 1_500, 8, 32, 0.01, 1e-4
HELD_OUT_FOLDS = 5
ACCEPTED = 0.3
BLOCK = STEP * 512


@dataclass
class ByteNetwork:
    """``filters`` by place, byte and filter; ``bias`` of each filter; ``weights`` and the last bias of the output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def pairs(self) -> np.ndarray:
        """Filter weights summed over neighbouring bytes, so that a response takes half as many look-ups."""
        w = self.filters
        return (w[0::2, :, None] + w[1::2, None, :]).reshape(WIDTH // 2, 65536, FILTERS)

    def responses(self, text: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's strongest response by filter, and where in the text it is."""
        steps = max(1, -(-len(text) // STEP))
        padded = np.zeros(steps * STEP + WIDTH, np.int32)
        padded[: len(text)] = text
        codes, most, place = padded[:-1] * 256 + padded[1:], [], []
        for start in range(0, steps * STEP, BLOCK):
            size = min(BLOCK, steps * STEP - start)
            out = pairs[0][codes[start : start + size]]
            for k in range(1, WIDTH // 2):
                out += pairs[k][codes[start + 2 * k : start + 2 * k + size]]
            out = out.reshape(-1, STEP, FILTERS)
            at = out.argmax(1) if self.training else np.zeros((len(out), FILTERS), np.int64)
            most.append(np.take_along_axis(out, at[:, None], 1)[:, 0] if self.training else out.max(1))
            place.append(at + start + STEP * np.arange(len(out))[:, None])
        most, place = np.concatenate(most), np.concatenate(place)
        if len(most) > 1:
            later = most[1:] > most[:-1]
            most, place = np.where(later, most[1:], most[:-1]), np.where(later, place[1:], place[:-1])
        return most + self.bias, place

    training = False

    def probability(self, text: str | None, pairs: np.ndarray) -> float:
        most, _ = self.responses(np.frombuffer((text or "").encode(), np.uint8), pairs)
        return float(1 / (1 + np.exp(-(np.maximum(most, 0).mean(0) @ self.weights[:-1] + self.weights[-1]))))


def train(sample: list[tuple[str, int]], seed: int = 0) -> ByteNetwork | None:
    """Fit by Adam on the cross entropy, both classes weighing the same."""
    goal = np.array([y for _, y in sample], float)
    if not len(goal) or goal.min() == goal.max():
        return None
    rng = np.random.default_rng(seed)
    texts = [np.frombuffer(t.encode(), np.uint8) for t, _ in sample]
    scale = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean()))
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      np.append(rng.normal(0, 0.5, FILTERS), 0).astype(np.float32))
    net.training = True
    values = [net.filters, net.bias, net.weights]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            slopes, pairs, part = [np.zeros_like(v) for v in values], net.pairs(), order[start : start + BATCH]
            for i in part:
                most, place = net.responses(texts[i], pairs)
                seen = np.maximum(most, 0).mean(0)
                error = scale[i] * (1 / (1 + np.exp(-(seen @ net.weights[:-1] + net.weights[-1]))) - goal[i]) / len(part)
                slopes[2] += error * np.append(seen, 1)
                back = (error * net.weights[:-1] / len(most) * (most > 0)).astype(np.float32)
                slopes[1] += back.sum(0)
                padded = np.zeros(max(len(texts[i]), int(place.max()) + 1) + WIDTH, np.uint8)
                padded[: len(texts[i])] = texts[i]
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (padded[place + k], np.arange(FILTERS)[None]), back)
            step += 1
            for v, g, m, s in zip(values, slopes, first, second):
                g += DECAY * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    net.training = False
    return net


def quality(text: Column, network: ByteNetwork | None, spark: SparkSession) -> Column:
    """The probability, 0 to 1, that a text is good."""
    ship()
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(0.5, index=texts.index)
        pairs = shared.value.pairs()
        return pd.Series([shared.value.probability(t, pairs) for t in texts], dtype="float64")

    return of(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of("doc_id", HELD_OUT_FOLDS) == 0
    network = train(labelled_sample(docs, labels.where(~held_out), "quality", FIT_TEXTS_PER_CLASS))
    return (docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), network, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
