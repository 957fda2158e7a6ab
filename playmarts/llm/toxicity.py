"""Toxicity of documents: gradient-boosted trees over a few dense features.

The features count what marks abuse: words of a lexicon, how closely they follow
each other and words of address ("you"), capitals, punctuation, and words disguised
with digits or signs. The lexicon is learned: word stems that occur in far more toxic
than other labelled documents than chance would have it, in any language. The
trees' output is turned into a probability by isotonic regression on documents they
were not fitted on.

NULL counts as the empty text, which has a score like any other. Without labelled
documents of both classes every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import fold_of, labelled_sample, read_table, ship

#: The lexicon and the trees are fitted on so many documents of each class at most; a fifth of them calibrates.
FIT_TEXTS_PER_CLASS = 2_500
TREES, DEPTH, RATE, CALIBRATION_EVERY = 20, 3, 0.3, 5
STEM_LETTERS = (4, 5, 6, 7, 8)
#: Log-likelihood ratio from which a stem is no chance find, about one in 10^9, and how much likelier it is in toxic texts.
LEAST_EVIDENCE, LEAST_RATIO = 36, 12
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1
REJECTED = 0.7
NEAR_WORDS = 8
KNOWN_WORDS = 400_000

#: Words of address in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted".split())
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")
LEXICON, ADDRESS, DISGUISED = 1, 2, 4
UPPER, LOWER, DIGIT, SPACE, SIGN = range(5)
KINDS = np.full(256, SIGN)
KINDS[128:] = LOWER
for _kind, _bytes in ((UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)), (SPACE, (9, 10, 11, 12, 13, 32))):
    KINDS[list(_bytes)] = _kind
FEATURES = ("lexicon_words", "lexicon_density", "densest_lexicon", "near_address", "capitals", "signs", "digits", "disguised")


def plain(word: str) -> str:
    """The letters of a word, without the signs around and between them."""
    return re.sub(r"[\W\d_]+", "", word)


def stems(word: str) -> set[str]:
    return {word, *(word[:n] for n in STEM_LETTERS if n < len(word))} if len(word) >= STEM_LETTERS[0] else set()


def learn_lexicon(sample: list[tuple[str, int]]) -> frozenset[str]:
    """Stems tied to toxic documents, by the likelihood ratio of how many documents of each class have them."""
    held = [Counter(), Counter()]
    for wanted in (1, 0):
        for text, label in sample:
            if label == wanted:
                found = set().union(*(stems(w) for w in {plain(w) for w in set(text.lower().split())}))
                held[wanted].update(found if wanted else (s for s in found if s in held[1]))
        if wanted:
            held[1] = Counter({s: n for s, n in held[1].items() if n > 2})
    totals = [max(1, sum(label == k for _, label in sample)) for k in (0, 1)]
    share, out = totals[1] / sum(totals), set()
    for stem, toxic in held[1].items():
        other = held[0][stem]
        both = toxic + other
        evidence = 2 * (toxic * np.log(toxic / (both * share)) + (other * np.log(other / (both * (1 - share))) if other else 0))
        if evidence >= LEAST_EVIDENCE and toxic / totals[1] >= LEAST_RATIO * other / totals[0]:
            out.add(stem)
    return frozenset(out)


@dataclass
class FeatureReader:
    """Turns texts into features; remembers what it knows about each word."""

    lexicon: frozenset[str]
    known: dict[str, int] = field(default_factory=dict, repr=False)

    def marks(self, word: str) -> int:
        low = word.lower()
        letters, core = plain(low), low.strip("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")
        hit = not stems(letters).isdisjoint(self.lexicon)
        disguised = not core.isalpha() and core not in ("", letters) and any(map(str.isalpha, core))
        if disguised and not hit:
            hit = not stems(plain(core.translate(DISGUISES))).isdisjoint(self.lexicon)
        return LEXICON * hit + ADDRESS * (letters in SECOND_PERSON) + DISGUISED * disguised

    def features(self, text: str | None) -> list[float]:
        words = (text or "").split()
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set(words)
        self.known.update((w, self.marks(w)) for w in new)
        marks = np.fromiter(map(self.known.__getitem__, words), np.uint8, len(words))
        hits, address, count = np.flatnonzero(marks & LEXICON), np.flatnonzero(marks & ADDRESS), max(len(words), 1)
        crowd = np.searchsorted(hits, hits + 50) - np.arange(len(hits))
        after = np.searchsorted(address, hits - NEAR_WORDS)
        near = np.count_nonzero(np.append(address, len(words) + 2 * NEAR_WORDS)[after] <= hits + NEAR_WORDS)
        kinds = np.bincount(KINDS[np.frombuffer((text or "").encode(), np.uint8)], minlength=5)
        letters, written = max(kinds[UPPER] + kinds[LOWER], 1), max(kinds.sum() - kinds[SPACE], 1)
        values = [len(hits), len(hits) / count, crowd.max(initial=0), near / max(len(hits), 1), kinds[UPPER] / letters,
                  kinds[SIGN] / written, kinds[DIGIT] / written, np.count_nonzero(marks & DISGUISED) / count]
        return [float(v) for v in values]


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: object
    calibration: object


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on a bounded sample of the ``toxic`` labels; None without both classes."""
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "toxic", FIT_TEXTS_PER_CLASS)
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().where("toxic in (0, 1)").collect()}
    if len({y for _, y in sample}) < 2:
        return None
    lexicon = learn_lexicon([x for i, x in enumerate(sample) if i % CALIBRATION_EVERY])
    reader = FeatureReader(lexicon)
    # Each class weighs as much in the sample as among all labels, so that the scores are probabilities there.
    weight = {k: counts[k] / sum(y == k for _, y in sample) for k in (0, 1)}
    rows = [(reader.features(t), float(y), weight[y], i % CALIBRATION_EVERY == 0) for i, (t, y) in enumerate(sample)]
    table = (spark.createDataFrame(rows, "f array<double>, label double, weight double, calibrates boolean").coalesce(1)
             .withColumn("features", array_to_vector("f")))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, weightCol="weight", seed=0).fit(table.where("not calibrates"))
    held = trees.transform(table.where("calibrates")).select("label", "weight", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(held)
    return ToxicityModel(lexicon, trees, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: Column, name: str = "toxicity") -> DataFrame:
    """``docs`` with a further column: the probability, 0 to 1, that the text is toxic."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    ship()
    shared = docs.sparkSession.sparkContext.broadcast(model.lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        reader = FeatureReader(shared.value)
        return pd.Series([reader.features(t) for t in texts])

    trees, calibration = model.trees.copy(), model.calibration.copy()
    trees.setFeaturesCol("toxicity_features").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("toxicity_votes")
    calibration.setFeaturesCol("toxicity_raw").setPredictionCol("toxicity_score")
    row = docs.select(F.struct(*docs.columns).alias("row"), array_to_vector(features(text)).alias("toxicity_features"))
    raw = trees.transform(row).withColumn("toxicity_raw", vector_to_array("toxicity_votes")[1])
    # A little of the trees' own output keeps the order of texts that calibration puts level.
    score = 0.99 * F.col("toxicity_score") + 0.01 * F.col("toxicity_raw")
    return calibration.transform(raw).select("row.*", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias(name))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    model = fit_toxicity(docs, labels.where(~held_out))
    return (with_toxicity(docs.select("doc_id", "text"), model, F.col("text"), "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECTED).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose text is toxic, by a model learned from their own labels."""
    model, name = fit_toxicity(docs, labels), "toxicity"
    while name in docs.columns:
        name += "_"
    return with_toxicity(docs, model, F.col("text"), name).where(F.col(name) < REJECTED).drop(name)
