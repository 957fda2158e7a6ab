"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data_dir) that returns the next
stage's documents: toxic documents go, then passages that repeat across documents,
then near duplicates; what is left is mixed to target weights by source and packed.
``run`` writes every stage's result as Parquet under the session's checkpoint folder
and reads it back, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.llm.common import read_table
from playmarts.llm.line_dedup import remove_repeated_windows
from playmarts.llm.mixing import mix_documents
from playmarts.llm.packing import default_tokenizer, pack_documents
from playmarts.llm.simhash import keep_one_per_group
from playmarts.llm.toxicity import without_toxic
from playmarts.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines that occur earlier; ``n_chars`` follows the text."""
    return remove_repeated_windows(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of token ids, none across documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents in ``data_dir`` through all stages; returns the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
