"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data folder), works on all rows that the one before it kept and returns the
columns of `documents`; the last one returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from farelake.llm.common import written


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that are more likely toxic than not."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, jobs.table(spark, data_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats, cuts or leaves out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4,096."""
    return packing.pack(docs, jobs.word_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each result written before the next stage reads it."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
