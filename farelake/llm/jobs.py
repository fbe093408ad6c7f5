"""One function per corpus query: (spark, data folder) -> DataFrame over the whole tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import exact_dedup as exact
from farelake.llm import language, mixing, neighbours, packing, secret_scan, sharding, simhash, surrogates, toxicity, vector_dedup


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    found = exact.exact_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), word_tokenizer())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    return mixing.mix(table(spark, data_dir, "documents")).drop("source", "text_key")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in eight shards of near equal bytes."""
    placed = sharding.shard(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group that near copies link it to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Learned from the labelled documents, without those held out."""
    return toxicity.fit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    found = toxicity.score(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, data_dir, "documents")
    found = language.identify(docs, language.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def digest(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(digest(base), 256).alias("base_sha256"), digest(F.col("spans")).alias("spans"))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with surrogates for personal data.

    The key comes from the setting `farelake.surrogate.key`; runs with one key agree. Without it each run draws
    a secret key of its own.
    """
    key = (spark.conf.get("farelake.surrogate.key", None) or secrets.token_hex(32)).encode()
    done = surrogates.replace_entities(table(spark, data_dir, "documents"), key)
    return done.select("doc_id", "text", "replaced")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to near copies of its label, and the group they form."""
    return vector_dedup.linked_vectors(table(spark, data_dir, "embeddings"))
