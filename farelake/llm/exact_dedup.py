"""Exact duplicates between an immutable snapshot and a new batch, and within each of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import fuse
from farelake.llm.common import normal_space, packed, power_of_two, unpacked, written

KEYS_PER_FILTER = 1 << 16
FILTER = "bucket long, seed int, segment int, segments int, slots binary"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as lowercase hex."""
    return F.sha2(text, 256)


def arrived_last() -> Column:
    """The default new batch: a fixed quarter of the documents, by a hash of the id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0


def _build(part: pd.DataFrame) -> pd.DataFrame:
    seed, segment, segments, slots = fuse.build(part["key"].to_numpy())
    return pd.DataFrame({"bucket": [part["bucket"].iloc[0]], "seed": [seed], "segment": [segment],
                         "segments": [segments], "slots": [slots]})


def _screen(filters: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    hit = np.zeros(len(batch), bool)
    if len(filters) and len(batch):
        f = filters.iloc[0]
        hit = fuse.contains((f.seed, f.segment, f.segments, f.slots), batch["key"].to_numpy())
    return batch.assign(hit=hit)[["digest", "keep_id", "size", "hit"]]


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter for each bucket of the snapshot's digests; a bucket holds about 65,000 keys."""
    return groups.select("bucket", "key").groupBy("bucket").applyInPandas(_build, FILTER)


def exact_groups(docs: DataFrame, new_batch: Column | None = None,
                 digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Each document with the document that stays for its text.

    Texts are equal when they are the same after each run of ASCII white space becomes one blank;
    a null text counts as empty. The smallest doc_id of equal texts stays (a null id only if there
    is no other). Returns doc_id, keep_id, group_size, kept, text_digest and copies: one row for each
    doc_id and text, where `copies` counts the rows that repeat both. Group sizes count such rows.
    An empty table gives an empty result; further columns are ignored.

    The snapshot's digests are held in static filters, a bucket each. The new batch is grouped by
    itself, then screened: digests that no filter knows are new texts, the others meet the exact
    digests. Texts are then compared byte by byte; should a digest stand for different texts, its
    documents are grouped by the texts themselves.
    """
    new_batch = arrived_last() if new_batch is None else new_batch
    rows = written(
        docs.select("doc_id", new_batch.alias("fresh"), digest(normal_space(F.col("text"))).alias("digest"))
        .groupBy("doc_id", "digest").agg(F.count("*").alias("copies"), F.max(F.coalesce("fresh", F.lit(True))).alias("fresh")),
        "exact-rows")
    buckets = power_of_two(rows.count(), KEYS_PER_FILTER)
    groups = written(
        rows.groupBy("fresh", "digest").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("size"))
        .withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets))),
        "exact-groups")
    known, fresh = groups.filter("not fresh"), groups.filter("fresh")
    screened = written(
        snapshot_filters(known).groupBy("bucket").cogroup(fresh.groupBy("bucket"))
        .applyInPandas(_screen, "digest string, keep_id long, size long, hit boolean"), "exact-screened")
    met = (known.select("digest", "keep_id", "size").unionByName(screened.filter("hit").drop("hit"))
           .groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("size")))
    classes = met.unionByName(screened.filter("not hit").drop("hit"))

    # of copies within a task one row goes on, so a text with very many copies costs no more than others
    texts = docs.select(normal_space(F.col("text")).alias("body")).withColumn("digest", digest(F.col("body"))).distinct()
    clashing = written(texts.groupBy("digest").count().filter("count > 1").select("digest"), "exact-clashes")
    if clashing.isEmpty():
        found = rows.join(classes, "digest", "left")
    else:
        body = F.xxhash64("body")  # tells the texts of one digest apart within a document's rows
        split = (docs.select("doc_id", normal_space(F.col("text")).alias("body"))
                 .withColumn("digest", digest(F.col("body"))).join(clashing, "digest", "left_semi")
                 .groupBy("doc_id", "digest", "body").agg(F.count("*").alias("copies")))
        own = split.groupBy("digest", "body").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("size"))
        found = (rows.join(clashing, "digest", "left_anti").join(classes, "digest", "left")
                 .select("doc_id", "keep_id", "size", "digest", "copies", F.lit(None).cast("long").alias("body_hash"))
                 .unionByName(split.join(own, ["digest", "body"])
                              .select("doc_id", "keep_id", "size", "digest", "copies", body.alias("body_hash"))))
    return found.select("doc_id", "keep_id", F.col("size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_digest"), "copies")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: the row of the smallest doc_id of each text stays.

    Keeps the columns of `docs`. Of rows that repeat both doc_id and text, one stays.
    """
    stay = exact_groups(docs).filter("kept").select(
        F.col("doc_id").alias("stay_id"), F.col("text_digest").alias("stay_digest"), "copies")
    rows = packed(docs, "doc_id", "text").withColumn("digest", text_digest(normal_space(F.col("text"))))
    rows = rows.join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("digest") == F.col("stay_digest")))
    single = rows.filter("copies = 1").select("row")
    repeated = (rows.filter("copies > 1").groupBy("doc_id", "digest")
                .agg(F.min_by("row", "text").alias("first"), F.first("row").alias("any"))
                .select(F.coalesce("first", "any").alias("row")))
    return unpacked(single.unionByName(repeated))
