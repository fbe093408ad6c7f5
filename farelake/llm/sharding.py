"""Sharding by vector bin packing: bytes, tokens and rows of the shards are balanced together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import written
from farelake.llm.mixing import word_count

SHARDS = 8
#: A group is large if it holds more than this part of a shard in any measure. Large groups number
#: at most 3 * SHARDS / LARGE, whatever the table's size, and are placed together, before all others.
LARGE = 1 / 1000
GROUPS_PER_BLOCK = 1 << 15
ROWS_PER_SLICE = 1 << 16
MEASURES = ["bytes", "tokens", "rows"]
#: How much each measure counts: bytes decide how long a shard takes to read.
WEIGHTS = np.array([10.0, 1.0, 1.0])


def place(groups: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The shard of each group: the largest first, each where its dot product with the free room is highest.

    `groups` is (n, 3) and `free` (shards, 3), both as weighted parts of the whole; `free` is reduced in place.
    """
    shards = np.zeros(len(groups), np.int32)
    for i in np.argsort(-groups.max(axis=1), kind="stable"):
        best = int(np.argmax(free @ groups[i]))
        shards[i] = best
        free[best] -= groups[i]
    return shards


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts each document into a shard so that bytes, tokens and rows are near equal in all of them.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot, the gapless place
    within the shard. Equal texts form a group and share a shard; only a group larger than a shard
    is split, by a hash of doc_id. A null text counts as empty. Repeated rows each have their slot; an
    empty table gives no rows.

    Large groups are placed first. The rest go to random blocks, each of which fills its fair part of
    the room that is left, so no task sees more than a block.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        word_count(F.col("text")).alias("tokens"), F.crc32(text.cast("binary")).alias("text_crc32")), "sharding-rows")
    measured = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*measured).first()
    whole = np.array([max(1, total[m] or 0) for m in MEASURES], float)
    share = F.greatest(*[F.col(m) / F.lit(float(w)) for m, w in zip(MEASURES, whole, strict=True)])

    sizes = written(rows.groupBy("text_key").agg(*measured).withColumn("share", share), "sharding-groups")
    over = sizes.filter(F.col("share") > 1 / shards).select(  # fewer than 3 * shards groups
        "text_key", F.ceil(F.col("share") * shards * 8).alias("parts"))
    rows = (rows.join(F.broadcast(over), "text_key", "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0))).drop("parts"))
    groups = (sizes.join(F.broadcast(over), "text_key", "left_anti").withColumn("part", F.lit(0).cast("long"))
              .unionByName(rows.join(F.broadcast(over), "text_key", "left_semi").groupBy("text_key", "part")
                           .agg(*measured).withColumn("share", share)))

    free = np.full((shards, 3), 1 / shards) * WEIGHTS
    is_large = F.col("share") > LARGE / shards
    large = groups.filter(is_large).orderBy("text_key", "part").toPandas()  # bounded, see LARGE
    large["shard"] = place(large[MEASURES].to_numpy(float) / whole * WEIGHTS, free)
    rest = max(1e-12, float(free.sum()))
    blocks = max(1, math.ceil((total["rows"] or 0) / GROUPS_PER_BLOCK))

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["text_key", "part"])
        sizes = block[MEASURES].to_numpy(float) / whole * WEIGHTS
        return block[["text_key", "part"]].assign(shard=place(sizes, free * (sizes.sum() / rest)))

    schema = "text_key long, part long, shard int"
    placed = (groups.filter(~is_large).withColumn("block", F.pmod(F.xxhash64("text_key"), F.lit(blocks)))
              .groupBy("block").applyInPandas(fill, schema))
    if len(large):
        known = rows.sparkSession.createDataFrame(large[["text_key", "part", "shard"]], schema)
        placed = placed.unionByName(known)

    slices = max(1, math.ceil((total["rows"] or 0) / ROWS_PER_SLICE))
    found = written(rows.join(placed, ["text_key", "part"])
                    .withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(slices))), "sharding-placed")
    ahead = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (found.groupBy("shard", "slice").agg(F.count("*").alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_key")
    return (found.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ahead") + F.col("place")).alias("slot")))
