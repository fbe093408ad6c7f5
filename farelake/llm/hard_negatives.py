"""Hard negatives: vectors of another label that score nearly as high for an anchor as its own positives.

The vectors lie on disk in blocks of one label, in the order of a Hilbert curve, so that a block holds near
vectors. Each block carries its least and largest value in each dimension. From these follow bounds on the
inner product of an anchor with anything in the block, and only blocks whose bounds meet what the anchor looks
for are read for it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import written

PER_BLOCK = 2048
#: Steps of the curve's grid along each dimension, as bits.
GRID_BITS = 4
#: Anchors and blocks that meet in one task when blocks are chosen, and anchors that read a block in one task.
ANCHORS_PER_TASK, BLOCKS_PER_TASK = 4096, 4096
#: Share of the largest possible product by which bounds are widened for rounding in double precision.
ROUNDING = 1e-12

FOUND = "anchor_id long, look int, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of grid cells (rows of integers below 2**bits) along a Hilbert curve, as keys in byte order.

    Bit by bit from the top, each cell is turned into the frame of its part of the curve; a Gray code then
    orders the parts.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    flat = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).T.astype(np.uint8)
    return [row.tobytes() for row in np.packbits(flat, axis=1)]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, x) of the vectors that take part, one for each vec_id."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(x) > 0)
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy("vec_id").agg(F.min(F.struct("label", x.alias("x"))).alias("row")).select("vec_id", "row.*"))
    rows = written(rows, "negative-vectors")
    usual = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    return rows.filter(F.size("x") == (usual["size"] if usual else 0))


def vector_blocks(rows: DataFrame) -> DataFrame:
    """(block, label, low, high, ids, matrix): one row for each block, with ids and vectors as packed numbers."""
    span = rows.agg(F.count("*").alias("n"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high")).first()

    def place(x: pd.Series) -> pd.Series:
        width = (span.high - span.low) or 1.0
        cells = (np.stack(x) - span.low) / width * (1 << GRID_BITS)
        return pd.Series(hilbert_keys(np.clip(cells, 0, (1 << GRID_BITS) - 1), GRID_BITS))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for label, same in batch.groupby("label"):
                for at in range(0, len(same), PER_BLOCK):
                    part, block = same.iloc[at:at + PER_BLOCK], block + 1
                    x = np.stack(part["x"])
                    yield pd.DataFrame({"block": [block], "label": [label], "low": [x.min(axis=0)], "high": [x.max(axis=0)],
                                        "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "matrix": [x.tobytes()]})

    tasks = max(1, math.ceil(span.n / (4 * PER_BLOCK)))
    ordered = (rows.withColumn("place", F.pandas_udf(place, "binary")("x"))
               .repartitionByRange(tasks, "label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id"))
    label = rows.schema["label"].dataType.simpleString()
    return written(ordered.mapInPandas(cut, f"block long, label {label}, low array<double>, high array<double>, ids binary, matrix binary"),
                   "negative-blocks")


def product_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, most) inner product of each anchor with any vector between `low` and `high`, for each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    slack = ROUNDING * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def choose_blocks(anchors: DataFrame, blocks: DataFrame, same_label: bool, nearest: bool = False) -> DataFrame:
    """(anchor_id, block): blocks whose bounds meet one of the anchor's `looks`, all of its label or all of others.

    `looks` are (least, most) scores in hundredths. With `nearest`, only the block whose middle scores highest
    (one for each task that looks).
    """
    groups = [max(1, math.ceil(df.count() / per)) for df, per in ((anchors, ANCHORS_PER_TASK), (blocks, BLOCKS_PER_TASK))]

    def deal(df: DataFrame, key: str, own: int) -> DataFrame:
        names = ("a", "b") if own == 0 else ("b", "a")
        return df.withColumn(names[0], F.pmod(F.xxhash64(key), F.lit(groups[own]))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups[1 - own] - 1).cast("long"))))

    def choose(asking: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(zones):
            return pd.DataFrame({"anchor_id": [], "block": []})
        x, low, high = np.stack(asking["x"]), np.stack(zones["low"]), np.stack(zones["high"])
        allowed = (asking["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
        if nearest:
            middle = np.where(allowed, x @ (low + high).T, -np.inf)
            met = allowed & (np.arange(len(zones)) == middle.argmax(axis=1)[:, None])
        else:
            least, most = product_bounds(x, low, high)
            met = np.zeros(allowed.shape, bool)
            for i, looks in enumerate(asking["looks"]):
                for look in looks:
                    met[i] |= (100 * most[i] >= look["least"]) & (100 * least[i] <= look["most"])
            met &= allowed
        i, j = np.nonzero(met)
        return pd.DataFrame({"anchor_id": asking["vec_id"].to_numpy()[i], "block": zones["block"].to_numpy()[j]})

    return (deal(anchors, "vec_id", 0).groupBy("a", "b").cogroup(deal(blocks.select("block", "label", "low", "high"), "block", 1)
            .groupBy("a", "b")).applyInPandas(choose, "anchor_id long, block long"))


def read_blocks(anchors: DataFrame, blocks: DataFrame, chosen: DataFrame, keep: int) -> DataFrame:
    """(anchor_id, look, vec_id, score): the `keep` highest scores within each look in the chosen blocks.

    Ties go to the smaller vec_id; an anchor doesn't find itself.
    """
    groups = max(1, math.ceil(anchors.count() / ANCHORS_PER_TASK))
    pairs = written(chosen.withColumn("turn", F.pmod(F.xxhash64("anchor_id"), F.lit(groups))), "negative-reads")
    asks = pairs.join(anchors.select(F.col("vec_id").alias("anchor_id"), "x", "looks"), "anchor_id")
    needed = pairs.select(F.col("block").alias("of"), F.col("turn").alias("for")).distinct()
    read = needed.join(blocks.select(F.col("block").alias("of"), "ids", "matrix"), "of")

    def best(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for raw_ids, raw in zip(held["ids"], held["matrix"]):
            ids = np.frombuffer(raw_ids, np.int64)
            order = np.argsort(ids)
            ids, x = ids[order], np.frombuffer(raw).reshape(len(ids), -1)[order]
            for anchor, a, looks in zip(asking["anchor_id"], asking["x"], asking["looks"]):
                score = x @ a
                for n, look in enumerate(looks):
                    fit = np.flatnonzero((100 * score >= look["least"]) & (100 * score <= look["most"]) & (ids != anchor))
                    top = fit[np.argsort(-score[fit], kind="stable")[:keep]]
                    found.append(pd.DataFrame({"anchor_id": anchor, "look": n, "vec_id": ids[top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})

    return asks.groupBy("block", "turn").cogroup(read.groupBy("of", "for")).applyInPandas(best, FOUND)


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "look").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products with the anchor in double precision. An anchor's positives are its highest scoring
    other vectors of the same label. For each, the negatives are the highest scoring vectors of other labels with
    a score between `least_percent` and `most_percent` of the positive's, `rank` 1 first. Ties go to the smaller
    vec_id, and where there are fewer, all are taken. A positive with a negative score has no negatives.

    Vectors without id or label, null or empty ones, those with null or non-finite components and those that do
    not have the most common length take no part. Of unequal rows with one vec_id the smallest counts. Further
    columns are ignored, and an empty table gives no row.
    """
    rows = usable_vectors(vectors)
    blocks = vector_blocks(rows)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    anchors = written(rows.filter(is_anchor).withColumn("looks", everything), "negative-anchors")

    def search(asking: DataFrame, keep: int, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return written(_ranked(read_blocks(asking, blocks, choose(asking), keep), keep), "negative-found")

    # a first block gives each anchor a score that its positives reach at least
    near = search(anchors, positives, lambda a: choose_blocks(a, blocks, same_label=True, nearest=True))
    reached = near.filter(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), (100 * F.col("score")).alias("least"))
    asking = anchors.drop("looks").join(reached, "vec_id", "left").withColumn("looks", F.array(F.struct(
        F.coalesce("least", F.lit(float("-inf"))).alias("least"), F.lit(float("inf")).alias("most")))).drop("least")
    best = search(asking, positives, lambda a: choose_blocks(a, blocks, same_label=True))

    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
        "rank", (least_percent * F.col("score")).alias("least"), (most_percent * F.col("score")).alias("most")))).alias("looks"))
    looking = anchors.drop("looks").join(ranges, "vec_id")  # at most `positives` looks
    found = search(looking, negatives, lambda a: choose_blocks(a, blocks, same_label=False))
    return (found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(best.select("anchor_id", (F.col("rank") - 1).alias("look"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor_id", "look"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
