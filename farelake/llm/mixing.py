"""Mixing sources to target weights by pivotal dependent rounding, with DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import NOT_WHITE, packed, unpacked, written

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents, or residuals of the level below, that one node of the reduction tree combines.
FAN_IN = 64
#: Word masses are whole numbers of this fraction of a word, so that moving mass loses none.
GRAIN = 1 << 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_WHITE)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds each source's `target` to (source, source_size): its share of all sizes by weight.

    Sources in order of code points, null last, take the weights in turn. No target exceeds `most`
    times its source's size; what is above goes to the other sources by weight. One row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources are full at `level` words a unit of weight; the first ones in this order fill up.
    full = F.col("source_size") * most / F.col("weight")
    everything = Window.partitionBy()
    before = Window.orderBy("full", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("full", full).withColumn("open", -open_weight).withColumn("level", -left / F.col("open"))
    first = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "open", "level"))).over(everything)
    return levels.withColumn("level", first["level"]).select(
        "source", "source_size",
        F.when(F.col("full") <= F.col("level"), F.col("source_size") * F.lit(float(most)))
        .otherwise(F.col("level") * F.col("weight")).alias("target"))


#: Two open documents meet: mass moves one way or the other until one of them is whole or empty, the
#: way drawn so that each one's expected mass stays as it is. That one is done, the other stays open.
COMBINE = """
aggregate(
  slice(units, 2, size(units)),
  named_struct('open', units[0], 'done', slice(units, 1, 0)),
  (s, x) -> transform(array(named_struct(
      'give', least(s.open.mass, x.room - x.mass),
      'take', least(x.mass, s.open.room - s.open.mass),
      'draw', pmod(xxhash64(s.open.draw, x.draw), 1073741824) / 1073741824D)),
    m -> transform(array(if(m.draw * (m.give + m.take) < m.take, -m.give, m.take)),
      moved -> if(s.open.mass + moved in (0, s.open.room),
        named_struct('open', {unit_after}, 'done', array_append(s.done, {open_after})),
        named_struct('open', {open_after}, 'done', array_append(s.done, {unit_after}))))[0])[0])
"""
UNIT = ("draw", "mass", "room", "doc_id", "text_key", "size", "copies")


def _after(name: str, change: str) -> str:
    fields = ", ".join(f"'{f}', {name}.{f}{change if f == 'mass' else ''}" for f in UNIT)
    return f"named_struct({fields})"


def _round_level(units: DataFrame) -> DataFrame:
    """One level of the tree: at most one document of each node stays open."""
    combine = COMBINE.format(open_after=_after("s.open", " + moved"), unit_after=_after("x", " - moved"))
    nodes = (units.groupBy("source", "node").agg(F.sort_array(F.collect_list(F.struct(*UNIT))).alias("units"))
             .withColumn("state", F.expr(combine)))
    each = F.explode(F.concat(
        F.transform("state.done", lambda u: F.struct(u.alias("unit"), F.lit(False).alias("open"))),
        F.array(F.struct(F.col("state.open").alias("unit"), F.lit(True).alias("open")))))
    return nodes.select("source", "node", each.alias("e")).select("source", "node", "e.unit.*", "e.open")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many words of each document the mix takes, so that each source meets its target.

    Returns doc_id, source, text_key (a hash of the text), size, source_size, target and taken, a row
    for each row of `docs`. A document gives whole copies, at most `most`; the one document of a source
    that is open at the end gives only the words that are still missing, so totals are exact to a word
    or so. Choices come from hashes, so reruns agree. Empty and null texts take nothing; a null source
    is a source of its own; an empty table gives no rows.

    Every document starts with the whole copies its source's ratio holds and a fraction of one more.
    Nodes of a reduction tree round those fractions, `FAN_IN` documents at a time, each passing one open
    document up; hot sources just have more nodes.
    """
    rows = written(docs.select("doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                               word_count(F.col("text")).alias("size")), "mixing-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = written(source_targets(sources, weights, most).withColumnRenamed("source", "of")
                      .join(sources.select(F.col("source").alias("s"), "documents"), F.col("of").eqNullSafe(F.col("s")))
                      .drop("s"), "mixing-targets")
    ratio = F.try_divide("target", F.col("source_size").cast("double"))
    copies = F.coalesce(F.floor(ratio), F.lit(0)).cast("long")
    mass = F.coalesce(F.round((ratio - F.floor(ratio)) * F.col("size") * GRAIN), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", "text_key", "size")
    units = (rows.join(targets.select("of", "source_size", "target", "documents"), F.col("source").eqNullSafe(F.col("of")))
             .select("source", "doc_id", "text_key", "size", copies.alias("copies"), mass.alias("mass"),
                     (F.col("size") * GRAIN).alias("room"), draw.alias("draw"),
                     F.pmod(draw, F.ceil(F.col("documents") / FAN_IN)).alias("node")))
    closed = F.col("mass").isin(0) | (F.col("mass") == F.col("room"))
    done, still = [units.filter(closed).drop("node")], units.filter(~closed)
    largest = targets.agg(F.max("documents")).first()[0] or 1
    for _ in range(max(1, math.ceil(math.log(largest, FAN_IN) - 1e-9)) + 1):
        level = written(_round_level(still), "mixing-level")
        done.append(level.filter("not open").drop("open", "node"))
        still = level.filter("open").drop("open").withColumn("node", F.floor(F.col("node") / FAN_IN))
    done.append(still.drop("node"))
    all_done = done[0]
    for part in done[1:]:
        all_done = all_done.unionByName(part)
    taken = F.col("copies") * F.col("size") + F.round(F.col("mass") / GRAIN).cast("long")
    return (all_done.join(targets.select("of", "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "text_key", "size", "source_size", "target", taken.alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with their own columns and whole texts.

    A document that is taken in part, of which a source has one at most, comes once more or not at all: the
    larger the part, the likelier. So a source may miss its target by less than that document. Rows that repeat
    doc_id, source and text share evenly what they take together.
    """
    shares = (mix(docs, weights, most).groupBy("doc_id", "source", "text_key")
              .agg(F.floor(F.avg("taken")).alias("taken"), F.max("size").alias("size")).filter("taken > 0")
              .select(F.struct("doc_id", "source", "text_key").alias("taker"), "taken", "size"))
    rows = packed(docs, "doc_id", "source", "text").withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    met = rows.join(shares, F.struct("doc_id", "source", "text_key").eqNullSafe(F.col("taker")))
    part = F.pmod(F.xxhash64("taker", F.lit("part")), "size") < F.col("taken") % F.col("size")
    copies = (F.col("taken") / F.col("size")).cast("int") + part.cast("int")
    return unpacked(met.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row"))
