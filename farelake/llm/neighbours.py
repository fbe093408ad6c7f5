"""Approximate nearest neighbours by inner product, on a graph built by NN-descent."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import written

#: Vectors are dealt at random into shards of about this many, each with a graph of its own.
PER_SHARD = 8192
#: Neighbours that a vector keeps, neighbours of the other direction that it adds in a round, rounds.
KEPT, REVERSED, ROUNDS = 32, 8, 3
#: The first graph joins vectors that share a leaf of random trees.
TREES, LEAF = 2, 256
#: Greedy search: where it starts, how many vectors a query expands at once, and how often.
ENTRIES, EXPANDED, STEPS = 256, 32, 7
QUERIES_PER_BLOCK = 1 << 14
NODES_PER_TASK = 1 << 10

EDGE = "shard int, u long, v long, s float"


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, raw) of the vectors that take part, as 32-bit floats.

    Null and zero vectors and those with null or non-finite parts are left out, as are those that do not
    have the most common length.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
              .filter(F.exists("embedding", lambda x: x != 0)))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).agg(F.max(F.struct("n", "length"))).first()[0]
    length = lengths["length"] if lengths else 0

    @F.pandas_udf("binary")
    def pack(v: pd.Series) -> pd.Series:
        return v.map(lambda x: np.asarray(x, "f4").tobytes())

    return usable.filter(F.size("embedding") == length).select("vec_id", pack("embedding").alias("raw"))


def _best(edges: pd.DataFrame, keep: int) -> pd.DataFrame:
    """Each u's `keep` best distinct v."""
    u, v, s = (edges[c].to_numpy() for c in "uvs")
    order = np.lexsort((v, -s, u))
    u, v = u[order], v[order]
    first = np.ones(len(u), bool)
    first[1:] = (u[1:] != u[:-1]) | (v[1:] != v[:-1])
    order, u = order[first], u[first]
    rank = np.arange(len(u)) - np.searchsorted(u, u)
    return edges.iloc[order[rank < keep]]


def _first_graph(nodes: pd.DataFrame) -> pd.DataFrame:
    """Neighbours within the leaves of random trees over one shard."""
    ids, x = nodes["id"].to_numpy(), _matrix(nodes["half"], "f2").astype("f4")
    order = np.argsort(ids)
    ids, x, draw = ids[order], x[order], np.random.default_rng(int(nodes["shard"].iloc[0]))
    found = []
    for _ in range(TREES):
        open_ = [np.arange(len(ids))]
        while open_:
            part = open_.pop()
            if len(part) > LEAF:
                a, b = draw.choice(part, 2, replace=False)
                side = x[part] @ (x[a] - x[b])
                left = side < np.median(side)
                if not left.any():
                    left = draw.random(len(part)) < 0.5
                open_ += [part[left], part[~left]]
            elif len(part) > 1:
                s = x[part] @ x[part].T
                np.fill_diagonal(s, -np.inf)
                near = np.argsort(-s, axis=1)[:, :min(KEPT, len(part) - 1)]
                found.append(pd.DataFrame({"u": np.repeat(ids[part], near.shape[1]), "v": ids[part[near]].ravel(),
                                           "s": np.take_along_axis(s, near, 1).ravel()}))
    if not found:
        return pd.DataFrame({"shard": [], "u": [], "v": [], "s": []})
    return _best(pd.concat(found), KEPT).assign(shard=nodes["shard"].iloc[0])[["shard", "u", "v", "s"]]


def _introduce(members: pd.DataFrame) -> pd.DataFrame:
    """Neighbours of a vector meet each other; those nearer than what they know become candidates."""
    members = members.sort_values(["u", "v"])
    u, v, least = members["u"].to_numpy(), members["v"].to_numpy(), members["least"].to_numpy()
    x, found = _matrix(members["half"], "f2").astype("f4"), []
    starts = np.flatnonzero(np.r_[True, u[1:] != u[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], len(u)]):
        s = x[a:b] @ x[a:b].T
        i, j = np.nonzero((s > least[a:b, None]) & (v[a:b, None] != v[None, a:b]))
        found.append((v[a + i], v[a + j], s[i, j]))
    got = pd.DataFrame({c: np.concatenate([f[k] for f in found]) for k, c in enumerate("uvs")})
    return _best(got, KEPT).assign(shard=members["shard"].iloc[0])[["shard", "u", "v", "s"]]


def neighbour_graph(nodes: DataFrame, count: int) -> DataFrame:
    """(shard, u, v, s): up to `KEPT` near vectors v of each u, for nodes (shard, id, half)."""
    def top(edges: DataFrame, by: str, order: list[Column], keep: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        return edges.withColumn("rank", rank).filter(F.col("rank") <= keep).drop("rank")

    edges = written(nodes.groupBy("shard").applyInPandas(_first_graph, EDGE), "neighbour-graph")
    tasks = max(1, math.ceil(count / NODES_PER_TASK))
    for turn in range(ROUNDS):
        back = top(edges.select("shard", F.col("v").alias("u"), F.col("u").alias("v")), "u", [F.xxhash64("u", "v", F.lit(turn))], REVERSED)
        least = edges.groupBy("u").agg(F.when(F.count("*") >= KEPT, F.min("s")).otherwise(float("-inf")).alias("least"))
        known = nodes.join(least, nodes["id"] == least["u"], "left").select("id", "half", F.coalesce("least", F.lit(float("-inf"))).cast("float").alias("least"))
        members = edges.select("shard", "u", "v").unionByName(back).distinct().join(known, F.col("v") == F.col("id")).drop("id")
        met = (members.withColumn("task", F.pmod(F.xxhash64("u"), F.lit(tasks))).groupBy("shard", "task")
               .applyInPandas(lambda m: _introduce(m), EDGE))
        both = edges.unionByName(met).groupBy("shard", "u", "v").agg(F.max("s").alias("s"))
        edges = written(top(both, "u", [F.desc("s"), F.col("v")], KEPT), "neighbour-graph")
    return edges


def greedy_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray, keep: int) -> np.ndarray:
    """The `keep` nearest rows of `x` that each query finds, unsorted; -1 fills up.

    A query scores the entries, then again and again expands the best vectors that it has not expanded
    yet: it scores their neighbours in the graph.
    """
    out = np.full((len(queries), keep), -1)
    for at in range(0, len(queries), 64):
        q = queries[at:at + 64]
        row = np.arange(len(q))[:, None]
        score = np.full((len(q), len(x) + 1), -np.inf, "f4")  # the last column takes missing neighbours
        score[:, entries] = q @ x[entries].T
        still = score.copy()
        for _ in range(STEPS):
            width = min(EXPANDED, len(x))
            now = np.argpartition(-still, width - 1, axis=1)[:, :width]
            now = np.where(np.take_along_axis(still, now, 1) > -np.inf, now, len(x))
            near = graph[now].reshape(len(q), -1)
            got = np.einsum("qnd,qd->qn", x[np.minimum(near, len(x) - 1)], q)
            new = score[row, near] == -np.inf
            score[row, near] = got
            still[row, near] = np.where(new, got, still[row, near])
            still[row, now] = -np.inf
            score[:, -1] = still[:, -1] = -np.inf
        best = np.argpartition(-score, min(keep, len(x)) - 1, axis=1)[:, :keep]
        best = np.where(np.take_along_axis(score, best, 1) > -np.inf, best, -1)
        out[at:at + 64, :best.shape[1]] = best
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest vectors that each query finds, itself left out.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. See
    `usable_vectors` for the vectors that take part; a repeated vec_id with one vector counts once. Queries with
    fewer candidates than `k` get all.

    Equal vectors are one node of the graph, with the `k` + 1 smallest ids that a result could need. Each
    block of queries searches each shard's graph; the shards' results are merged.
    """
    rows = written(usable_vectors(vectors).distinct(), "neighbour-vectors")
    by_id = F.row_number().over(Window.partitionBy("raw").orderBy("vec_id"))
    same = written(rows.withColumn("place", by_id).filter(F.col("place") <= k + 1), "neighbour-copies")
    nodes = same.filter("place = 1").select(F.col("vec_id").alias("id"), "raw")
    count = nodes.count()
    shards = max(1, math.ceil(count / PER_SHARD))

    @F.pandas_udf("binary")
    def halve(raw: pd.Series) -> pd.Series:
        return raw.map(lambda b: np.frombuffer(b, "f4").astype("f2").tobytes())

    nodes = written(nodes.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "raw",
                                 halve("raw").alias("half")), "neighbour-nodes")
    graph = neighbour_graph(nodes.select("shard", "id", "half"), count)

    queries = rows.filter(is_query).withColumnRenamed("vec_id", "query_id")
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    lists = graph.groupBy("shard", F.col("u").alias("id")).agg(F.collect_list("v").alias("near"))  # at most KEPT
    places = nodes.drop("half").join(lists, ["shard", "id"], "left").select("shard", "id", "raw", "near", every_block)
    asked = queries.select("query_id", "raw", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(places: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(places) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        places = places.sort_values("id")
        ids, x = places["id"].to_numpy(), _matrix(places["raw"], "f4")
        table = np.full((len(ids) + 1, KEPT), len(ids))
        for i, near in enumerate(places["near"]):
            if near is not None:
                table[i, :len(near)] = np.searchsorted(ids, near)
        entries = np.random.default_rng(0).permutation(len(ids))[:ENTRIES]
        q = _matrix(asked["raw"], "f4")
        found = greedy_search(x, table, q, entries, k + 1)
        i, j = np.nonzero(found >= 0)
        exact = np.einsum("nd,nd->n", q[i].astype(float), x[found[i, j]].astype(float))
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[i], "id": ids[found[i, j]], "score": exact})

    met = (places.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
           .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k + 1).drop("rank")
    copies = same.groupBy("raw").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids")).drop("raw")
    each = best.join(copies, "id").select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
