"""The trie of all conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns. Its members are the conversations that start with it, and a
model that caches prefixes computes a node's last text once instead of once for each member.

Conversations become rows of turn digests, dealt by range over shards, so that those with a common start lie
side by side. A shard sorts its rows as a padded matrix of turn ids; where a row differs from the one above
it, new nodes start, and sums over the rows from one start to the next give each node's figures. Only nodes
that hold a shard's first or last row can go on in another shard; those are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import written

#: Turns in a shard, about; columns of a matrix, so that one long conversation does not widen all rows.
TURNS_PER_SHARD, WIDTH = 1 << 19, 32
#: Most conversations in one row of `endings`.
PIECE = 512
ID = 16  # bytes of a turn's digest

PART = ("kind string, shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved long, piece int, members array<long>, path binary, sizes array<long>")
SUMS = ["n_convs", "n_children", "n_leaves", "saved"]


@dataclass
class PrefixTrie:
    """`nodes`: one row per node, known by its smallest member `conv_id` and its `depth`, with
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (childless nodes in the
    subtree, itself included) and saved (bytes of text in the subtree that need no second pass).

    `endings`: the conversations that end at a node, ascending by (shard, piece) and within `members`.
    """

    nodes: DataFrame
    endings: DataFrame


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn digests, joined, and the bytes of its texts.

    Texts are read where they lie; only digests are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * ID)
    rows = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), digest.alias("digest"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(
            "conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")))


def chain(path: bytes) -> list[bytes]:
    """A key for each prefix of a path, the empty one first."""
    keys = [hashlib.sha256(b"").digest()[:ID]]
    for at in range(0, len(path), ID):
        keys.append(hashlib.sha256(keys[-1] + path[at:at + ID]).digest()[:ID])
    return keys


def _labels(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the value of the node that it lies in."""
    return values[np.maximum(np.cumsum(starts) - 1, 0)]


def shard_nodes(conv: np.ndarray, paths: list[bytes], sizes: list[np.ndarray]) -> tuple[pd.DataFrame, np.ndarray]:
    """The nodes of some conversations as if there were no others, and the node at which each one ends.

    `conv` ascends. `first` and `last` mark the nodes that hold the first and the last path in byte order.
    """
    n = len(conv)
    lengths = np.array([len(p) // ID for p in paths]) + 1  # with the root
    offsets = np.r_[0, np.cumsum(lengths)]
    ids, bytes_ = np.ones(offsets[-1], np.int64), np.zeros(offsets[-1], np.int64)
    below = np.ones(offsets[-1], bool)
    below[offsets[:-1]] = False
    if below.any():
        digests = np.frombuffer(b"".join(paths), np.dtype((np.void, ID)))
        ids[below] = np.unique(digests, return_inverse=True)[1].ravel() + 1
        bytes_[below] = np.concatenate(sizes)
    ends = {"first": np.arange(n) == min(range(n), key=paths.__getitem__),
            "last": np.arange(n) == max(range(n), key=paths.__getitem__)}

    # from the root down: order, starts of nodes, smallest members
    bands, found, end_node, above = [], [], np.zeros(n, np.int64), np.full(n, -1)
    above_ends = {k: np.zeros(n, bool) for k in ends}
    rows, group, start, count = np.arange(n), np.zeros(n, np.int64), 0, 0
    while len(rows):
        columns = start + np.arange(min(WIDTH, lengths[rows].max() - start))
        inside = columns < lengths[rows, None]
        cells = np.where(inside, offsets[rows, None] + columns, 0)
        matrix = np.where(inside, ids[cells], 0)
        order = np.lexsort((*matrix.T[::-1], group))
        rows, inside, cells, matrix, group = rows[order], inside[order], cells[order], matrix[order], group[order]
        change = np.ones(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[1:, 0] |= group[1:] != group[:-1]
        new = np.logical_or.accumulate(change, axis=1)
        bands.append((start, rows, inside, new, np.where(inside & ~new, bytes_[cells], 0)))
        for j, depth in enumerate(columns):
            here = inside[:, j]
            begins = new[:, j] & here
            at = np.flatnonzero(begins)
            least = np.minimum.reduceat(np.where(here, conv[rows], np.iinfo(np.int64).max), at)
            node = {"depth": depth, "conv_id": least, "parent_conv_id": above[rows[at]]}
            for side, mark in ends.items():
                node[side] = np.logical_or.reduceat(mark[rows] & here, at)
                node[f"parent_{side}"] = above_ends[side][rows[at]]
                above_ends[side][rows[here]] = _labels(begins, node[side])[here]
            found.append(pd.DataFrame(node))
            above[rows[here]] = _labels(begins, least)[here]
            stop = here & (lengths[rows] == depth + 1)
            end_node[rows[stop]] = _labels(begins, count + np.arange(len(at)))[stop]
            count += len(at)
        deeper = lengths[rows] > columns[-1] + 1
        group = np.cumsum(new[:, -1])[deeper]
        rows, start = rows[deeper], columns[-1] + 1

    # from the leaves up: sums over subtrees
    saved, leaf, child, sums = np.zeros(n, np.int64), np.zeros(n, bool), np.zeros(n, np.int64), []
    for start, rows, inside, new, again in reversed(bands):
        width = inside.shape[1]
        again = np.cumsum(again[:, ::-1], axis=1)[:, ::-1] + saved[rows, None]
        stop = np.flatnonzero(lengths[rows] <= start + width)
        follows = np.minimum(stop + 1, len(rows) - 1)  # a leaf's last row is followed by another node
        leaf[rows[stop]] = (stop == len(rows) - 1) | new[follows, lengths[rows[stop]] - 1 - start]
        for j in reversed(range(width)):
            here = inside[:, j]
            at = np.flatnonzero(new[:, j] & here)
            add = lambda x: np.add.reduceat(np.where(here, x, 0), at)
            sums.append(pd.DataFrame({"n_convs": add(1), "n_children": add(child[rows]), "n_leaves": add(leaf[rows].astype(np.int64)),
                                      "saved": add(again[:, j])}))
            child[rows] = new[:, j] & here
        saved[rows] = again[:, 0]
    nodes = pd.concat([pd.concat(found, ignore_index=True), pd.concat(sums[::-1], ignore_index=True)], axis=1)
    return nodes, end_node


def _read_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One shard's nodes, endings and outermost paths, in the columns of PART."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts).sort_values("conv_id")
    conv, paths, shard = rows["conv_id"].to_numpy(), [bytes(p) for p in rows["path"]], int(rows["shard"].iloc[0])
    nodes, end_node = shard_nodes(conv, paths, list(rows["sizes"]))
    outer = {"first": min(range(len(paths)), key=paths.__getitem__), "last": max(range(len(paths)), key=paths.__getitem__)}
    keys = {side: np.array(chain(paths[i]), object) for side, i in outer.items()}
    nodes["key"] = nodes["parent_key"] = None
    for side in keys:
        held, up = nodes[side].to_numpy(), nodes[f"parent_{side}"].to_numpy()
        depth = nodes["depth"].to_numpy()
        nodes.loc[held, "key"] = keys[side][depth[held]]
        nodes.loc[up, "parent_key"] = keys[side][depth[up] - 1]
    nodes["parent_conv_id"] = nodes["parent_conv_id"].where(nodes["depth"] > 0).astype("Int64")
    yield _as_part(nodes.assign(kind="node", shard=shard))

    order = np.lexsort((conv, end_node))
    ended = end_node[order]
    begins = np.flatnonzero(np.r_[True, ended[1:] != ended[:-1]])
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    cuts = np.flatnonzero(place % PIECE == 0)
    at = nodes.iloc[ended[cuts]]
    yield _as_part(pd.DataFrame({
        "kind": "ending", "shard": shard, "key": at["key"].to_numpy(), "conv_id": at["conv_id"].to_numpy(),
        "depth": at["depth"].to_numpy(), "piece": place[cuts] // PIECE, "members": np.split(conv[order], cuts[1:])}))
    yield _as_part(pd.DataFrame({"kind": list(outer), "shard": shard, "path": [paths[i] for i in outer.values()],
                                 "sizes": [rows["sizes"].iloc[i] for i in outer.values()]}))


def _as_part(rows: pd.DataFrame) -> pd.DataFrame:
    names = [c.split()[0] for c in PART.split(", ")]
    return rows.assign(**{c: None for c in names if c not in rows})[names]


def _meeting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two neighbouring shards counted twice, for each node that goes on from one to the other."""
    for batch in batches:
        for before, path, sizes in zip(batch["before"], batch["path"], batch["sizes"]):
            before, path = bytes(before), bytes(path)
            same = 0
            while same < min(len(before), len(path)) and before[same:same + ID] == path[same:same + ID]:
                same += ID
            shared, own = same // ID, np.asarray(sizes, np.int64)[:same // ID]
            again = np.r_[np.cumsum(own[::-1])[::-1], 0]  # texts from this depth on; the root has none
            again = np.r_[again[:1], again[:-1]]
            yield pd.DataFrame({"key": chain(path[:same]), "n_convs": 0, "n_children": -(np.arange(shared + 1) < shared).astype(int),
                                "n_leaves": -int(same == len(before)), "saved": again})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over `turns` (conv_id, turn, role, text); `conversations` (conv_id) adds those without turns.

    Turns go by `turn`, null first; ties by role, start of the text, and digest. Null roles and texts count as
    empty, rows without conv_id are left out, repeated rows are repeated turns, and further columns are
    ignored. Empty tables give no node. One conversation's digests (16 bytes a turn) must fit into a task.
    """
    spark = turns.sparkSession
    paths = written(turn_paths(turns, conversations), "trie-paths")
    total = paths.agg(F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()[0]
    shards = max(spark.sparkContext.defaultParallelism, -(-total // TURNS_PER_SHARD))
    dealt = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    parts = written(dealt.mapInPandas(_read_shard, PART), "trie-parts")

    nodes = parts.filter("kind = 'node'")
    outer = nodes.filter("key is not null")
    # one row per shard; shards grow with 1 / TURNS_PER_SHARD of the turns
    sides = parts.filter("kind in ('first', 'last')").groupBy("shard").agg(
        *[F.max(F.when(F.col("kind") == k, F.struct("path", "sizes"))).alias(k) for k in ("first", "last")])
    pairs = (sides.withColumn("before", F.lag("last.path").over(Window.orderBy("shard"))).filter("before is not null")
             .select("before", "first.path", "first.sizes"))
    twice = pairs.mapInPandas(_meeting, "key binary, n_convs long, n_children long, n_leaves long, saved long")
    whole = written(outer.select("key", "parent_key", "depth", "conv_id", *SUMS).unionByName(twice, allowMissingColumns=True)
                    .groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"),
                                        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]), "trie-outer")
    names = whole.select("key", F.col("conv_id").alias("name"))
    # by shard as well, so that the many children of one node are not joined in one task
    local = written(outer.select("shard", "key").join(names, "key"), "trie-names")

    up = local.select("shard", F.col("key").alias("parent_key"), "name")
    inner = (nodes.filter("key is null").join(up, ["shard", "parent_key"], "left")
             .withColumn("parent_conv_id", F.coalesce("name", "parent_conv_id")))
    across = whole.join(names.select(F.col("key").alias("parent_key"), F.col("name").alias("parent_conv_id")), "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    endings = (parts.filter("kind = 'ending'").join(local, ["shard", "key"], "left")
               .select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", "shard", "piece", "members"))
    return PrefixTrie(inner.select(*columns).unionByName(across.select(*columns)), endings)
