"""Near copies and hard negatives among small made-up vectors, against all pairs."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import hard_negatives as hard
from farelake.llm import vector_dedup as dedup

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, label int, embedding array<double>, score string"
#: Made-up rows that take no part, and a repeated one.
ODD = [(900, None, [1.0] * 8), (901, 1, None), (902, 1, []), (903, 1, [NAN] + [1.0] * 7), (904, 1, [INF] + [1.0] * 7),
       (905, 1, [None] + [1.0] * 7), (906, 1, [1.0, 2.0]), (None, 1, [1.0] * 8)]


@pytest.fixture(scope="module")
def rows():
    """Two labels; groups of near copies, some of them equal, chains of links, and tied scores."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    out = []
    for i in range(240):
        x = centres[i % 12] * draw.uniform(0.5, 2) + draw.normal(size=8) * 0.3
        out.append((i, int(i % 24 < 15), [float(v) for v in np.round(x * 8)]))
    out += [(300 + i, 1, out[5][2]) for i in range(30)]
    return [*out, *ODD, out[7], (907, 0, [0.0] * 8)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)


def sound(rows):
    return {r[0]: (r[1], np.array(r[2])) for r in rows if r[0] is not None and r[0] < 900}


@pytest.mark.parametrize("per_tile", [20, 2048])
def test_linked_vectors(table, rows, monkeypatch, per_tile):
    monkeypatch.setattr(dedup, "PER_TILE", per_tile)
    held, links = sound(rows), {r[0]: set() for r in rows if r[0] is not None}
    for (a, (la, x)), (b, (lb, y)) in itertools.combinations(held.items(), 2):
        if la == lb and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93:
            links[a].add(b), links[b].add(a)
    want = {}
    for start in links:
        seen, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        want[start] = (len(links[start]), min(seen), min(seen) == start)
    got = dedup.linked_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert len(got) == len(want) and sum(n > 0 for n, *_ in want.values()) > 50
    assert dedup.linked_vectors(table.limit(0)).isEmpty()


def test_bounds_hold_and_doubts_are_few():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 64)) * draw.uniform(1e-200, 1e200, size=(300, 1)) ** 0.5
    x[150:] = x[:150] * (1 + 0.2 * draw.normal(size=(150, 64)))
    codes = dedup.quantised(x)
    least, most = dedup.product_bounds(codes, codes)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert ((least <= unit @ unit.T) & (unit @ unit.T <= most)).all()
    assert (most - least).max() < 0.06


def test_spanning_links_connect_what_is_linked():
    linked = np.random.default_rng(6).random((60, 40)) < 0.02
    group = {("r", i): {("r", i)} for i in range(60)} | {("c", j): {("c", j)} for j in range(40)}

    def join(pairs):
        held = {k: set(v) for k, v in group.items()}
        for i, j in pairs:
            both = held["r", i] | held["c", j]
            held |= dict.fromkeys(both, both)
        return held

    found = dedup.spanning_links(linked)
    assert all(linked[i, j] for i, j in found[:1]) and len(found) <= 100
    assert join(found) == join(np.argwhere(linked).tolist())


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 2), (5, 2)])
def test_hilbert_curve_steps_to_a_neighbour(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hard.hilbert_keys(cells, bits)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("per_block, per_task", [(8, 5), (2048, 4096)])
def test_hard_negatives(table, rows, monkeypatch, per_block, per_task):
    monkeypatch.setattr(hard, "PER_BLOCK", per_block)
    for name in ("ANCHORS_PER_TASK", "BLOCKS_PER_TASK"):
        monkeypatch.setattr(hard, name, per_task)
    held = sorted((i, label, x) for i, (label, x) in (sound(rows) | {907: (0, np.zeros(8))}).items())
    want = set()
    for anchor, own, a in held[::6]:
        score = sorted((-(x @ a), i, label) for i, label, x in held if i != anchor)
        for p, positive, _ in [s for s in score if s[2] == own][:5]:
            fits = [(s, i) for s, i, label in score if label != own and -80 * p <= -100 * s <= -100 * p][:5]
            want |= {(anchor, positive, n, i, -p, -s) for n, (s, i) in enumerate(fits, 1)}
    anchors = [i for i, *_ in held[::6]]
    got = hard.hard_negatives(table, F.col("vec_id").isin(anchors)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    assert hard.hard_negatives(table.limit(0), F.col("vec_id") > 0).isEmpty()


def test_blocks_are_left_unread():
    """Bounds hold, and an anchor far from a block has no need of it."""
    draw = np.random.default_rng(8)
    blocks = [centre + draw.normal(size=(50, 6)) * 0.1 for centre in draw.normal(size=(20, 6)) * 3]
    anchors = np.array([b[0] for b in blocks])
    least, most = hard.product_bounds(anchors, np.array([b.min(axis=0) for b in blocks]), np.array([b.max(axis=0) for b in blocks]))
    for j, block in enumerate(blocks):
        assert (least[:, j, None] <= anchors @ block.T).all() and (anchors @ block.T <= most[:, j, None]).all()
    own = np.array([(b @ a).min() for a, b in zip(anchors, blocks)])
    assert (most >= own[:, None]).mean() < 0.5
