"""Near copies among embeddings: all pairs of one label whose cosine reaches a threshold.

Vectors are rounded to 8 bits a component, and tiles of them are multiplied as matrices. Each vector knows how
far rounding moved it, which bounds the error of every product. Most pairs are decided by that bound alone;
the vectors of the others are compared once more, with their full components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import written
from farelake.llm.components import components
from farelake.operators.dims import sized_broadcast

#: Vectors of one label are dealt into tiles of about this many.
PER_TILE = 2048
#: Room for the rounding of sums in double precision, far above what it can be.
SLACK = 1e-9
#: Products of this many 8-bit components are exact in 32-bit floats.
EXACT = 1024

CODES = "codes binary, scale double, length double, off double, digest binary"
FOUND = "i int, j int, a long, b long, links long, unsure boolean"


def quantised(vectors: np.ndarray) -> pd.DataFrame:
    """Unit vectors as 8-bit `codes` times `scale`; `length` is that of the codes, `off` their distance."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that no square overflows
    unit = vectors / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    near = codes * scale[:, None]
    return pd.DataFrame({"codes": [c.tobytes() for c in codes], "scale": scale, "length": np.linalg.norm(near, axis=1),
                         "off": np.linalg.norm(unit - near, axis=1)})


def _quantise(vectors: pd.Series) -> pd.DataFrame:
    out = pd.DataFrame(None, vectors.index, ["codes", "scale", "length", "off", "digest"], object)
    sizes = vectors.map(len, na_action="ignore")
    for size in sizes.dropna().unique():
        same = vectors[sizes == size]
        x = np.stack(same) + 0.0  # one zero
        out.loc[same.index] = quantised(x).assign(digest=[hashlib.sha256(v.tobytes()).digest() for v in x]).to_numpy(object)
    return out.astype({c: float for c in ("scale", "length", "off")})


def product_bounds(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(least, most) cosine of each pair of quantised vectors.

    With x = x' + e and y = y' + f, the products of x and y and of x' and y' differ by x'f + ey, which is at
    most |x'||f| + |e|, as y has length 1.
    """
    x, y = (np.frombuffer(b"".join(side["codes"]), np.int8).reshape(len(side), -1).astype(np.float32) for side in (a, b))
    product = np.zeros((len(a), len(b)))
    for at in range(0, x.shape[1], EXACT):
        product += x[:, at:at + EXACT] @ y[:, at:at + EXACT].T
    product *= np.outer(a["scale"], b["scale"])
    error = np.outer(a["length"], b["off"]) + a["off"].to_numpy()[:, None] + SLACK
    return product - error, product + error


def cosines(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """The cosine of each pair of full vectors in double precision."""
    x, y = np.stack(a["x"]), np.stack(b["x"])
    return (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs that connect all that the link matrix connects, never more than rows and columns."""
    pairs, rows, columns = [], linked.any(axis=1), linked.any(axis=0)
    while rows.any():
        first = int(rows.argmax())
        rows[first], front, hub = False, np.array([first]), None
        while len(front):
            met = np.flatnonzero(linked[front].any(axis=0) & columns)
            columns[met] = False
            hub = met[0] if hub is None else hub
            front = np.flatnonzero(linked[:, met].any(axis=1) & rows)
            rows[front] = False
            pairs += [(first, int(c)) for c in met] + [(int(r), int(hub)) for r in front]
    return pairs


def _compare(exact: bool, threshold: float):
    """Compares the two tiles i and j of a group, or one tile with itself.

    Gives links and doubts of each vector (rows without b), and pairs (a, b) that connect what is linked.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        i, j = int(group["i"].iloc[0]), int(group["j"].iloc[0])
        a, b = group[group["tile"] == i], group[group["tile"] == j]
        least, most = product_bounds(a, b)
        linked, unsure = least >= threshold, (least < threshold) & (most >= threshold)
        if i == j:
            np.fill_diagonal(linked, False)
            np.fill_diagonal(unsure, False)
        if exact:  # the pairs that the bounds decide were counted before
            linked, unsure = unsure & (cosines(a, b) >= threshold), np.zeros_like(unsure)
        x, y = a["id"].to_numpy(), b["id"].to_numpy()
        sides = [(x, linked @ b["copies"].to_numpy(), unsure.any(axis=1))]
        if i != j:
            sides.append((y, a["copies"].to_numpy() @ linked, unsure.any(axis=0)))
        rows = [pd.DataFrame({"a": ids, "b": None, "links": n, "unsure": u})[(n > 0) | u] for ids, n, u in sides]
        edges = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
        rows.append(pd.DataFrame({"a": x[edges[:, 0]], "b": y[edges[:, 1]], "links": 0, "unsure": False}))
        return pd.concat([r.astype({"b": object}) for r in rows]).assign(i=i, j=j)[["i", "j", "a", "b", "links", "unsure"]]
    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors of one label are linked from a cosine of `threshold` on.

    n_links counts the other vectors linked directly, component_id is the smallest vec_id that links reach, and
    `kept` marks that vector. Vectors that are null, empty or zero or have null or non-finite components link
    with nothing, nor do those without a label or of unlike length. There is one row for each vec_id that is not
    null; of unequal rows with one vec_id, a usable one counts, then the smallest. Further columns are ignored,
    and an empty table gives no row. `threshold` must be above 0.

    Equal vectors are compared once, weighted by their copies. All pairs of tiles of a label are compared, so the
    work grows with the square of a label's distinct vectors.
    """
    quantise = F.pandas_udf(_quantise, CODES)
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    sound = F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull()
    rows = (vectors.filter("vec_id is not null")
            .select("vec_id", F.when(sound, F.struct("label", x.alias("x"))).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")))
    marked = written(rows.select("vec_id", "row.label", "row.x", F.size("row.x").alias("size"), quantise("row.x").alias("q"))
                     .select("vec_id", "label", "size", "x", "q.*"), "vector-codes")
    form = ["label", "size", "digest"]
    kept = ["codes", "scale", "length", "off", "x"]
    forms = written(marked.filter("digest is not null").groupBy(*form)
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first(F.struct(*kept)).alias("q"))
                    .select(*form, "id", "copies", "q.*"), "vector-forms")

    tiles = sized_broadcast(forms.groupBy("label", "size").agg(F.ceil(F.count("*") / PER_TILE).cast("int").alias("tiles")))
    dealt = (forms.drop("digest").join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int")))
    met = (dealt.drop("x").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}))
    pair = ["label", "size", "i", "j"]
    first = written(met.groupBy(*pair).applyInPandas(_compare(False, threshold), FOUND), "vector-links")
    doubts = first.filter("unsure").select("i", "j", F.col("a").alias("id")).join(dealt, "id")
    second = written(doubts.groupBy(*pair).applyInPandas(_compare(True, threshold), FOUND), "vector-links")

    found = first.unionByName(second)
    links = found.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = components(found.filter("b is not null").select("a", "b"))
    named = (forms.select(*form, "id", "copies").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
             .select(*form, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root")))
    whole = marked.select("vec_id", *form).join(named, form, "left")
    component = F.coalesce("root", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
