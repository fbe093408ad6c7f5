"""Toxicity of texts, scored on restored words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import one_by_one, packed, unpacked, written
from farelake.llm.deobfuscate import Restorer, character_counts, log_probabilities

#: At most about this many labelled documents are learned from.
SAMPLE = 20_000
STEM = 5
#: Chunks whose words a Python worker remembers before it starts afresh; about 100 MB.
REMEMBERED = 300_000
#: Words that a Python worker gathers before it hands them on.
ROWS_PER_BATCH = 50_000


def held_out(folds: int = 5):
    """True for the documents that are kept from learning: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


class Features(dict):
    """What a chunk of text says: its restored words and their stems, of which `kept` ones count."""

    def __init__(self, restorer: Restorer, kept: dict[str, int] | None = None):
        super().__init__()
        self.restorer, self.kept = restorer, kept

    def name(self, words: list[str]) -> tuple:
        names = [n for w in words if len(w) > 1 for n in ((w, w[:STEM] + "*") if len(w) > STEM else (w,))]
        return tuple(names) if self.kept is None else tuple(self.kept[n] for n in names if n in self.kept)

    def __missing__(self, chunk: str) -> tuple:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[chunk] = self.name(self.restorer.words(chunk))
        return found

    def of(self, text: str | None) -> set:
        """The distinct features of a whole text."""
        text = (text or "").lower()
        found = set().union(*map(self.__getitem__, set(text.split())))
        spelled = self.restorer.spelled(text)
        return found.union(self.name(spelled)) if spelled else found


def _in_context(features: Features, text: str | None) -> set[tuple[str, str]]:
    """A text's features, each with the chunk before it."""
    chunks = (text or "").lower().split()
    found = {(n, before) for chunk, before in dict(zip(chunks, ["", *chunks])).items() for n in features[chunk]}
    return found | {(n, "") for n in features.name(features.restorer.spelled((text or "").lower()))}


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a feature's counts against the same rate in both classes."""
    def part(k, n, p):
        return k * np.log(np.clip(p, 1e-12, 1)) + (n - k) * np.log(np.clip(1 - p, 1e-12, 1))
    rate = (toxic + clean) / (n_toxic + n_clean)
    own = part(toxic, n_toxic, toxic / n_toxic) + part(clean, n_clean, clean / n_clean)
    return 2 * (own - part(toxic, n_toxic, rate) - part(clean, n_clean, rate))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the last column is the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


class Model:
    """Words and stems that tell toxic texts, their weights, and the curve that gives a probability."""

    def __init__(self, logp: np.ndarray, weights: dict[str, float], curve: tuple[float, float]):
        self.logp, self.names, self.curve = logp, {n: i for i, n in enumerate(weights)}, curve
        self.weights = np.array([*weights.values(), 0.0])

    def features(self) -> Features:
        return Features(Restorer(self.logp), self.names)

    def evidence(self, found: set) -> float:
        return float(self.weights[list(found)].sum()) if found else 0.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * evidence + self.curve[1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from the labelled documents that are not held out, `sample` of them at most or so.

    The character model counts all texts of `docs`. A word or stem counts if its counts in toxic
    and clean texts differ by more than chance would give among so many words; a place is known by the
    chunk before it and counts once, so copies and shared passages do not add up. Without labels of both
    kinds every text gets the known rate of toxic ones, 0 if there is none.
    """
    logp = log_probabilities(character_counts(docs))
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter(~held_out())
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1, sample / max(1, known.count()))))
    texts = written(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "toxicity-sample")  # about `sample` rows
    sizes = {int(r["toxic"] > 0): r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        rate = float(bool(sizes.get(1)))
        return Model(logp, {}, (0.0, 30.0 if rate else -30.0))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"name": pa.string(), "before": pa.string(), "toxic": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, rows = Features(Restorer(logp)), []
        for batch in batches:
            for text, toxic in zip(one_by_one(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                rows += [(*n, toxic) for n in _in_context(features, text)]
                if len(rows) >= ROWS_PER_BATCH:
                    yield table(rows)
                    rows = []
        yield table(rows)

    seen = (texts.select("text", (F.col("toxic") > 0).cast("int").alias("toxic")).mapInArrow(count, "name string, before string, toxic int")
            .groupBy("name", "before").agg(F.max("toxic").alias("toxic")).groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    seen = written(seen, "toxicity-words")
    names, n1, n0 = seen.count(), sizes[1], sizes[0]
    frequent = seen.filter(f"toxic >= 3 and toxic / {n1} > 2 * clean / {n0}").toPandas()  # rows bounded by the sample
    strength = _evidence(frequent["toxic"].to_numpy(float), frequent["clean"].to_numpy(float), n1, n0)
    frequent = frequent[strength > 2 * np.log(max(names, 2))]
    weights = dict(zip(frequent["name"], np.log((frequent["toxic"] + 0.5) / (n1 + 1)) - np.log((frequent["clean"] + 0.5) / (n0 + 1))))

    raw = Model(logp, weights, (1.0, 0.0))
    marks = score(texts, raw, "toxic").select("evidence", "toxic").toPandas()
    x = np.stack([np.minimum(marks["evidence"], 30), np.ones(len(marks))], axis=1)
    return Model(logp, weights, tuple(_logistic(x, (marks["toxic"] > 0).to_numpy(float), 1e-3)))


def score(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """(doc_id, the columns `keep`, evidence, score) for each row; only the text decides."""
    held = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB of language model and the weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, features = held.value, held.value.features()
        for batch in batches:
            evidence = np.array([model.evidence(features.of(t)) for t in one_by_one(batch["text"])], float)
            found = {"evidence": evidence, "score": model.score(np.minimum(evidence, 30))}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.values())], [*batch.schema.names[:-1], *found])

    rows = docs.select("doc_id", *keep, "text")
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.drop("text").dtypes)
    return rows.mapInArrow(run, schema + ", evidence double, score double")


def drop_toxic(docs: DataFrame, model: Model, at: float = 0.5) -> DataFrame:
    """The documents that score below `at`, with their own columns. Null and empty texts stay."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, features = held.value, held.value.features()
        for part in texts:
            yield pa.array(model.score(np.minimum([model.evidence(features.of(t)) for t in one_by_one(part)], 30)))

    return unpacked(packed(docs, "text").filter(toxic("text") < at))
