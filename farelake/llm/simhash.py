"""SimHash fingerprints, and the documents whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import one_by_one, packed, unpacked, written
from farelake.llm.components import components

SHINGLE = 4
MOST_BITS = 4
#: The 64 bits are cut into three parts, of which one holds at most a third of the differing bits.
PARTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the perfect binary code of length 23: 4,096 words, and every 23-bit
#: value lies within 3 bits of exactly one of them.
CODE_LENGTH, COVERING_RADIUS, GENERATOR = 23, 3, 0b101011100011
HOMES_PER_TILE = 1 << 12


def shingle_hashes(text: str | None, words: int = SHINGLE, seed: int = 42) -> list[int]:
    """XXH64 of each run of `words` words; of the whole text if it has fewer words; none without words."""
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return []
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts, ends[min(words, len(split)) - 1:].tolist())]


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint): a bit is 1 if it is set in over half of the document's shingle hashes.

    The fingerprint is a long with the 64 bits; a text without words has fingerprint 0.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows, ">u8")
            for i, text in enumerate(one_by_one(batch["text"])):
                hashes = np.array(shingle_hashes(text, words), ">u8")
                ones = np.zeros(64, np.int64)
                for at in range(0, len(hashes), 1 << 16):
                    part = hashes[at:at + (1 << 16)]
                    ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
                out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": out.astype("u8").view("i8")})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, fingerprint long")


def anchor_words() -> np.ndarray:
    """All words of the covering code: sums of shifts of the generator."""
    found = np.zeros(1, np.int64)
    for shift in range(CODE_LENGTH - GENERATOR.bit_length() + 1):
        found = np.concatenate([found, found ^ (GENERATOR << shift)])
    return found


def anchors_near(values: np.ndarray, anchors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of value, index of anchor, distance) for each anchor within `radius` of a value."""
    which, near, far = [], [], []
    for at in range(0, len(values), 2048):
        d = np.bitwise_count(values[at:at + 2048, None] ^ anchors)
        i, j = np.nonzero(d <= radius)
        which.append(i + at), near.append(j), far.append(d[i, j])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (which, near, far))


def _spread(reach: int):
    """Copies of each fingerprint for the anchors that it may meet another one at."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = anchor_words()
        for batch in batches:
            bits = batch["fingerprint"].to_numpy().view("u8")
            for part, (shift, width) in enumerate(PARTS):
                values = ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
                i, j, d = anchors_near(values, anchors, COVERING_RADIUS + reach)
                yield pd.DataFrame({"anchor": (part << 12) + j, "home": d <= COVERING_RADIUS,
                                    "fingerprint": bits[i].view("i8")})
    return run


def link_forest(homes: np.ndarray, others: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Pairs that differ in at most `most_bits`, enough of them to connect all that such pairs connect.

    Both arrays hold unsigned 64-bit fingerprints. Each home is tied once to every group of others that it
    meets, so the pairs never outnumber the rows.
    """
    pairs, group = [], np.arange(len(others))
    for at in range(0, len(homes), 256):
        part = homes[at:at + 256]
        near = np.bitwise_count(part[:, None] ^ others) <= most_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):  # a home is among the others itself
            met = np.flatnonzero(near[i])
            labels, first = np.unique(group[met], return_index=True)
            pairs += [(int(part[i]), int(others[met[k]])) for k in first]
            if len(labels) > 1:
                group[np.isin(group, labels)] = labels[0]
    return [p for p in pairs if p[0] != p[1]]


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect all those within `most_bits` bits.

    If two fingerprints differ in d bits, one of the three parts differs in at most d // 3. There the
    first one's anchor, the code word within the covering radius, lies within that radius plus d // 3 of
    the second one. So each fingerprint is copied to every anchor that near, and at each anchor those at
    home are compared with all. Anchors with many at home are split into tiles of about 4,000.
    """
    spread = written(prints.select("fingerprint").mapInPandas(
        _spread(most_bits // len(PARTS)), "anchor int, home boolean, fingerprint long"), "simhash-anchors")
    tiles = F.broadcast(spread.filter("home").groupBy("anchor").agg(  # at most 3 * 4096 anchors
        F.ceil(F.count("*") / HOMES_PER_TILE).cast("int").alias("tiles")))
    met = spread.join(tiles, "anchor")
    at_home = met.filter("home").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int"))
    visiting = met.withColumn("home", F.lit(False)).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        bits, home = tile["fingerprint"].to_numpy().view("u8"), tile["home"].to_numpy()
        found = link_forest(np.sort(bits[home]), np.sort(bits[~home]), most_bits)
        return pd.DataFrame({c: np.array([p[i] for p in found], "u8").view("i8") for i, c in enumerate("ab")})

    return (at_home.unionByName(visiting).groupBy("anchor", "tile")
            .applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked directly or through others share a component.

    `component_id` is the smallest doc_id of the component (null only if all are). Equal fingerprints are
    always linked, those of texts without words too. Null texts count as empty, repeated rows each have a
    row, and an empty table gives none.
    """
    marked = written(fingerprints(docs, words), "simhash-fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(links(prints, most_bits))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents that are the first of their component, with their own columns."""
    first = (near_duplicates(docs, words, most_bits).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("stay")).distinct())
    return unpacked(packed(docs, "doc_id").join(first, F.col("doc_id").eqNullSafe(F.col("stay"))))
