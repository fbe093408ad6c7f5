"""Restoring words hidden by look-alike signs, spacing and repeated letters.

The channel turns letters into signs that look like them, spells words out with gaps and repeats
letters. A character language model and the channel's costs together choose the likeliest original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import one_by_one

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
#: Log-probabilities of the channel: a sign for a letter, a sign that is just a sign, a gap inside a
#: word, a gap that ends a word, a letter in a row of three or more that was written once, and one of a
#: pair, as pairs are common in words.
SIGN, PLAIN_SIGN, GAP_INSIDE, GAP_BETWEEN, REPEATED, DOUBLED = -1.0, -3.0, -0.5, -3.0, -1.0, -4.0

#: Symbols of the language model: 0 ends a word, 1 to 26 are a to z, 27 is a byte of any other letter.
SYMBOLS = 32
CELLS = SYMBOLS ** 4
CODES = np.zeros(256, np.uint8)
CODES[ord("a"):ord("z") + 1] = np.arange(1, 27)
CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CODES[128:] = 27

SPELLED = re.compile(r"(?<![^\W_])(?:(?:[^\W_]|[@$!|+€(])[ .\-_*]{1,2}){3,}(?:[^\W_]|[@$!|+€(])(?![^\W_])")
EDGES = ".,;:?\"'()[]{}<>%&*#=~^`/\\-_"
ALIKE = re.compile(r"([^\W\d_])\1")
WORD = re.compile(r"[^\W\d_]+")


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of four symbols occurs in all texts: at most 1,048,576 counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in one_by_one(batch["text"]):
                raw = text.encode("utf-8", "replace")
                for at in range(0, len(raw), 1 << 20):
                    c = CODES[np.frombuffer(raw[at:at + (1 << 20) + 3], np.uint8)].astype(np.int32)
                    if len(c) > 3:
                        runs = (c[:-3] << 15) | (c[1:-2] << 10) | (c[2:-1] << 5) | c[3:]
                        if len(runs) < 4096:
                            np.add.at(total, runs, 1)
                        else:
                            total += np.bincount(runs, minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[seen]})

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy(int)] = found["n"]
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a symbol after three others, smoothed by that after two and after one."""
    c = counts.reshape((SYMBOLS,) * 4).astype(float)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in (3, 2, 1, 0):
        n = c.sum(axis=tuple(range(order)))
        p = (n + 4 * p) / (n.sum(axis=-1, keepdims=True) + 4)
    return np.log(p).astype(np.float32)


class Restorer:
    """Viterbi decoding of a span's lattice under the language model."""

    def __init__(self, logp: np.ndarray):
        self.flat = logp.ravel()

    def decode(self, span: str) -> str:
        """The likeliest original of `span`, in lower case, words separated by blanks."""
        best = {(0, ""): (0.0, None)}  # (last three symbols, last letter) -> (log-probability, (text before, letter))
        before, span = "", span.lower()
        for at, sign in enumerate(span):
            ways = []  # (letter or blank or nothing, channel's log-probability)
            if sign.isalpha():
                ways.append((sign, 0.0))
                if sign == before:
                    row = span[at + 1:at + 2] == sign or at > 1 and span[at - 2] == sign
                    ways.append(("", REPEATED if row else DOUBLED))
            else:
                ways += [(letter, SIGN) for letter in LOOK_ALIKES.get(sign, "")]
                ways += [(" ", PLAIN_SIGN if sign in LOOK_ALIKES else GAP_BETWEEN), ("", GAP_INSIDE if sign not in LOOK_ALIKES else -6.0)]
                if sign == before and sign in LOOK_ALIKES:
                    ways.append(("", REPEATED))
            reached: dict = {}
            for (context, last), (score, text) in best.items():
                for out, cost in ways:
                    if out:
                        code = 0 if out == " " else ord(out) - 96 if "a" <= out <= "z" else 27
                        cell = (context << 5) | code
                        key, value = (cell & 0x7FFF, out), score + cost + float(self.flat[cell])
                    else:
                        key, value = (context, last), score + cost
                    if key not in reached or value > reached[key][0]:
                        reached[key] = (value, (text, out) if out else text)
            best, before = reached, sign
        text = max(((score + float(self.flat[context << 5]), text) for (context, _), (score, text) in best.items()), key=lambda e: e[0])[1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return " ".join("".join(reversed(letters)).split())

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk without blanks. Only a chunk with signs or repeats has a lattice to decode."""
        chunk = chunk.strip(EDGES)
        if chunk.isalpha():
            return self.decode(chunk).split() if ALIKE.search(chunk) else [chunk]
        while len(chunk) > 2 and not chunk[-1].isalnum() and chunk[-1] == chunk[-2]:
            chunk = chunk.rstrip(chunk[-1]).rstrip(EDGES)  # a row of equal signs ends a word, it spells none
        plain = chunk.rstrip("!|+(")
        if plain.isalpha() and not ALIKE.search(plain):
            return [plain]
        if not WORD.search(chunk):
            return []
        return self.decode(chunk).split()

    def spelled(self, text: str) -> list[str]:
        """Words of the spans that spell letters out with gaps."""
        return [w for m in SPELLED.finditer(text) for w in self.decode(m[0]).split()]
