"""Language identification by piece probabilities, summed over all ways to cut a word into pieces."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import written

#: About this many documents are learned from in each language.
SAMPLE = 4_000
#: Words of up to so many letters are scored together, longer ones with those of about their length.
SHORT, LETTERS_AT_ONCE = 32, 1 << 18
#: The count that every piece is given in every language.
SMOOTHING = 0.1
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED = 400_000
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
_BITS = 20


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """True for the documents that are kept from learning: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case, with a mark where a word begins."""
    found = WORD.findall((text or "").lower())
    if not all(map(str.isalpha, found)):  # fractions and raised digits are no letters
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return ["▁" + w for w in found]


def alike(words: list[str]) -> Iterator[np.ndarray]:
    """The words in groups of similar length and bounded size, so that one long word doesn't widen all rows."""
    lengths = np.array([len(w) for w in words])
    kinds = np.ceil(np.log2(np.maximum(lengths, SHORT)))
    for kind in np.unique(kinds):
        same = np.flatnonzero(kinds == kind)
        each = max(1, int(LETTERS_AT_ONCE / 2 ** kind))
        yield from (same[i:i + each] for i in range(0, len(same), each))


class Pieces:
    """The pieces of the vocabulary, found by a hash of their code points."""

    def __init__(self, pieces: list[str]):
        self.names = sorted({p.lower() for p in pieces if p.strip("▁").isalpha() or p == "▁"})
        self.longest = max(map(len, self.names), default=0)
        h = np.zeros(len(self.names), "u8")
        for i, name in enumerate(self.names):
            for c in name:
                h[i:i + 1] = self._step(h[i:i + 1], np.array([ord(c)], "u8"))
        order = np.argsort(h)
        self.keys, self.ids = h[order], order.astype(np.int32)
        self.used = np.zeros(1 << _BITS, bool)
        self.used[self._slot(h)] = True

    @staticmethod
    def _step(h: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (h ^ points) * _BASE + np.uint64(1)

    @staticmethod
    def _slot(h: np.ndarray) -> np.ndarray:
        return ((h * _SPREAD) >> np.uint64(64 - _BITS)).astype(np.int64)

    def cuts(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces): which words have a piece there, for all places in order of their end."""
        flat = np.frombuffer(("\0".join(words) + "\0" * (self.longest + 1)).encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
        lengths = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at, found = np.flatnonzero(flat[:len(word)]), []
        h = np.zeros(len(at), "u8")
        for size in range(1, self.longest + 1):
            points = flat[at + size - 1]
            inside = points > 0
            at, h = at[inside], self._step(h[inside], points[inside])
            maybe = np.flatnonzero(self.used[self._slot(h)])
            key = np.minimum(np.searchsorted(self.keys, h[maybe]), len(self.keys) - 1)
            hit = self.keys[key] == h[maybe]
            found.append((at[maybe[hit]], np.full(hit.sum(), size), self.ids[key[hit]]))
        if not found:
            return
        starts, sizes, ids = map(np.concatenate, zip(*found))
        ends = place[starts] + sizes
        order = np.lexsort((-sizes, ends))
        starts, sizes, ids, ends = starts[order], sizes[order], ids[order], ends[order]
        edges = np.flatnonzero(np.r_[True, (ends[1:] != ends[:-1]) | (sizes[1:] != sizes[:-1])][:len(ends)])
        for a, b in zip(edges, np.r_[edges[1:], len(ends)]):
            yield int(ends[a] - sizes[a]), int(ends[a]), word[starts[a:b]], ids[a:b]


class Model:
    """Piece probabilities of each language, the languages' own, and the forward algorithm."""

    def __init__(self, pieces: Pieces, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.pieces, self.languages = pieces, languages
        smooth = counts + SMOOTHING
        self.p = smooth / smooth.sum(axis=0)
        self.prior = np.log(np.maximum(documents, 1) / max(1, documents.sum()))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations.

        A letter that no piece covers counts as a piece that is equally rare in all languages.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for same in alike(words):
            scores[same] = self._scores([words[i] for i in same])
        return scores

    def _scores(self, words: list[str]) -> np.ndarray:
        lengths = np.array([len(w) for w in words])
        total = np.zeros((lengths.max() + 1, len(words), len(self.languages)))
        total[0], done, scale = 1, 0, np.zeros(total.shape[1:])
        out = np.zeros(total.shape[1:])

        def finish(end: int) -> None:
            """Closes the places before `end`; sums are scaled now and then, so that long words don't vanish."""
            nonlocal done
            while done < end:
                done += 1
                total[done] += total[done - 1] * 1e-9
                whole = lengths == done
                out[whole] = np.log(total[done, whole] + 1e-300) + scale[whole]
                if done % 16 == 0:
                    factor = np.maximum(total[done], 1e-300)
                    total[max(0, done - self.pieces.longest):done + 1] /= factor
                    scale[:] += np.log(factor)

        for start, end, rows, ids in self.pieces.cuts(words):
            finish(end - 1)
            total[end, rows] += total[start, rows] * self.p[ids]
        finish(len(total) - 1)
        return out


def read_pieces(path: str) -> list[str]:
    """The pieces of a public sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


def fit(docs: DataFrame, vocabulary: str, sample: int = SAMPLE) -> Model:
    """Learns each language's piece probabilities from about `sample` documents that are not held out.

    Piece counts start from the pieces found at all places of all words, and are made consistent by
    two rounds of expected counts over the sample's words.
    """
    known = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull() & ~held_out())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row a language
    languages = sorted(sizes)
    pieces = Pieces(read_pieces(vocabulary))
    if not languages:
        return Model(pieces, [], np.zeros((len(pieces.names), 0)), np.zeros(0))
    rate = F.lit(0.0)
    for lang in languages:
        rate = F.when(F.col("lang") == lang, min(1.0, sample / sizes[lang])).otherwise(rate)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                n = Counter(w for t in texts for w in words_of(t))
                yield pd.DataFrame({"lang": lang, "word": list(n), "n": list(n.values())})

    words = written(chosen.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    model = Model(pieces, languages, np.zeros((len(pieces.names), len(languages))), np.array([sizes[x] for x in languages]))
    for _ in range(3):
        model = _expected(words, model)
    return model


def _expected(words: DataFrame, model: Model) -> Model:
    """One round: how often each piece is expected in the words, under the present probabilities.

    A word so long that its probability is below what a double holds adds nothing.
    """
    of = {lang: k for k, lang in enumerate(model.languages)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(model.p.shape)
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                k, every = of[lang], part["word"].tolist()
                p = model.p[:, k]
                for same in alike(every):
                    w, n = [every[i] for i in same], part["n"].to_numpy(float)[same]
                    lengths = np.array([len(x) for x in w])
                    cuts = list(model.pieces.cuts(w))
                    ahead, after = np.zeros((2, lengths.max() + 1, len(w)))
                    ahead[0], after[lengths, np.arange(len(w))] = 1, 1
                    for start, end, rows, ids in cuts:
                        ahead[end, rows] += ahead[start, rows] * p[ids]
                    for start, end, rows, ids in sorted(cuts, key=lambda c: -c[0]):
                        after[start, rows] += after[end, rows] * p[ids]
                    for start, end, rows, ids in cuts:
                        whole = after[0, rows]
                        share = ahead[start, rows] * p[ids] * after[end, rows] / np.where(whole > 0, whole, 1)
                        np.add.at(sums[:, k], ids, share * n[rows])
        piece, lang = np.nonzero(sums > 1e-3)
        yield pd.DataFrame({"piece": piece, "lang": lang, "n": sums[piece, lang]})

    found = (words.mapInPandas(run, "piece long, lang long, n double").groupBy("piece", "lang")
             .agg(F.sum("n").alias("n")).toPandas())  # at most pieces x languages
    counts = np.zeros(model.p.shape)
    counts[found["piece"].to_numpy(int), found["lang"].to_numpy(int)] = found["n"]
    return Model(model.pieces, model.languages, counts, np.exp(model.prior) * 1e6)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for each row, from the whole text alone.

    `lang_pred` is `und` with score 0 if the text is null or has no letter, or if no language was
    learned. The score is the language's probability among those learned.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = held.value
        index: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)), np.float32)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                texts = [words_of(t) for t in part["text"]]
                if len(index) > REMEMBERED:
                    index, table = {}, table[:0]
                new = [w for w in set().union(*texts) if w not in index]
                index.update(zip(new, range(len(index), len(index) + len(new))))
                table = np.concatenate([table, *(model.word_scores(new[i:i + 8192]) for i in range(0, len(new), 8192))])
                names, scores = [], []
                for words in texts:
                    if not words or not model.languages:
                        names.append(UNKNOWN), scores.append(0.0)
                        continue
                    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
                    total = table[ids].sum(axis=0, dtype=float) + model.prior
                    best = int(np.argmax(total))
                    names.append(model.languages[best]), scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")
