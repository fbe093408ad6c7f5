"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import written

LENGTH = 4096
END_ID = 2
#: Pieces that one group packs, on average. A group is one task's work, whatever the table's size.
PIECES_PER_GROUP = 1 << 14
#: Chunks whose ids a task remembers before it starts afresh; about 45 MB.
REMEMBERED = 200_000
#: Bytes of the texts that are encoded at once, unless one text alone has more.
PORTION = 2_000_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, piece long"


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of the chunks between ASCII blanks.

    The tokenizer drops white space and never joins what it separates, so a text's ids are the
    ids of its chunks in order. A chunk is encoded when it is first asked for.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    @staticmethod
    def simple(word: str) -> bool:
        """Words that the tokenizer gives to its model as they are, so that the model can be asked directly."""
        return word.isalpha() and word.islower() and (word.isascii() or word == word.lower() and is_normalized("NFC", word))

    def __missing__(self, chunk: str) -> bytes:
        """The tokenizer lowers letters and parts signs from letters, so a word's ids serve it with capitals and signs after it too.

        A letter that is lowered or normalised to more than letters, as the dotted capital I, takes the sign after it
        along, and Python lowers a sigma by its place in the word; such chunks stay whole.
        """
        word = chunk.rstrip(punctuation)
        plain = word.lower()
        if plain != chunk and word.isalpha() and (word.isascii() or plain.isalpha() and is_normalized("NFC", word)
                                                  and "\N{GREEK CAPITAL LETTER SIGMA}" not in word):
            ids = self[plain]
            if len(word) < len(chunk):
                ids += self[chunk[len(word):]]
        elif self.simple(chunk):
            spelled = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids

    def encode(self, texts: list[str] | pa.Array) -> Iterator[bytes]:
        """Each text's ids. Only the different chunks of all texts are looked up; their ids are then laid out in the texts' order."""
        if len(self) > REMEMBERED:
            self.clear()
        chunks = pc.ascii_split_whitespace(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        found = chunks.flatten().dictionary_encode()
        coded = [self[c] for c in found.dictionary.to_numpy(zero_copy_only=False)]
        ids, sizes = np.frombuffer(b"".join(coded), "<u4"), np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        at = found.indices.to_numpy()
        size = sizes[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        laid = ids[np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        cuts = (ends[chunks.offsets.to_numpy()] * 4).tolist()
        for start, end in pairwise(cuts):
            yield laid[start:end]


#: The signs that stand for bytes in a byte-level vocabulary: printable bytes for themselves, the others
#: in order from code point 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


_READY: dict[str, ChunkIds] = {}


def chunk_ids(path: str) -> ChunkIds:
    """The worker's chunk ids for one tokenizer, which is loaded once for all tasks."""
    if path not in _READY:
        _READY[path] = ChunkIds(path)
    return _READY[path]


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Each document's token ids, its end id last, cut into pieces of at most `length`.

    Returns doc_id, start, length, ids_crc32, doc_tokens, the piece's own number, and with `with_ids` the
    ids themselves. A null or empty text is the end id alone.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, piece_id = chunk_ids(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].fill_null("")
            portion = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PORTION
            for first, last in pairwise([*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(texts)]):
                out = []
                for doc_id, ids in zip(batch["doc_id"][first:last].to_pylist(), known.encode(texts[first:last]), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[start * 4:(start + length) * 4]
                        row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), total, piece_id)
                        piece_id += 1
                        out.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece", "ids"]
                kinds = [pa.int64()] * 6 + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names[:len(kinds)])
        known.clear()  # the worker's next task may be of another kind

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE + ", ids array<int>" * with_ids)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the first bin with room.

    A tournament tree over the bins' free space finds that bin: a node holds the most free space
    below it, so the way down takes the left branch whenever it has room.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - tree[node]
        tree[node] -= need
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """Every document's ids, packed into sequences of at most `length` tokens.

    Returns a row for each piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    and, with `with_ids`, ids. Pieces of a sequence follow each other without a gap. Documents go to
    randomised groups of about 16,000 pieces, and each group is packed by itself, so no task's work
    grows with the table. Rows that repeat a doc_id are packed like any others; an empty table gives
    no rows.
    """
    pieces = written(cut_documents(docs, tokenizer, length, end_id, with_ids), "packing-pieces")
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece"]

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("piece")
        bins, offsets = first_fit_decreasing(part["length"].to_numpy(), length)
        return part[columns].assign(sequence_id=part["group"] * (1 << 32) + bins, offset=offsets)

    placed = (pieces.select(*columns, F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group")).groupBy("group")
              .applyInPandas(fill, PIECE + ", sequence_id long, offset long"))
    if with_ids:  # ids never pass through the packing itself
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.drop("piece")
