"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.session import new_run_folder

WHITE = r"[\x20\x09-\x0D]+"
NOT_WHITE = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a parquet table in the shared work folder, read back.

    Cuts the lineage: a lost executor costs a read of the table, not a recomputation.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_by_one(texts: pa.Array) -> Iterator[str]:
    """Texts of an Arrow column, null as empty. Only one at a time is a Python string, which may take four bytes a character."""
    return (t.as_py() or "" for t in texts)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The whole row as one struct `row` beside the columns an operator works on.

    The operator's own column names then never clash with further columns of the table.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[F.col(c) for c in columns])


def unpacked(df: DataFrame) -> DataFrame:
    """The original columns of a table that `packed` wrapped."""
    return df.select("row.*")


def normal_space(text: Column) -> Column:
    """Text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " ")


def power_of_two(count: int, each: int) -> int:
    """The smallest power of two of buckets that hold about `each` of `count` items."""
    return 1 << max(0, (max(1, count) - 1) // each).bit_length()
