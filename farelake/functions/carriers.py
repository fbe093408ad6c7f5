"""Canonical carrier names.

The carrier list is a small configuration table in priority order (a dozen rows
that do not grow with the data). Its names become one Column expression, a
chain of case-insensitive containment tests tried in priority order, with no
join and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carrier_names(carriers: DataFrame) -> list[str]:
    """Distinct carrier names ordered by priority."""
    rows = (carriers.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(F.min("priority").alias("priority"))
            .orderBy("priority", "carrier").collect())
    return [row.carrier for row in rows]


class WholeNames(list):
    """Carrier names that don't count where they stand inside a longer carrier's name."""


def canonical_carrier(text: Column, names: list[str]) -> Column:
    """First name (in priority order) contained in `text`, ignoring case.

    With `WholeNames`, the longer names that hold a name are blanked out before it is looked for.
    """
    if not names:
        return F.lit(None).cast("string")

    def first_found(low: Column) -> Column:
        tests = []
        for name in names:
            rest = low
            if isinstance(names, WholeNames):
                for longer in sorted((n for n in names if name.lower() in n.lower() and len(n) > len(name)), key=len, reverse=True):
                    rest = F.replace(rest, F.lit(longer.lower()), F.lit("\n"))
            tests.append(F.when(F.instr(rest, name.lower()) > 0, F.lit(name)))
        return F.coalesce(*tests)

    # an array of one, so that the text is lowered once and not for each name
    return F.get(F.transform(F.array(F.lower(text)), first_found), 0)


def card_carrier(text: Column, first_time: Column, names: list[str]) -> Column:
    """Carrier of a card: searched before the first time, else in the whole text."""
    head = F.when(first_time.isNotNull(), F.call_function("substring_index", text, first_time, F.lit(1)))
    return F.coalesce(canonical_carrier(head, names), canonical_carrier(text, names))
