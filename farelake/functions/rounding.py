"""Exact rounding of ratios, half away from zero.

Averages in the roll-ups are rounded from the exact fraction sum / count, as a
SQL database with exact numerics would, not from a floating-point mean. The
fraction is evaluated with decimal(38,0) integer arithmetic and integer
division, so no intermediate rounding can move a value across a .5 boundary.

Arguments may be Columns or SQL expression strings. With strings the whole
expression is built as one SQL expression, which keeps plan construction
cheap in jobs that build a roll-up many times (one per refreshed day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def ratio_round_sql(num: str, den: str, scale: int = 0, precision: int | None = None) -> str:
    """ratio_round as SQL text over SQL expressions `num` and `den`."""
    n = f"(CAST(({num}) AS {_WIDE}) * CAST({10 ** scale} AS {_WIDE}))"
    d = f"CAST(({den}) AS {_WIDE})"
    units = f"(CAST(abs({n}) * 2 + abs({d}) AS {_WIDE}) div CAST(abs({d}) * 2 AS {_WIDE}))"
    signed = (f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL "
              f"WHEN signum({n}) * signum({d}) < 0 THEN -{units} ELSE {units} END)")
    if scale == 0 and precision is None:
        return f"CAST({signed} AS BIGINT)"
    p = precision or 38
    return f"try_cast(CAST({signed} AS {_WIDE}) / CAST({10 ** scale} AS {_WIDE}) AS decimal({p},{scale}))"


def ratio_round(num: Column | str, den: Column | str, scale: int = 0,
                precision: int | None = None) -> Column:
    """round(num / den, scale), half away from zero, exactly.

    `num` and `den` must be integral. Null when `den` is null or 0. The result is
    decimal(precision, scale), or a long when `scale` is 0 and no precision is
    given.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_round_sql(num, den, scale, precision))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    n = num.cast(_WIDE) * F.lit(10 ** scale).cast(_WIDE)
    d = den.cast(_WIDE)
    mag = (F.abs(n) * F.lit(2).cast(_WIDE) + F.abs(d)).cast(_WIDE)
    units = F.call_function("div", mag, (F.abs(d) * F.lit(2).cast(_WIDE)).cast(_WIDE))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -units).otherwise(units)
    signed = F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(signed)
    if scale == 0 and precision is None:
        return signed.cast("bigint")
    p = precision or 38
    return (signed.cast(_WIDE) / F.lit(10 ** scale).cast(_WIDE)).try_cast(f"decimal({p},{scale})")


def decimal_units(col: Column | str, scale: int) -> Column | str:
    """A decimal value times 10^scale as an exact long (e.g. 12.5 at scale 1 -> 125).

    Given SQL text, returns SQL text, to nest inside ratio_round."""
    if isinstance(col, str):
        return f"CAST(({col}) * {10 ** scale} AS BIGINT)"
    return (col * F.lit(10 ** scale)).cast("bigint")
