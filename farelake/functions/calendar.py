"""The sampling calendar: which routes are due on which days, at which leads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LEAD = 90
# discovery looks at three travel dates: run day + 10, + 21 and + 35 days
DISCOVERY_LEADS = (10, 21, 35)


def md5_parity(code: Column) -> Column:
    """Parity of the md5 digest read as one unsigned number (its last hex digit)."""
    return (F.conv(F.substring(F.md5(code), 32, 1), 16, 10).cast("int") % 2).cast("int")


def day_parity(day: Column) -> Column:
    return (F.dayofyear(day) % 2).cast("int")


def lead_is_due(lead: Column) -> Column:
    """Tiered cadence: daily to 7 days, every 2nd day to 30, every 3rd to 60, weekly to 90."""
    return ((lead >= 0) & (lead <= 7)) \
        | ((lead > 7) & (lead <= 30) & (lead % 2 == 0)) \
        | ((lead > 30) & (lead <= 60) & (lead % 3 == 0)) \
        | ((lead > 60) & (lead <= MAX_LEAD) & (lead % 7 == 0))


def due_leads() -> Column:
    """array<int> of the leads observed each due day: due leads 1..90 plus 90."""
    leads = F.filter(F.sequence(F.lit(1), F.lit(MAX_LEAD)), lambda x: lead_is_due(x) | (x == MAX_LEAD))
    return leads


def tier(lead: Column) -> Column:
    return (F.when(lead <= 30, F.lit("daily"))
            .when(lead <= 60, F.lit("3-day"))
            .otherwise(F.lit("weekly")))


def run_day(at: Column) -> Column:
    """The calendar day at UTC+05:30, where the nightly runs are counted (sessions run in UTC)."""
    return F.to_date(at + F.expr("INTERVAL '05:30' HOUR TO MINUTE"))
