"""Regular expressions and Column builders that read a flight card's text.

A card is the visible multi-line text of one result, e.g.

    Skylark Air
    5:45 AM – 10:42 AM
    4 hr 57 min
    1 stop
    ORY–XTJ
    XTJ–UOL
    ₹6,339
    96 kg CO2e
    -5% emissions

Patterns are Java regular expressions. `(?U)` makes \\s, \\d and \\b Unicode-aware,
so the narrow no-break space (U+202F) that result pages put before AM/PM counts
as white space, as it does in Python's `re`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The card grammar (values the parsed rows must agree with):
# clock time, case-sensitive AM/PM, optional single white-space character
TIME = r"(?U)\b\d{1,2}:\d{2}\s?[AP]M\b"
# rupee price: sign, optional white space, digits and commas
PRICE = r"(?U)₹\s?[\d,]+"
# duration forms accepted by the screen: "2 hr", "2 hr 10 min", "45 min"
DURATION = r"(?U)\d+\s?hr(?:\s?\d+\s?min)?|\d+\s?min"
# duration parts used by the parser: hours and optional minutes, any case
DURATION_PARTS = r"(?iU)(\d+)\s*hr\s*(?:(\d+)\s*min)?"
NONSTOP = r"(?iU)nonstop"
STOPS = r"(?iU)(\d+)\s?stop"
# next-day arrival marker; unanchored on purpose, so "+12% emissions" also hits
OVERNIGHT = r"\+1|\+2"
ROUND_TRIP = r"(?iU)round\s*trip"
ONE_WAY = r"(?iU)one\s*way"
# flight segment "AAA–BBB" with an en dash
SEGMENT = r"(?U)\b([A-Z]{3})–([A-Z]{3})\b"
CO2_KG = r"(?iU)(\d+)\s*kg\s*CO2"
# "−12% emissions" (U+2212 or hyphen), "+8% emissions" or "Avg emissions"
VS_AVERAGE = r"(?iU)([+\-−]?\s*\d+)\s*%\s*emissions|Avg\s*emissions"
# white space as Python's str.strip() sees it
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

MINUS_SIGN = "−"


def strip_text(text: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def times(text: Column) -> Column:
    """All clock-time matches, in text order (array<string>)."""
    return F.regexp_extract_all(text, F.lit(TIME), 0)


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """The group of the first match, or null when the pattern does not occur."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def has(text: Column, pattern: str) -> Column:
    return text.rlike(pattern)


def price_inr(text: Column) -> Column:
    """Digits of the first price match as an int; null when it has no digits."""
    digits = F.regexp_replace(F.regexp_extract(text, PRICE, 0), r"[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("int")


def duration_minutes(text: Column) -> Column:
    """H*60+M from the first 'H hr [M min]'; null without an hour part or beyond an int."""
    hours = first_match(text, DURATION_PARTS, 1).try_cast("decimal(20,0)")
    mins = F.coalesce(first_match(text, DURATION_PARTS, 2).try_cast("decimal(20,0)"), F.lit(0))
    return (hours * 60 + mins).try_cast("int")


def stops(text: Column) -> Column:
    """0 when 'nonstop' occurs, else N of the first 'N stop', else 0."""
    n = first_match(text, STOPS, 1).try_cast("int")
    return F.when(has(text, NONSTOP), F.lit(0)).otherwise(F.coalesce(n, F.lit(0)))


def stops_label(text: Column) -> Column:
    """'Nonstop', 'N stop' or 'Unknown' (the discovery reading of stops)."""
    n = first_match(text, STOPS, 1)
    return (F.when(has(text, NONSTOP), F.lit("Nonstop"))
            .when(n.isNotNull(), F.concat(n, F.lit(" stop")))
            .otherwise(F.lit("Unknown")))


def layover_airport(text: Column, n_stops: Column) -> Column:
    """Second code of the first segment when the card has stops."""
    return F.when(n_stops > 0, first_match(text, SEGMENT, 2))


def co2_kg(text: Column) -> Column:
    return first_match(text, CO2_KG, 1).try_cast("int")


def co2_vs_avg(text: Column) -> Column:
    """Signed percent against typical emissions; 'Avg emissions' is 0.

    The text is searched once, as this is the slowest of the patterns; the number is what the match has before its percent sign.
    """
    found = F.regexp_extract(text, VS_AVERAGE, 0)
    number = F.regexp_replace(F.translate(F.substring_index(found, "%", 1), MINUS_SIGN, "-"), r"(?U)\s", "")
    return F.coalesce(number.try_cast("decimal(5,1)"), F.when(found.rlike("^[Aa]"), F.lit(0).cast("decimal(5,1)")))


def trip_type(text: Column) -> Column:
    """'one_way' or null; the screen rejects round trips."""
    return F.when(has(text, ONE_WAY), F.lit("one_way"))


def duration_text(text: Column) -> Column:
    return F.trim(first_match(text, DURATION, 0))
