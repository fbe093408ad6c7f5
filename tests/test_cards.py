"""Card text rules: worked examples, and laws over all landed blocks."""

import pytest
from pyspark.sql import functions as F

from farelake.functions.cardtext import strip_text
from farelake.functions.carriers import carrier_names
from farelake.operators import cards
from farelake.sources.tables import read_table

NNBSP = " "
BASE = "IndiGo\n6:05 AM – 8:15 AM\n2 hr 10 min\nNonstop\n₹5,432\n94 kg CO2e\n−12% emissions"
# the carrier names of these made-up cards, in priority order
NAMES = ["IndiGo", "Air India", "Air India Express", "SpiceJet"]


def _parse_one(spark, text):
    blocks = spark.createDataFrame([(1, 1, "li", 0, text)], "block_id long, page_id long, selector string, "
                                                               "ordinal int, text string")
    rows = cards.parse(blocks, NAMES).collect()
    screened = cards.screen(blocks, NAMES).collect()
    return (rows[0].asDict() if rows else None), screened[0].reason


GOLDEN = [
    (BASE, {"airline": "IndiGo", "price_inr": 5432, "duration_minutes": 130, "stops": 0, "co2_kg": 94,
            "co2_vs_avg": -12.0, "layover_airport": None, "trip_type": None}),
    (BASE.replace(" AM", NNBSP + "AM"), {"departure_time": "6:05" + NNBSP + "AM"}),
    (BASE.replace("IndiGo", "Air India Express"), {"airline": "Air India"}),
    (BASE.replace("−12%", "+12%"), "overnight"),
    (BASE.replace("−12%", "+8%"), {"co2_vs_avg": 8.0}),
    (BASE.replace("−12% emissions", "Avg emissions"), {"co2_vs_avg": 0.0}),
    (BASE.replace("Nonstop\n", ""), {"stops": 0}),
    (BASE.replace("Nonstop", "1 stop\nDEL–HYD\nHYD–BOM"), {"stops": 1, "layover_airport": "HYD"}),
    (BASE.replace("Nonstop", "1 stop\nDEL–BOM"), {"layover_airport": "BOM"}),
    (BASE.replace("₹5,432", "₹,"), "price_digits"),
    (BASE.replace("94 kg", "1,234 kg"), {"co2_kg": 234}),
    (BASE.replace("2 hr 10 min", "45 min"), {"duration_minutes": None}),
    (BASE.replace("2 hr 10 min", "0 hr"), {"duration_minutes": 0}),
    (BASE.replace(" – 8:15 AM", ""), "times"),
    (BASE.replace("₹5,432\n", ""), "price"),
    (BASE + "\nround trip", "round_trip"),
    (BASE + "\none way", {"trip_type": "one_way"}),
    (BASE.replace("IndiGo", "Unknown Wings"), "carrier"),
    (BASE.replace("8:15 AM", "8:15 AM+1"), "overnight"),
    (BASE.replace("6:05 AM", "6:05 am"), "times"),
    (BASE.replace("2 hr 10 min\n", ""), "duration"),
]


@pytest.mark.parametrize("text,expected", GOLDEN)
def test_golden_cards(spark, text, expected):
    row, why = _parse_one(spark, text)
    if isinstance(expected, str):
        assert row is None and why == expected
    else:
        assert why is None
        for k, v in expected.items():
            got = row[k]
            assert (float(got) if got is not None and k == "co2_vs_avg" else got) == v, (k, got)


def test_text_is_trimmed_as_python_does(spark):
    """Every character of the basic plane around a word."""
    texts = [f"{chr(c)}a {chr(c)}b{chr(c)}\n" for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", strip_text(F.col("text")).alias("short")).collect()
    assert all(r.short == r.text.strip() for r in got) and len(got) == len(texts)


def test_carrier_prefix_law(spark):
    row, _ = _parse_one(spark, BASE.replace("IndiGo", "AIR INDIA EXPRESS"))
    assert row["airline"] == "Air India"


def test_laws_of_parsed_cards(spark, sf01):
    """Every parsed card is a screened one, and its typed fields can be found in its text."""
    names = carrier_names(read_table(spark, sf01, "carriers"))
    kept = cards.dedup_blocks(read_table(spark, sf01, "card_blocks"))
    valid = cards.screen(kept, names).where("reason is null")
    parsed = cards.parse(kept, names).join(kept.select("block_id", "text"), "block_id")
    assert parsed.count() == valid.count() > 0
    shown = F.regexp_replace("text", ",", "")
    wrong = (~F.contains(shown, F.col("price_inr").cast("string")) | ~F.contains("text", "departure_time")
             | ~F.contains("text", "arrival_time") | ~F.contains(F.lower("text"), F.lower("airline"))
             | (F.col("duration_minutes") % 60 > 59) | (F.col("stops") < 0))
    assert parsed.where(wrong).count() == 0


@pytest.mark.parametrize("text,field", [
    (BASE.replace("2 hr 10 min", "99999999 hr"), "duration_minutes"),
    (BASE.replace("−12%", "-99999999999999999999%"), "co2_vs_avg"),
    (BASE.replace("₹5,432", "₹99999999999999"), "price_inr"),
])
def test_numbers_beyond_their_type_are_null(spark, text, field):
    row, why = _parse_one(spark, text)
    assert why is None and row[field] is None


def test_labels_of_discovery_cards(spark):
    texts = [BASE, BASE.replace("Nonstop", "2 stops"), BASE.replace("Nonstop\n", "")]
    blocks = spark.createDataFrame([(i, 1, "li", i, t) for i, t in enumerate(texts)],
                                   "block_id long, page_id long, selector string, ordinal int, text string")
    got = [(r.stops_label, r.nonstop, r.duration_text) for r in cards.parse_discovery(blocks, NAMES).orderBy("block_id").collect()]
    assert got == [("Nonstop", True, "2 hr 10 min"), ("2 stop", False, "2 hr 10 min"), ("Unknown", False, "2 hr 10 min")]


def test_best_card_prefers_price_then_nonstop_then_position(spark):
    texts = [BASE.replace("₹5,432", "₹6,000"), BASE.replace("Nonstop", "1 stop"), BASE, BASE + "\nlast"]
    blocks = spark.createDataFrame([(i, 1, "li", i, t) for i, t in enumerate(texts)],
                                   "block_id long, page_id long, selector string, ordinal int, text string")
    pages = spark.createDataFrame([(1, "AAA-BBB")], "page_id long, route_code string")
    targets = spark.createDataFrame([("AAA-BBB", "IndiGo"), ("AAA-BBB", "SpiceJet")], "route_code string, target_airline string")
    best = cards.best_cards(pages, cards.parse(blocks, NAMES, keep=("selector", "ordinal")), targets, NAMES).collect()
    assert [(r.target_airline, r.block_id) for r in best] == [("IndiGo", 2)]


def test_reject_counts_sum_to_kept_blocks(spark, sf001):
    names = carrier_names(read_table(spark, sf001, "carriers"))
    kept = cards.dedup_blocks(read_table(spark, sf001, "card_blocks"))
    counts = cards.reject_counts(cards.screen(kept, names))
    assert counts.agg(F.sum("blocks")).first()[0] == kept.count()


def test_parse_plan_stays_in_the_jvm(spark, sf001):
    names = carrier_names(read_table(spark, sf001, "carriers"))
    plan = cards.parse(cards.dedup_blocks(read_table(spark, sf001, "card_blocks")), names) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
