"""Rules that need made-up rows to show: whole carrier names, equal card starts, shared targets, dead routes."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.functions.carriers import WholeNames, canonical_carrier
from farelake.operators import cards, quality
from farelake.operators.discovery import dead_routes
from farelake.plans import jobs
from farelake.plans.context import Inputs
from farelake.plans.daily import daily_pages, parsed_readings

# made-up carriers; the second name holds the first
NAMES = ["Sky", "Sky Express", "Sky Express Cargo", "Nova"]
CARD = "{0}\n6:05 AM – 8:15 AM\n2 hr 10 min\nNonstop\n₹{1}"


def test_names_inside_longer_names(spark):
    texts = {"by SKY EXPRESS": ("Sky", "Sky Express"), "Sky Express and sky": ("Sky", "Sky"), "sky express cargo": ("Sky", "Sky Express Cargo"),
             "Nova": ("Nova", "Nova"), "Nova, Sky Express": ("Sky", "Sky Express"), "none": (None, None)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", *[canonical_carrier(F.col("text"), n).alias(c) for c, n in (("first", NAMES), ("whole", WholeNames(NAMES)))])
    assert {r.text: (r["first"], r.whole) for r in got.collect()} == texts


def test_both_readings_come_from_cards_written_once(spark, sf001, scratch):
    """They equal a parse for each list of names, and no page text is read again for them."""
    readings = [Inputs(spark, sf001) for _ in range(2)]
    readings[1].carrier_list = WholeNames(readings[0].carrier_list)
    for inp, parsed in zip(readings, parsed_readings(spark, readings, scratch), strict=True):
        want = cards.parse(inp.blocks_of(daily_pages(inp)), inp.carrier_list, keep=("selector", "ordinal")).select(*parsed.columns)
        assert parsed.exceptAll(want).isEmpty() and want.exceptAll(parsed).isEmpty() and not want.isEmpty()
        assert all(path.startswith(f"file://{scratch}/parsed/") for path in parsed.inputFiles())


def test_fallback_cards_with_a_common_start(spark, tmp_path):
    """Two cards under one long banner are two cards; two equal ones are one."""
    banner = "Our best fares of the season, chosen for you by our travel experts and checked against all other offers today. " * 2
    divs = [f"<div>{banner}<br>{CARD.format('Nova', price).replace(chr(10), '<br>')}</div>" for price in (4100, 4200, 4200)]
    spark.createDataFrame([(1, f"<body>{''.join(divs)}</body>")], "page_id long, html string").write.parquet(f"{tmp_path}/result_pages.parquet")
    spark.createDataFrame([(1, "Nova")], "priority int, carrier string").write.parquet(f"{tmp_path}/carriers.parquet")
    found = jobs.result_page_cards(spark, str(tmp_path)).collect()
    assert sorted((r.rule, r.ordinal, r.price_inr) for r in found) == [("fallback", 0, 4100), ("fallback", 1, 4200)]


def test_prices_without_plain_digits_are_rejected(spark):
    rows = [(1, 1, "li", 0, CARD.format("Nova", "٣٤")), (2, 1, "li", 1, CARD.format("Nova", ",")), (3, 1, "li", 2, CARD.format("Nova", "5,1"))]
    found = cards.screen(spark.createDataFrame(rows, "block_id long, page_id long, selector string, ordinal int, text string"), NAMES)
    assert {r.block_id: r.reason for r in found.collect()} == {1: "price_digits", 2: "price_digits", 3: None}


def test_two_targets_with_one_carrier_share_its_card(spark):
    pages = spark.createDataFrame([(1, "A-B")], "page_id long, route_code string")
    targets = spark.createDataFrame([("A-B", "Sky Cargo"), ("A-B", "Sky"), ("A-B", "Nova"), ("A-B", "Other")], "route_code string, target_airline string")
    blocks = [(1, 1, "li", 0, CARD.format("Sky", 900)), (2, 1, "li", 1, CARD.format("Sky", 800)), (3, 1, "li", 2, CARD.format("Nova", 700))]
    parsed = cards.parse(spark.createDataFrame(blocks, "block_id long, page_id long, selector string, ordinal int, text string"), NAMES,
                         keep=("selector", "ordinal"))
    best = {r.target_airline: r.block_id for r in cards.best_cards(pages, parsed, targets, NAMES).collect()}
    assert best == {"Sky Cargo": 2, "Sky": 2, "Nova": 3}


def test_dead_routes_are_searched_but_without_carrier(spark):
    searches = spark.createDataFrame([(1, "discovery", "A-B", 200), (2, "discovery", "A-C", None), (3, "daily", "A-D", 200), (4, "discovery", "A-C", 200)],
                                     "page_id long, purpose string, route_code string, http_status int")
    frequency = spark.createDataFrame([("A-B", "Sky", 3)], "route_code string, airline string, weight long")
    assert {r.route_code for r in dead_routes(searches, frequency).collect()} == {"A-C"}


def test_values_that_do_not_fit(spark):
    rows = [(1, "AAA", "BBB", None, 1.0, "6:05 AM", None), (2, "AAAA", "BB", "CCCC", -10000.0, "x" * 17, "x" * 16), (2, "AAAA", "BB", "CCCC", -10000.0, "x" * 17, "x")]
    found = quality.numeric_range(spark.createDataFrame(rows, "obs_id long, from_iata string, to_iata string, layover_airport string, "
                                                              "co2_vs_avg double, departure_time string, arrival_time string"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, c) for c in ("co2_vs_avg", "departure_time", "from_iata", "layover_airport", "to_iata")]


@pytest.fixture(scope="module")
def searches(spark, sf01):
    """Each search with whether its page has a valid card."""
    inp = Inputs(spark, sf01)
    valid = {r.page_id for r in inp.screened.where("reason is null").select("page_id").distinct().collect()}
    return [(r, r.page_id in valid) for r in inp.t.searches.collect()]


def test_search_outcomes(spark, sf01, searches):
    want = defaultdict(Counter)
    routes = defaultdict(set)
    for r, valid in searches:
        day = r.fetched_at.date(), r.purpose
        status = "ok" if r.http_status == 200 else "timed_out" if r.http_status is None else "refused"
        want[day].update({"pages": 1, status: 1, "with_cards": int(valid)})
        routes[day].add(r.route_code)
    got = {(r.fetch_date, r.purpose): r for r in jobs.search_outcomes(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for day, r in got.items():
        assert {c: r[c] for c in ("pages", "ok", "timed_out", "refused", "with_cards")} == {
            c: want[day][c] for c in ("pages", "ok", "timed_out", "refused", "with_cards")} and r.routes == len(routes[day])


def test_discovery_coverage(spark, sf01, searches):
    want = defaultdict(Counter)
    for r, valid in searches:
        if r.purpose == "discovery":
            want[r.route_code, (r.travel_date - r.fetched_at.date()).days].update({"searches": 1, "ok": int(r.http_status == 200), "with_cards": int(valid)})
    got = jobs.discovery_coverage(spark, sf01).collect()
    assert len(got) == 3 * jobs.route_distances(spark, sf01).count()
    assert all((r.searches, r.ok, r.with_cards) == tuple(want[r.route_code, r.lead][c] for c in ("searches", "ok", "with_cards")) for r in got)


def test_discovery_run_merges_what_its_parts_find(spark, sf001):
    """The configuration after a run equals the upsert of the top carriers, run times aside."""
    got, want = (df.drop("created_at") for df in (jobs.discovery_batch(spark, sf001), jobs.route_carriers_upsert(spark, sf001)))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    top = jobs.top_carriers(spark, sf001).select("route_code", "airline", F.col("rank").cast("smallint").alias("rank"))
    assert top.exceptAll(got.where("active").select(*top.columns)).isEmpty() and not top.isEmpty()
