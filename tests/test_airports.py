"""Airport load and expansion on made-up rows."""

from farelake.operators import airports
from farelake.plans import jobs

UPLOAD = "iata string, iata_code string, code string, city string, city_name string, lat double, latitude double, lon double, longitude double, lng double"


def test_a_row_without_a_city_does_not_hide_its_airport(spark):
    rows = [("AAA", None, None, None, None, 1.0, None, 2.0, None, None), ("aaa ", None, None, "Alpha", None, 1.0, None, 2.0, None, None),
            (None, None, None, "Nowhere", None, 1.0, None, 2.0, None, None)]
    upload = spark.createDataFrame(rows, UPLOAD)
    assert [(r.iata, r.city) for r in airports.load_airports(upload).collect()] == [("AAA", "Alpha")]
    assert sorted((r.code or "", r.reason) for r in airports.airport_quarantine(upload).collect()) == [("", "no_code"), ("AAA", "no_city")]


def test_expansion_keeps_what_is_published(spark):
    columns = "route_code string, from_iata string, to_iata string, distance_km decimal(8,1)"
    published = spark.createDataFrame([("AAA-BBB", "AAA", "BBB", None)], columns)
    listed = spark.createDataFrame([("AAA-BBB", "AAA", "BBB", None), ("BBB-AAA", "BBB", "AAA", None)], columns)
    once = airports.expanded_distances(published, listed)
    assert sorted((r.route_code, r.added) for r in once.collect()) == [("AAA-BBB", False), ("BBB-AAA", True)]
    assert airports.expanded_distances(once, listed).where("added").count() == 0


def test_result_page_cards(spark, sf001):
    found = jobs.result_page_cards(spark, sf001)
    assert found.groupBy("page_id", "ordinal").count().where("count > 1").isEmpty()
    assert {r.rule for r in found.select("rule").distinct().collect()} == {"elements", "fallback"}


def test_airport_expansion_has_one_row_a_route(spark, sf001):
    found = jobs.airport_expansion(spark, sf001)
    assert found.count() == found.select("route_code").distinct().count()
