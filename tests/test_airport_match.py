from decimal import Decimal as D

import pytest

from farelake.operators.airport_match import match_airports

UPLOAD = "iata string, city string, lat double, lon double"
AIRPORTS = "iata string, city string, lat decimal(8,5), lon decimal(8,5)"
ROUTES = "from_iata string, to_iata string, from_city string, to_city string"


@pytest.fixture(scope="module")
def matched(spark):
    airports = spark.createDataFrame([("AAA", "Verlona", D("10"), D("20")), ("BBB", "Tarsk", D("10.05"), D("20")), ("CCC", "Verlona", D("40"), D("20"))], AIRPORTS)
    routes = spark.createDataFrame([("AAA", "BBB", "Verlona", "Tarsk")] * 3 + [("AAA", "DDD", "VERLONA ", "Quimper-Sur"), ("BBB", "AAA", "Oldtown", None)], ROUTES)
    uploads = spark.createDataFrame([
        (None, "Verlonna", 10.01, 20.0),  # a letter more, beside AAA
        (None, "Verlona", None, None),    # two airports of that name
        (None, "Verlona", 70.0, 20.0),    # the name, but far away
        (None, "New Name", 10.051, 20.0),  # on the spot of BBB
        (None, "quimper sur", 5.0, 5.0), (None, "quimper sur", 5.0, 5.0),  # known from routes only
        ("DDD", None, None, None), ("ZZZ", None, None, None), (None, None, None, None), (None, "x" * 5000, None, None), (None, "?!", None, None),
    ], UPLOAD)
    return match_airports(uploads, airports, routes).collect()


def test_uploads_find_their_airport_or_stay_unclear(matched):
    found = {(r.code, r.city and r.city[:12], float(r.lat)): (r.iata, r.known_city, r.rule, r.airports, r.rows) for r in matched if r.kind == "upload"}
    assert found == {
        (None, "Verlonna", 10.01): ("AAA", "Verlona", "name_and_place", 1, 1),
        (None, "Verlona", 0.0): (None, None, None, 2, 1),
        (None, "Verlona", 70.0): (None, None, None, 0, 1),
        (None, "New Name", 10.051): ("BBB", "Tarsk", "place", 1, 1),
        (None, "quimper sur", 5.0): ("DDD", "Quimper-Sur", "name", 1, 2),
        ("DDD", None, 0.0): ("DDD", "Quimper-Sur", "code", 1, 1),
        ("ZZZ", None, 0.0): (None, None, None, 0, 1),
        (None, None, 0.0): (None, None, None, 0, 1),
        (None, "x" * 12, 0.0): (None, None, None, 0, 1),
        (None, "?!", 0.0): (None, None, None, 0, 1),
    }


def test_spellings_lead_to_the_usual_name(matched):
    assert {(r.code, r.city, r.iata, r.known_city, r.rows) for r in matched if r.kind == "spelling"} == {
        ("AAA", "VERLONA ", "AAA", "Verlona", 1), ("BBB", "Oldtown", None, None, 1)}
