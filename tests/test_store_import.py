import datetime as dt

import pytest
from pyspark.sql import functions as F
from farelake.plans.fare_store import FareStore

AT = dt.datetime(2026, 3, 1, 6)
FARE = dict(obs_id=1, route_code="AAA-BBB", from_iata="AAA", to_iata="BBB", from_city="A", to_city="B", airline="X", travel_date=dt.date(2026, 4, 1),
            scraped_at=AT, price_inr=100, departure_time="6:05 AM", arrival_time=None, duration_minutes=None, stops=None, layover_airport=None,
            co2_kg=None, co2_vs_avg=None, trip_type=None, ingested_at=AT)
FARE_TYPES = ("obs_id long, route_code string, from_iata string, to_iata string, from_city string, to_city string, airline string, travel_date date, "
              "scraped_at timestamp, price_inr int, departure_time string, arrival_time string, duration_minutes int, stops int, "
              "layover_airport string, co2_kg int, co2_vs_avg decimal(5,1), trip_type string, ingested_at timestamp")


@pytest.fixture()
def store(spark, scratch):
    store = FareStore(spark, scratch)
    store.set_airports(spark.createDataFrame([("AAA", "A", 1.0, 1.0), ("BBB", "B", 2.0, 2.0)], "iata string, city string, lat double, lon double"))
    return store


def fares(spark, *changes):
    return spark.createDataFrame([tuple({**FARE, **c}.values()) for c in changes], FARE_TYPES)


def counts(report):
    return {r.outcome: (r.rows, r.defaulted) for r in report.collect()}


def test_first_broken_rule_decides_and_a_second_import_loads_nothing(spark, store, scratch):
    rows = fares(spark, {}, {}, {"obs_id": 2, "ingested_at": AT - dt.timedelta(hours=1), "stops": 1},  # the earliest ingested one stays
                 {"obs_id": 3, "from_iata": "aaa", "price_inr": 0}, {"obs_id": 4, "to_iata": None}, {"obs_id": 5, "price_inr": 0},
                 {"obs_id": 6, "duration_minutes": 0}, {"obs_id": 7, "layover_airport": "LONG"}, {"obs_id": 8, "airline": "Y"})
    expected = {"airport": (2, 0), "value": (3, 0), "duplicate": (2, 0), "loaded": (2, 1)}
    assert counts(store.load("fare_observations", rows, f"{scratch}/first")) == expected
    kept = {(r.obs_id, r.stops) for r in store.history.read().collect()}
    assert kept == {(2, 1), (8, 0)}

    again = counts(store.load("fare_observations", rows, f"{scratch}/second"))
    assert again == {"airport": (2, 0), "value": (3, 0), "duplicate": (4, 0)}
    assert store.history.read().count() == 2


def test_turned_away_rows_are_kept_with_their_outcome(spark, store, scratch):
    store.load("fare_observations", fares(spark, {}, {"obs_id": 3, "from_iata": "ZZZ"}, {"obs_id": 5, "price_inr": -1}), f"{scratch}/import")
    away = store.quarantine.table.read()
    assert {(r.source, r.item, r.reason) for r in away.collect()} == {("fare_observations", "3", "airport"), ("fare_observations", "5", "value")}
    assert away.where(F.get_json_object("details", "$.price_inr") == "-1").count() == 1


def test_the_report_is_counted_while_rows_are_written(spark, store, scratch, monkeypatch):
    """Neither the report nor the quarantine reads the judged rows again to count them."""
    given, add = [], store.quarantine.add
    monkeypatch.setattr(store.quarantine, "add", lambda *args: (given.append(args[-1]), add(*args)))
    late = AT + dt.timedelta(hours=20)  # a run day later
    rows = fares(spark, {}, {}, {"obs_id": 2, "to_iata": "ZZZ", "scraped_at": late}, {"obs_id": None, "price_inr": None}, {"airline": None, "scraped_at": late})
    report = store.load("fare_observations", rows, f"{scratch}/some")
    assert report.inputFiles() == []
    assert counts(report) == {"airport": (1, 0), "value": (1, 0), "duplicate": (1, 0), "loaded": (2, 2)}
    assert [(count, set(days)) for count, days in given] == [(3, {AT.date(), late.date()})]
    assert counts(store.load("fare_observations", rows.limit(0), f"{scratch}/none")) == {}


def test_later_appends_follow_the_same_rules(spark, store):
    result = store.history.append_observations(fares(spark, {}, {"obs_id": 2, "to_iata": "ZZZ", "airline": "Y"}, {"obs_id": 3, "layover_airport": "LONG"}))
    assert (result.written, result.quarantined, result.skipped) == (1, 2, 0)
    assert [(r.obs_id, r.stops) for r in store.history.read().collect()] == [(1, 0)]


def test_configuration_takes_defaults_and_keeps_what_it_has(spark, store, scratch):
    types = ("route_code string, from_iata string, to_iata string, from_city string, to_city string, airline string, rank short, active boolean, "
             "created_at timestamp, note string")
    old = spark.createDataFrame([("AAA-BBB", "AAA", "BBB", None, None, "X", 1, False, AT, "more")], types)
    new = spark.createDataFrame([("AAA-BBB", "AAA", "BBB", None, None, a, 2, None, None, None) for a in ("X", "Y", "Y")], types)
    assert counts(store.load("route_carriers", old, f"{scratch}/a")) == {"loaded": (1, 0)}
    assert counts(store.load("route_carriers", new, f"{scratch}/b")) == {"duplicate": (2, 0), "loaded": (1, 1)}
    assert {(r.airline, r["rank"], r.active, r.created_at is None) for r in store.route_carriers.read().collect()} == {("X", 1, False, False), ("Y", 2, True, False)}
    assert counts(store.load("route_carriers", new.limit(0), f"{scratch}/c")) == {}
