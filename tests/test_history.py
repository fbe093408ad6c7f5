"""Idempotent append: quarantine, first-ingested wins, skip existing keys, batch splits."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators.history import append_report, history_of
from farelake.sources.tables import read_table

COLS = ("obs_id long, route_code string, from_iata string, to_iata string, from_city string, to_city string, "
        "airline string, travel_date date, scraped_at timestamp, ingested_at timestamp, price_inr int, "
        "departure_time string, arrival_time string, duration_minutes int, stops int, layover_airport string, "
        "co2_kg int, co2_vs_avg decimal(5,1), trip_type string")


def ts(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def row(obs_id, airline="Aerovista", travel=10, scraped=(1, 21), ingested=(1, 22), price=5000, duration=120,
        route="AAA-BBB", stops=0, co2=90, vs=Decimal("-5.0")):
    return (obs_id, route, route[:3], route[4:], "Alpha", "Beta", airline, dt.date(2026, 3, travel),
            ts(*scraped), ts(*ingested), price, "6:05 AM", "8:15 AM", duration, stops, None, co2, vs, None)


def odd_rows():
    """Made-up observations with the awkward cases: copies, repeated keys, late rows, bad values."""
    return [
        row(1), row(1),                                           # an exact re-delivery
        row(2, price=5100, scraped=(1, 23), ingested=(2, 1)),     # same key, ingested later: skipped
        row(3, price=0),                                          # quarantined: price
        row(4, duration=0, airline="Ternway"),                    # quarantined: duration
        row(5, duration=None, airline="Ternway"),                 # unknown duration passes
        row(6, scraped=(2, 0, 30), ingested=(7, 3)),              # late, but a new key (next UTC day)
        row(7, travel=11, co2=None, vs=None),
        row(8, travel=11, scraped=(1, 20), ingested=(1, 22)),     # same ingest time as 7: the smaller id wins
    ]


def test_first_ingested_wins_and_quarantine(spark):
    obs = spark.createDataFrame(odd_rows(), COLS)
    hist = {r.obs_id for r in history_of(obs).collect()}
    assert hist == {1, 5, 6, 7}


def test_report_laws(spark, sf01):
    obs = read_table(spark, sf01, "fare_observations")
    rep = append_report(obs, history_of(obs))
    bad = rep.where("landed < distinct_rows or skipped < 0 or written < 0 or quarantined < 0")
    assert bad.count() == 0
    keys = history_of(obs).groupBy("scraped_date").agg(F.count(F.lit(1)).alias("k"))
    assert rep.join(keys, "scraped_date").where("written > k").count() == 0
