"""Data-quality rules and airport cleaning, on made-up rows with the awkward cases."""

import datetime as dt

from pyspark.sql import functions as F

from farelake.operators import airports as ap
from farelake.operators import quality as dq
from farelake.sources.tables import read_table
from test_history import COLS, row

UPLOAD = ("iata string, iata_code string, code string, city string, city_name string, name string, "
          "lat double, latitude double, lon double, longitude double, lng double")


def _upload(spark):
    # a made-up airport upload with blanks, lower case, zeros and a duplicate code
    return spark.createDataFrame([
        ("  aaa ", None, None, " Alpha ", None, None, 10.123456, None, 0.0, 20.5, None),
        (None, "", "BBB", None, "Beta", None, 0.0, 11.0, None, None, 21.0),
        ("AAA", None, None, "Aardvark", None, None, 1.0, None, 2.0, None, None),
        ("   ", None, None, "Nowhere", None, None, 1.0, None, 1.0, None, None),
        ("CCC", None, None, "  ", None, None, 1.0, None, 1.0, None, None),
    ], UPLOAD)


def test_airport_load_rules(spark):
    got = {r.iata: (r.city, float(r.lat), float(r.lon)) for r in ap.load_airports(_upload(spark)).collect()}
    assert got == {"AAA": ("Aardvark", 1.0, 2.0), "BBB": ("Beta", 11.0, 21.0)}
    q = sorted(((r.code or ""), r.reason) for r in ap.airport_quarantine(_upload(spark)).collect())
    assert q == [("", "no_code"), ("AAA", "duplicate_code"), ("CCC", "no_city")]


def test_distances_are_symmetric_pairs(spark, sf001):
    air = ap.load_airports(read_table(spark, sf001, "airport_list"))
    n = air.count()
    d = ap.route_distances(air)
    assert d.count() == n * (n - 1)
    back = d.select(F.col("to_iata").alias("from_iata"), F.col("from_iata").alias("to_iata"),
                    F.col("distance_km").alias("back"))
    assert d.join(back, ["from_iata", "to_iata"]).where("distance_km != back").count() == 0
    assert d.where("from_iata = to_iata").count() == 0


def test_route_config_rules(spark):
    t = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([
        ("AAA-BBB", "AAA", "BBB", "Aerovista", 1, True, t), ("AAA-BBB", "AAA", "BBB", "Ternway", 1, True, t),
        ("AAA-BBB", "AAA", "BBB", "Ternway", 4, True, t), ("CCC-DDD", "CCC", "DDX", "Peakhop", 1, False, t),
    ], "route_code string, from_iata string, to_iata string, airline string, rank smallint, active boolean, "
       "created_at timestamp")
    got = {(r.route_code, r.rule): r.rows for r in dq.route_config_rules(rows).collect()}
    assert got == {("AAA-BBB", "duplicate_airline"): 2, ("AAA-BBB", "duplicate_rank"): 2,
                   ("AAA-BBB", "rank_range"): 1, ("CCC-DDD", "route_code_form"): 1, ("CCC-DDD", "no_active"): 1}


def test_run_log_rules(spark):
    runs = spark.createDataFrame([
        (1, "ok", 10, 2, None), (2, "failed", 5, 1, "x"), (3, "ok", 1, 1, "boom"),
        (4, "weird", 0, -1, "y" * 501), (5, None, 0, 0, None),
    ], "run_id long, status string, rows_written int, routes_scraped int, error_msg string")
    got = sorted((r.run_id, r.rule) for r in dq.run_log_rules(runs).collect())
    assert got == [(2, "failed_wrote_rows"), (3, "ok_with_error"), (4, "error_too_long"), (4, "negative_count"),
                   (4, "status_value"), (5, "status_value")]


def test_foreign_keys_and_widths(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "iata string")
    obs = spark.createDataFrame([("AAA", "BBB"), ("AAA", "bbb"), ("AAA", "bbb"), ("ZZZ", None)],
                                "from_iata string, to_iata string")
    got = {(r.table_name, r.column_name, r.code): r.rows for r in
           dq.foreign_keys(airports, {"fare_observations": obs}).collect()}
    assert got == {("fare_observations", "to_iata", "bbb"): 2, ("fare_observations", "from_iata", "ZZZ"): 1}


def test_not_null_counts_cover_all_rows(spark, sf001):
    obs = read_table(spark, sf001, "fare_observations")
    n = obs.count()
    assert {r.rows for r in dq.not_null_counts(obs).collect()} == {n}


def test_duplicate_keys_move_a_hash_for_what_only_tells_copies_apart(spark):
    """Made-up rows of one obs_id: two copies, and one whose city is in the other column; then a key with nulls."""
    one = row(1)
    left, right = (*one[:4], "Alpha", None, *one[6:]), (*one[:4], None, "Alpha", *one[6:])
    unnamed = [(i, None, *one[2:6], None, None, *one[8:10], price, *one[11:]) for i, price in ((3, 7), (2, 7), (None, None))]
    got = dq.duplicate_keys(spark.createDataFrame([left, left, right, row(4, airline="Once"), *unnamed], COLS))
    found = {r.route_code: (r.rows, r.distinct_rows, r.distinct_prices, r.first_obs_id) for r in got.collect()}
    assert found == {"AAA-BBB": (3, 2, 1, 1), None: (3, 3, 1, None)}
    moved = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in line]
    assert moved and not any("from_city" in line for line in moved)
