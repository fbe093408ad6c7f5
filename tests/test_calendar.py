"""Sampling calendar: md5 parity, due leads, schedule, expected rows and coverage laws."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from farelake.functions.calendar import due_leads, md5_parity
from farelake.operators import coverage as cov
from farelake.plans.context import Inputs




def test_due_leads_values(spark):
    got = spark.range(1).select(due_leads()).first()[0]
    want = [*range(1, 8), *range(8, 31, 2), *range(33, 61, 3), 63, 70, 77, 84, 90]
    assert got == want and len(got) == 34


def test_md5_parity_matches_hashlib(spark, sf001):
    codes = [r.route_code for r in Inputs(spark, sf001).t.route_carriers.select("route_code").distinct().collect()]
    df = spark.createDataFrame([(c,) for c in codes], "route_code string")
    got = {r.route_code: r.p for r in df.select("route_code", md5_parity(F.col("route_code")).alias("p")).collect()}
    assert got == {c: int(hashlib.md5(c.encode()).hexdigest(), 16) % 2 for c in codes}


def test_schedule_and_coverage_laws(spark, sf001):
    inp = Inputs(spark, sf001)
    sched = cov.route_schedule(inp.config, inp.calendar_days)
    bad = sched.where(F.col("parity") != F.dayofyear("scrape_date") % 2)
    assert bad.count() == 0
    exp = cov.expected_observations(sched, inp.config)
    assert exp.where(F.datediff("travel_date", "scrape_date") != F.col("lead")).count() == 0
    c = cov.coverage_by_tier(inp.config, inp.history, inp.calendar_days)
    assert c.where("observed > expected or coverage < 0 or coverage > 1").count() == 0
    gaps = cov.coverage_gaps(exp, inp.history)
    total = c.agg(F.sum("expected"), F.sum("observed")).first()
    assert gaps.count() == total[0] - total[1]


def test_sample_plan(spark):
    routes = spark.createDataFrame([("AAA-BBB",)], "route_code string")
    got = [(r.sample, r.travel_date) for r in cov.discovery_sample_plan(routes, "2026-03-01").collect()]
    assert sorted(got) == [(1, dt.date(2026, 3, 11)), (2, dt.date(2026, 3, 22)), (3, dt.date(2026, 4, 5))]
