"""The sampling calendar as data: schedule, expected observations, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.calendar import DISCOVERY_LEADS, day_parity, due_leads, md5_parity, tier
from farelake.operators.dims import sized_broadcast


def scrape_days(history: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last scrape day of `history`
    (any frame with scraped_date)."""
    span = history.agg(F.min("scraped_date").alias("a"), F.max("scraped_date").alias("b"))
    return span.where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("scrape_date"))


def route_schedule(config: DataFrame, days: DataFrame) -> DataFrame:
    """(route, day) pairs where the route's md5 parity equals the day-of-year parity.

    `days` holds the calendar's scrape days (column scrape_date, see scrape_days).

    An equi-join on parity between routes and the day calendar; both are small
    dimensions (routes, and days in the history's span), sized at run time by
    the adaptive planner.
    """
    routes = config.select("route_code", md5_parity(F.col("route_code")).alias("parity"))
    days = days.withColumn("parity", day_parity(F.col("scrape_date")))
    # a two-valued join key must not be shuffled: the calendar side is broadcast
    # after its size (days in the history's span) is checked
    return routes.join(sized_broadcast(days), "parity").select("route_code", "scrape_date", "parity")


def expected_observations(schedule: DataFrame, config: DataFrame) -> DataFrame:
    """Schedule rows x due leads x the route's configured airlines."""
    airlines = config.select("route_code", F.explode("airlines").alias("airline")).distinct()
    return (schedule.join(airlines, "route_code")
            .select("route_code", "airline", "scrape_date", F.explode(due_leads()).alias("lead"))
            .select("route_code", "airline", "scrape_date",
                    F.date_add("scrape_date", F.col("lead")).alias("travel_date"),
                    F.col("lead").cast("int").alias("lead"), tier(F.col("lead")).alias("tier")))


def _observed_keys(history: DataFrame) -> DataFrame:
    return history.select("route_code", "airline", "travel_date", F.col("scraped_date").alias("scrape_date"),
                          "days_before_travel")


TIERS = ("daily", "3-day", "weekly")


def _in_tier(name: str):
    return lambda lead: tier(lead) == name


def coverage_by_tier(config: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """Expected, observed and extra rows per (route, tier), without listing expected rows.

    `days` holds the scrape days the calendar spans (scrape_date). A history row
    is expected exactly when its route is configured with its airline, its scrape
    day has the route's parity and its lead is a due lead, so `observed` and
    `extra` come from one aggregation over the history (combined map-side). The
    expected count of a (route, tier) is a product: scheduled days x configured
    airlines x due leads in the tier. No join ever sees the expected rows, whose
    number is routes x airlines x days x leads.
    """
    leads_in_tier = F.array(*[F.struct(F.lit(t).alias("tier"), F.size(F.filter(due_leads(), _in_tier(t))).alias("leads"))
                              for t in TIERS])
    # at most two rows (one per parity), so broadcasting it needs no count
    per_parity = (days.groupBy(day_parity(F.col("scrape_date")).alias("parity"))
                  .agg(F.count(F.lit(1)).alias("days")))
    route_dim = sized_broadcast(config.select("route_code", md5_parity(F.col("route_code")).alias("parity"),
                                              F.array_distinct("airlines").alias("airlines")))
    routes = route_dim.join(F.broadcast(per_parity), "parity")
    expected = (routes.select("route_code", "days", F.size("airlines").alias("n_airlines"),
                              F.explode(leads_in_tier).alias("_t"))
                .select("route_code", F.col("_t.tier").alias("tier"),
                        (F.col("days") * F.col("n_airlines") * F.col("_t.leads")).cast("bigint").alias("expected"))
                .where(F.col("expected") > 0))
    lead = F.col("days_before_travel")
    is_expected = (F.array_contains("airlines", F.col("airline"))
                   & (day_parity(F.col("scraped_date")) == F.col("parity"))
                   & F.array_contains(due_leads(), lead))
    seen = (history.select("route_code", "airline", "scraped_date", "days_before_travel")
            .join(route_dim, "route_code")
            .groupBy("route_code", tier(lead).alias("tier"))
            .agg(F.count(F.when(is_expected, 1)).alias("observed"),
                 F.count(F.when(~is_expected, 1)).alias("extra")))
    return (expected.join(seen, ["route_code", "tier"], "left")
            .select("route_code", "tier", "expected",
                    F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                    (F.coalesce("observed", F.lit(0)) / F.col("expected")).cast("double").alias("coverage"),
                    F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra")))


def coverage_gaps(expected: DataFrame, history: DataFrame) -> DataFrame:
    """Expected rows without a history row: an anti join on the full observation key."""
    keys = ["route_code", "airline", "travel_date", "scrape_date"]
    return expected.join(_observed_keys(history).select(*keys), keys, "left_anti") \
        .select("route_code", "airline", "scrape_date", "travel_date", "lead", "tier")


def pages_with_cards(screened: DataFrame) -> DataFrame:
    """page_id of every page holding at least one valid card."""
    return screened.where(F.col("reason").isNull()).select("page_id").distinct().withColumn("_cards", F.lit(True))


def search_outcomes(searches: DataFrame, screened: DataFrame) -> DataFrame:
    s = searches.join(pages_with_cards(screened), "page_id", "left")
    status = F.col("http_status")
    return s.groupBy(F.to_date("fetched_at").alias("fetch_date"), "purpose").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status.isNull(), 1)).alias("timed_out"),
        F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("refused"),
        F.count(F.when(F.col("_cards"), 1)).alias("with_cards"),
        F.count_distinct("route_code").alias("routes"))


def discovery_sample_plan(routes: DataFrame, run_date: dt.date | str = "2026-03-01") -> DataFrame:
    samples = F.array(*[F.struct(F.lit(i + 1).alias("sample"), F.lit(d).alias("lead"))
                        for i, d in enumerate(DISCOVERY_LEADS)])
    return (routes.select("route_code", F.explode(samples).alias("_s"))
            .select("route_code", F.col("_s.sample").cast("int").alias("sample"),
                    F.date_add(F.lit(run_date).cast("date"), F.col("_s.lead")).alias("travel_date")))


def search_lead(searches: DataFrame) -> DataFrame:
    return searches.withColumn("lead", F.datediff("travel_date", F.to_date("fetched_at")).cast("int"))


def discovery_coverage(routes: DataFrame, searches: DataFrame, screened: DataFrame) -> DataFrame:
    disc = search_lead(searches.where(F.col("purpose") == "discovery")).join(
        pages_with_cards(screened), "page_id", "left")
    counts = disc.groupBy("route_code", "lead").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("_cards"), 1)).alias("with_cards"))
    grid = routes.select("route_code", F.explode(F.array(*[F.lit(d) for d in DISCOVERY_LEADS])).alias("lead"))
    return (grid.join(counts, ["route_code", "lead"], "left")
            .select("route_code", F.col("lead").cast("int").alias("lead"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("searches", "ok", "with_cards")]))


_CONFIG_SQL = """
WITH a AS (SELECT * FROM route_carriers WHERE active),
config AS (SELECT DISTINCT route_code, airline FROM a),
routes AS (SELECT DISTINCT route_code FROM a),
"""

_SCHEDULE_SQL = """
span AS (SELECT min(CAST(timezone('UTC', scraped_at) AS DATE)) AS lo, max(CAST(timezone('UTC', scraped_at) AS DATE)) AS hi
         FROM (SELECT * FROM fare_observations WHERE price_inr > 0 AND (duration_minutes IS NULL OR duration_minutes > 0))),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS scrape_date FROM span),
schedule AS (SELECT r.route_code, d.scrape_date,
                    CAST(('0x' || substr(md5(r.route_code), 32, 1))::INTEGER % 2 AS INTEGER) AS parity
             FROM routes r JOIN days d
               ON ('0x' || substr(md5(r.route_code), 32, 1))::INTEGER % 2 = dayofyear(d.scrape_date) % 2),
leads AS (SELECT l AS lead FROM range(1, 91) t(l)
          WHERE l <= 7 OR (l <= 30 AND l % 2 = 0) OR (l > 30 AND l <= 60 AND l % 3 = 0)
             OR (l > 60 AND l % 7 = 0) OR l = 90),
expected AS (SELECT s.route_code, c.airline, s.scrape_date, CAST(s.scrape_date + CAST(l.lead AS INTEGER) AS DATE) AS travel_date,
                    CAST(l.lead AS INTEGER) AS lead,
                    CASE WHEN l.lead <= 30 THEN 'daily' WHEN l.lead <= 60 THEN '3-day' ELSE 'weekly' END AS tier
             FROM schedule s JOIN config c USING (route_code) CROSS JOIN leads l)
"""

ROUTE_SCHEDULE_SQL = _CONFIG_SQL + _SCHEDULE_SQL + "SELECT * FROM schedule"
EXPECTED_OBSERVATIONS_SQL = _CONFIG_SQL + _SCHEDULE_SQL + "SELECT * FROM expected"

_HISTORY_KEYS_SQL = """
landed AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_date FROM fare_observations
           WHERE price_inr > 0 AND (duration_minutes IS NULL OR duration_minutes > 0)),
hist AS (SELECT DISTINCT route_code, airline, travel_date, scraped_date,
                CAST(travel_date - scraped_date AS INTEGER) AS days_before_travel FROM landed)
"""

COVERAGE_CTES = _CONFIG_SQL + _SCHEDULE_SQL + ", " + _HISTORY_KEYS_SQL

# brute force: list every expected row, then match history rows one to one
COVERAGE_BY_TIER_SQL = _CONFIG_SQL + _SCHEDULE_SQL + ", " + _HISTORY_KEYS_SQL + """
, matched AS (
  SELECT e.route_code, e.tier, h.route_code IS NOT NULL AS seen
  FROM expected e LEFT JOIN hist h
    ON h.route_code = e.route_code AND h.airline = e.airline AND h.travel_date = e.travel_date
   AND h.scraped_date = e.scrape_date),
extra AS (
  SELECT h.route_code,
         CASE WHEN h.days_before_travel <= 30 THEN 'daily' WHEN h.days_before_travel <= 60 THEN '3-day'
              ELSE 'weekly' END AS tier, count(*) AS extra
  FROM hist h WHERE NOT EXISTS (
    SELECT 1 FROM expected e WHERE h.route_code = e.route_code AND h.airline = e.airline
       AND h.travel_date = e.travel_date AND h.scraped_date = e.scrape_date)
  GROUP BY ALL)
SELECT m.route_code, m.tier, count(*) AS expected, count(*) FILTER (WHERE seen) AS observed,
       CAST(count(*) FILTER (WHERE seen) AS DOUBLE) / count(*) AS coverage, coalesce(any_value(x.extra), 0) AS extra
FROM matched m LEFT JOIN extra x USING (route_code, tier)
GROUP BY m.route_code, m.tier
"""

COVERAGE_GAPS_SQL = _CONFIG_SQL + _SCHEDULE_SQL + ", " + _HISTORY_KEYS_SQL + """
SELECT e.route_code, e.airline, e.scrape_date, e.travel_date, e.lead, e.tier
FROM expected e ANTI JOIN hist h
  ON h.route_code = e.route_code AND h.airline = e.airline AND h.travel_date = e.travel_date
 AND h.scraped_date = e.scrape_date
"""
