"""Questions asked of the history: curves, weekdays, emissions, spikes, calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.history import HISTORY_SQL

from farelake.functions.calendar import tier
from farelake.functions.rounding import decimal_units, ratio_round
from farelake.operators.views import eco_score

SPIKE_FACTOR_TENTHS = 14  # current price above 1.4 x baseline
BASELINE_LEADS = (80, 90)


def busiest_route(history: DataFrame) -> Column:
    """Scalar subquery: the route with the most rows, ties to the smaller code."""
    top = (history.groupBy("route_code").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("route_code").asc()).limit(1).select("route_code"))
    return top.scalar()


def _route_filter(history: DataFrame, route: str | None) -> DataFrame:
    target = F.lit(route) if route is not None else busiest_route(history)
    return history.where(F.col("route_code") == target)


def price_curve_route(history: DataFrame, route: str | None = None, pattern: str | None = None) -> DataFrame:
    """Average and minimum price per (travel date, lead, airline) for one route and
    the airlines whose name contains `pattern` (default: its busiest airline)."""
    on_route = _route_filter(history, route)
    if pattern is not None:
        pat = F.lit(pattern.lower())
    else:
        pat = (on_route.groupBy(F.lower("airline").alias("p")).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("p").asc()).limit(1).select("p").scalar())
    rows = on_route.where(F.instr(F.lower("airline"), pat) > 0)
    return rows.groupBy("travel_date", "days_before_travel", "airline").agg(
        F.avg("price_inr").alias("avg_price"), F.min("price_inr").alias("min_price"))


def cheapest_per_km(summary: DataFrame, top: int = 20) -> DataFrame:
    """The `top` routes with the lowest average price per km (nulls last)."""
    order = [F.col("avg_price_per_km").asc_nulls_last(), F.col("route_code").asc()]
    best = summary.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "route_code", "avg_price_inr", "distance_km", "avg_price_per_km", "cheapest_airline")


def best_weekday(history: DataFrame, route: str | None = None) -> DataFrame:
    rows = _route_filter(history, route)
    g = rows.groupBy((F.dayofweek("travel_date") - 1).cast("int").alias("dow_num")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(F.col("price_inr").cast("bigint")).alias("_s"),
        F.min("travel_date").alias("_d"))
    return g.select(F.rpad(F.date_format("_d", "EEEE"), 9, " ").alias("weekday"), "dow_num",
                    ratio_round("_s", "samples").alias("avg_price"), "samples")


def co2_by_airline(history: DataFrame) -> DataFrame:
    g = history.where(F.col("co2_kg").isNotNull()).groupBy("airline").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.col("co2_kg").cast("bigint")).alias("_sc"),
        F.count("co2_vs_avg").alias("_nv"), F.sum("co2_vs_avg").alias("_sv"))
    return g.select("airline",
                    ratio_round("_sc", "samples").alias("avg_co2_kg"),
                    ratio_round(decimal_units("_sv", 1), "_nv * 10", 1, 5).alias("avg_vs_baseline"),
                    eco_score("_nv", "_sv").alias("eco_score"),
                    "samples")


def _spikes(history: DataFrame, current_filter: Column | None = None) -> DataFrame:
    """Baseline and current row of every (route, airline) from one aggregation.

    The current row is the earliest travel date, then the latest scrape, then the
    larger id, among rows passing `current_filter`; it is a min over a struct
    ordered that way (descending parts negated), so both halves combine
    map-side and a busy pair costs no more than a quiet one.
    """
    lo, hi = BASELINE_LEADS
    in_base = F.col("days_before_travel").between(lo, hi)
    order = F.struct(F.col("travel_date").alias("t"), (-F.unix_micros("scraped_at")).alias("s"),
                     (-F.col("obs_id")).alias("o"), F.col("price_inr").alias("p"))
    current = order if current_filter is None else F.when(current_filter, order)
    g = (history.groupBy("route_code", "airline")
         .agg(F.count(F.when(in_base, 1)).alias("_n"),
              F.sum(F.when(in_base, F.col("price_inr").cast("bigint"))).alias("_s"),
              F.min(current).alias("_c"))
         .where((F.col("_n") > 0) & F.col("_c").isNotNull())
         .select("route_code", "airline", "_n", "_s", F.col("_c.t").alias("travel_date"),
                 F.col("_c.p").alias("current_price")))
    # current > 1.4 x (sum / n)  <=>  10 * current * n > 14 * sum, in integers
    spike = F.col("current_price").cast("bigint") * F.col("_n") * 10 > F.col("_s") * SPIKE_FACTOR_TENTHS
    return g.where(spike).select(
        "route_code", "airline", "travel_date", "current_price",
        ratio_round("_s", "_n").cast("int").alias("hist_avg_price"),
        ratio_round("(current_price * _n - _s) * 100", "_s").alias("pct_above_avg"))


def spike_alert(history: DataFrame) -> DataFrame:
    """Pairs whose price at the earliest recorded travel date is > 1.4 x the long-lead mean."""
    return _spikes(history)


def spike_alert_upcoming(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """As spike_alert, current rows limited to travel dates on or after `as_of`
    (default: the latest scrape day in the history)."""
    day = F.lit(as_of).cast("date") if as_of is not None else history.select(F.max("scraped_date")).scalar()
    return _spikes(history, F.col("travel_date") >= day)


def fare_calendar(latest: DataFrame) -> DataFrame:
    """Per (route, travel date): cheapest latest fare, its carrier, carriers seen, nonstop minimum."""
    g = latest.groupBy("route_code", "travel_date").agg(
        F.min(F.struct(F.col("price_inr").alias("p"), F.col("airline").alias("a"))).alias("_m"),
        F.count(F.lit(1)).alias("carriers"),
        F.min(F.when(F.col("stops") == 0, F.col("price_inr"))).alias("nonstop_min_price"))
    return g.select("route_code", "travel_date", F.col("_m.p").alias("min_price"), F.col("_m.a").alias("airline"),
                    "carriers", "nonstop_min_price")


def best_booking_lead(history: DataFrame) -> DataFrame:
    """When to book: per (route, airline), the days before travel with the lowest average price.

    Answers the price curve's question ("will it get cheaper?") with one row per
    pair: the best lead and its average, how many observations back it, the
    pair's overall average and the saving against it in percent. Equal averages
    go to the larger lead (booking earlier). Two aggregations, both combined
    map-side; the best lead is a min over (average, -lead), so no window sorts a
    busy pair in one task.
    """
    per_lead = history.groupBy("route_code", "airline", "days_before_travel").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price_inr").cast("bigint")).alias("s"))
    best = F.struct((F.col("s") / F.col("n")).alias("a"), (-F.col("days_before_travel")).alias("l"),
                    F.col("s").alias("s"), F.col("n").alias("n"))
    g = per_lead.groupBy("route_code", "airline").agg(
        F.min(best).alias("_b"), F.sum("n").alias("tn"), F.sum("s").alias("ts"),
        F.count(F.lit(1)).alias("leads_observed"))
    return g.select(
        "route_code", "airline",
        (-F.col("_b.l")).cast("int").alias("best_lead"),
        ratio_round("_b.s", "_b.n").alias("best_avg_price"),
        F.col("_b.n").alias("best_observations"),
        ratio_round("ts", "tn").alias("avg_price"),
        # (overall - best) / overall, as one exact fraction: (ts*bn - bs*tn) / (ts*bn)
        ratio_round("(ts * _b.n - _b.s * tn) * 100", "ts * _b.n", 1, 5).alias("saving_pct"),
        "leads_observed")


def price_by_lead_tier(history: DataFrame) -> DataFrame:
    return (history.withColumn("tier", tier(F.col("days_before_travel")))
            .groupBy("route_code", "airline", "tier")
            .agg(F.count(F.lit(1)).alias("observations"), F.avg("price_inr").alias("avg_price"),
                 F.min("price_inr").alias("min_price")))


def health_check(runs: DataFrame, top: int = 30) -> DataFrame:
    order = [F.col("run_date").desc_nulls_last(), F.col("run_at").desc_nulls_last(), F.col("run_id").desc()]
    recent = runs.orderBy(*order).limit(top)
    return recent.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         "run_id", "run_date", "rows_written", "routes_scraped", "status", "error_msg")


def daily_price_trend(history: DataFrame) -> DataFrame:
    # two levels: (route, day, airline) combines map-side, then the day rolls up
    per_airline = history.groupBy("route_code", "scraped_date", "airline").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price_inr").cast("bigint")).alias("s"),
        F.min("price_inr").alias("mn"), F.min("days_before_travel").alias("dmin"),
        F.max("days_before_travel").alias("dmax"))
    return per_airline.groupBy("route_code", "scraped_date").agg(
        F.sum("n").alias("observations"), F.min("mn").alias("min_price"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_price"),
        F.count(F.lit(1)).alias("carriers"),
        F.min("dmin").alias("min_days_before_travel"), F.max("dmax").alias("max_days_before_travel"))


def price_change_by_travel_date(history: DataFrame) -> DataFrame:
    """First and latest observation per (route, airline, travel date) and the change."""
    g = history.groupBy("route_code", "airline", "travel_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("price_inr").alias("min_price"),
        F.min(F.struct("scraped_at", "obs_id", "price_inr", "days_before_travel")).alias("_f"),
        F.max(F.struct("scraped_at", "obs_id", "price_inr", "days_before_travel")).alias("_l"))
    first, last = F.col("_f.price_inr"), F.col("_l.price_inr")
    return g.select(
        "route_code", "airline", "travel_date", "observations",
        first.alias("first_price"), F.col("_f.days_before_travel").alias("first_days_before_travel"),
        last.alias("last_price"), F.col("_l.days_before_travel").alias("last_days_before_travel"),
        "min_price",
        ratio_round("CAST(_l.price_inr - _f.price_inr AS BIGINT) * 100", "_f.price_inr", 1, 9).alias("change_pct"))


PRICE_CURVE_ROUTE_SQL = HISTORY_SQL + """
, r AS (SELECT route_code FROM history GROUP BY route_code ORDER BY count(*) DESC, route_code LIMIT 1),
p AS (SELECT lower(airline) AS p FROM history WHERE route_code = (SELECT route_code FROM r)
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT travel_date, days_before_travel, airline, avg(price_inr) AS avg_price, min(price_inr) AS min_price
FROM history WHERE route_code = (SELECT route_code FROM r) AND contains(lower(airline), (SELECT p FROM p))
GROUP BY ALL
"""

BEST_WEEKDAY_SQL = HISTORY_SQL + """
, r AS (SELECT route_code FROM history GROUP BY route_code ORDER BY count(*) DESC, route_code LIMIT 1)
SELECT rpad(dayname(travel_date), 9, ' ') AS weekday, CAST(dayofweek(travel_date) AS INTEGER) AS dow_num,
       CAST(round(avg(price_inr)) AS BIGINT) AS avg_price, count(*) AS samples
FROM history WHERE route_code = (SELECT route_code FROM r) GROUP BY ALL
"""

CO2_BY_AIRLINE_SQL = HISTORY_SQL + """
SELECT airline, CAST(round(avg(co2_kg)) AS BIGINT) AS avg_co2_kg,
       CAST(round(avg(co2_vs_avg), 1) AS DECIMAL(5,1)) AS avg_vs_baseline,
       CAST(round(100 - avg(co2_vs_avg)) AS BIGINT) AS eco_score, count(*) AS samples
FROM history WHERE co2_kg IS NOT NULL GROUP BY airline
"""

_SPIKE_SQL = """
, baseline AS (SELECT route_code, airline, avg(price_inr) AS b FROM history
               WHERE days_before_travel BETWEEN 80 AND 90 GROUP BY ALL),
cur AS (SELECT * FROM (SELECT route_code, airline, travel_date, price_inr,
          row_number() OVER (PARTITION BY route_code, airline ORDER BY travel_date, scraped_at DESC, obs_id DESC) rn
        FROM history {where}) WHERE rn = 1)
SELECT c.route_code, c.airline, c.travel_date, c.price_inr AS current_price,
       CAST(round(b.b) AS INTEGER) AS hist_avg_price, CAST(round((c.price_inr - b.b) / b.b * 100) AS BIGINT) AS pct_above_avg
FROM cur c JOIN baseline b USING (route_code, airline) WHERE c.price_inr > 1.4 * b.b
"""

SPIKE_ALERT_SQL = HISTORY_SQL + _SPIKE_SQL.format(where="")
SPIKE_ALERT_UPCOMING_SQL = HISTORY_SQL + _SPIKE_SQL.format(where="WHERE travel_date >= (SELECT max(scraped_date) FROM history)")

FARE_CALENDAR_SQL = HISTORY_SQL + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_code, airline, travel_date
                                   ORDER BY scraped_at DESC, obs_id DESC) AS rn FROM history) WHERE rn = 1)
SELECT route_code, travel_date, min(price_inr) AS min_price, arg_min(airline, (price_inr, airline)) AS airline,
       count(*) AS carriers, min(price_inr) FILTER (WHERE stops = 0) AS nonstop_min_price
FROM latest GROUP BY ALL
"""

PRICE_BY_LEAD_TIER_SQL = HISTORY_SQL + """
SELECT route_code, airline, CASE WHEN days_before_travel <= 30 THEN 'daily' WHEN days_before_travel <= 60 THEN '3-day'
       ELSE 'weekly' END AS tier, count(*) AS observations, avg(price_inr) AS avg_price, min(price_inr) AS min_price
FROM history GROUP BY ALL
"""

HEALTH_CHECK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_date DESC, run_at DESC, run_id DESC) AS INTEGER) AS position,
       run_id, run_date, rows_written, routes_scraped, status, error_msg
FROM scrape_runs ORDER BY position LIMIT 30
"""

DAILY_PRICE_TREND_SQL = HISTORY_SQL + """
SELECT route_code, scraped_date, count(*) AS observations, min(price_inr) AS min_price, avg(price_inr) AS avg_price,
       count(DISTINCT airline) AS carriers, min(days_before_travel) AS min_days_before_travel,
       max(days_before_travel) AS max_days_before_travel
FROM history GROUP BY ALL
"""

PRICE_CHANGE_BY_TRAVEL_DATE_SQL = HISTORY_SQL + """
SELECT route_code, airline, travel_date, count(*) AS observations,
       arg_min(price_inr, (scraped_at, obs_id)) AS first_price,
       arg_min(days_before_travel, (scraped_at, obs_id)) AS first_days_before_travel,
       arg_max(price_inr, (scraped_at, obs_id)) AS last_price,
       arg_max(days_before_travel, (scraped_at, obs_id)) AS last_days_before_travel,
       min(price_inr) AS min_price,
       CAST(round((arg_max(price_inr, (scraped_at, obs_id)) - arg_min(price_inr, (scraped_at, obs_id))) * 100.0
                  / arg_min(price_inr, (scraped_at, obs_id)), 1) AS DECIMAL(9,1)) AS change_pct
FROM history GROUP BY ALL
"""

CHEAPEST_AIRLINE_SQL = HISTORY_SQL + """
, ra AS (SELECT route_code, airline, avg(price_inr) AS a FROM history GROUP BY ALL)
SELECT route_code, arg_min(airline, (a, airline)) AS cheapest_airline, min(a) AS avg_price, count(*) AS airlines
FROM ra GROUP BY ALL
"""

BEST_BOOKING_LEAD_SQL = HISTORY_SQL + """
, per_lead AS (SELECT route_code, airline, days_before_travel AS lead, count(*) AS n, sum(price_inr) AS s
               FROM history GROUP BY ALL),
by_lead AS (SELECT *, row_number() OVER (PARTITION BY route_code, airline ORDER BY s / n, lead DESC) AS rn,
                  sum(n) OVER (PARTITION BY route_code, airline) AS tn,
                  sum(s) OVER (PARTITION BY route_code, airline) AS ts,
                  count(*) OVER (PARTITION BY route_code, airline) AS leads_observed
           FROM per_lead),
best AS (SELECT *, (ts * n - s * tn) * 100 AS p, ts * n AS q FROM by_lead WHERE rn = 1)
SELECT route_code, airline, CAST(lead AS INTEGER) AS best_lead, CAST(round(s / n) AS BIGINT) AS best_avg_price,
       n AS best_observations, CAST(round(ts / tn) AS BIGINT) AS avg_price,
       sign(p) * ((2 * abs(p) * 10 + abs(q)) // (2 * abs(q))) / 10.0 AS saving_pct, leads_observed
FROM best
"""
