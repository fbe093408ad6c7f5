"""Whether to buy a fare now or to wait, judged by what waiting did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.calendar import tier
from farelake.operators.history import HISTORY_SQL


def buy_or_wait(history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per fare on sale after `as_of` (default: the last scrape day): its price, and how past waiting paid off.

    A past case is an observation of a trip that has since departed and was seen again later. Its lowest later price
    tells whether waiting was cheaper. Cases count for fares of the same carrier and route in the same tier of days
    before travel. saving_pct is the average saving, negative where waiting cost money.
    """
    trip = ["route_code", "airline", "travel_date"]
    last = history.agg(F.max("scraped_date")).scalar() if as_of is None else F.lit(as_of)
    known = history.withColumn("_as_of", last).where(F.col("scraped_date") <= F.col("_as_of"))
    fares = (known.where(F.col("travel_date") > F.col("_as_of")).groupBy(*trip)
             .agg(F.max(F.struct("scraped_at", "obs_id", "price_inr", "_as_of")).alias("_last"))
             .select(*trip, "_last.price_inr", F.datediff("travel_date", "_last._as_of").alias("days_left"))
             .withColumn("tier", tier(F.col("days_left"))))
    # a trip is seen at most once a day, so these windows stay small
    later = Window.partitionBy(*trip).orderBy(F.desc("scraped_at"), F.desc("obs_id")).rowsBetween(Window.unboundedPreceding, -1)
    cases = (known.where(F.col("travel_date") <= F.col("_as_of")).withColumn("_lowest", F.min("price_inr").over(later))
             .where("_lowest is not null").groupBy("route_code", "airline", tier(F.col("days_before_travel")).alias("tier"))
             .agg(F.count("*").alias("cases"), F.count_if(F.col("_lowest") < F.col("price_inr")).alias("cheaper_later"),
                  F.avg((F.col("price_inr") - F.col("_lowest")) / F.col("price_inr") * 100).alias("saving_pct")))
    return (fares.join(cases, ["route_code", "airline", "tier"], "left")
            .select(*trip, "price_inr", "days_left", "tier", F.coalesce("cases", F.lit(0)).alias("cases"),
                    F.coalesce("cheaper_later", F.lit(0)).alias("cheaper_later"), "saving_pct"))


BUY_OR_WAIT_SQL = HISTORY_SQL + """
, today AS (SELECT max(scraped_date) AS as_of FROM history),
tiered AS (
  SELECT h.*, CASE WHEN days_before_travel <= 30 THEN 'daily' WHEN days_before_travel <= 60 THEN '3-day' ELSE 'weekly' END AS tier
  FROM history h),
fares AS (
  SELECT route_code, airline, travel_date, arg_max(price_inr, (scraped_at, obs_id)) AS price_inr,
         CAST(travel_date - as_of AS INTEGER) AS days_left FROM history, today WHERE travel_date > as_of GROUP BY ALL),
seen_again AS (
  SELECT a.route_code, a.airline, a.tier, a.obs_id, a.price_inr, min(b.price_inr) AS lowest
  FROM tiered a JOIN history b ON b.route_code = a.route_code AND b.airline = a.airline AND b.travel_date = a.travel_date
    AND b.scraped_at > a.scraped_at, today
  WHERE a.travel_date <= as_of GROUP BY a.route_code, a.airline, a.tier, a.obs_id, a.price_inr, a.scraped_at),
cases AS (
  SELECT route_code, airline, tier, count(*) AS cases, count(*) FILTER (WHERE lowest < price_inr) AS cheaper_later,
         avg((price_inr - lowest) * 100.0 / price_inr) AS saving_pct FROM seen_again GROUP BY ALL)
SELECT f.route_code, f.airline, f.travel_date, f.price_inr, f.days_left,
       CASE WHEN days_left <= 30 THEN 'daily' WHEN days_left <= 60 THEN '3-day' ELSE 'weekly' END AS tier,
       coalesce(cases, 0) AS cases, coalesce(cheaper_later, 0) AS cheaper_later, saving_pct
FROM fares f LEFT JOIN cases c ON c.route_code = f.route_code AND c.airline = f.airline
  AND c.tier = CASE WHEN days_left <= 30 THEN 'daily' WHEN days_left <= 60 THEN '3-day' ELSE 'weekly' END
"""
