"""When the observation of a carrier on a route broke down, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.coverage import COVERAGE_CTES


def coverage_outages(expected: DataFrame, history: DataFrame) -> DataFrame:
    """One row for each longest run of missed due days of a carrier on a route.

    A due day is missed if none of its expected rows is in the history. Days follow each other in the route's own
    calendar: those on which it isn't due neither break nor lengthen an outage. The expected rows are first added
    up to one row per due day, so the windows run over days, not over observations.
    """
    key = ["route_code", "airline", "scrape_date", "travel_date"]
    seen = history.select("route_code", "airline", F.col("scraped_date").alias("scrape_date"), "travel_date", F.lit(1).alias("_seen"))
    days = (expected.join(seen, key, "left").groupBy("route_code", "airline", "scrape_date")
            .agg(F.count("*").alias("rows"), F.count("_seen").alias("seen")))
    pair = Window.partitionBy("route_code", "airline")
    in_order = pair.orderBy("scrape_date")
    # missed days with the same number of observed days before them follow each other
    spells = (days.withColumn("_before", F.count_if(F.col("seen") > 0).over(in_order))
              .withColumn("_last", F.max("scrape_date").over(pair)).where("seen = 0"))
    return (spells.groupBy("route_code", "airline", "_before")
            .agg(F.min("scrape_date").alias("first_day"), F.max("scrape_date").alias("last_day"), F.count("*").alias("missed_days"),
                 F.sum("rows").alias("missed_rows"), (F.max("scrape_date") == F.max("_last")).alias("ongoing")).drop("_before"))


COVERAGE_OUTAGES_SQL = COVERAGE_CTES + """
, due AS (
  SELECT e.route_code, e.airline, e.scrape_date, count(*) AS rows, count(h.route_code) AS seen
  FROM expected e LEFT JOIN hist h ON h.route_code = e.route_code AND h.airline = e.airline
    AND h.travel_date = e.travel_date AND h.scraped_date = e.scrape_date GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY route_code, airline ORDER BY scrape_date) AS n,
         max(scrape_date) OVER (PARTITION BY route_code, airline) AS final FROM due),
missed AS (
  SELECT *, n - row_number() OVER (PARTITION BY route_code, airline ORDER BY scrape_date) AS spell FROM numbered WHERE seen = 0)
SELECT route_code, airline, min(scrape_date) AS first_day, max(scrape_date) AS last_day, count(*) AS missed_days,
       sum(rows) AS missed_rows, max(scrape_date) = max(final) AS ongoing
FROM missed GROUP BY route_code, airline, spell
"""
