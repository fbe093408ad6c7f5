"""The price history: quarantine, first-wins deduplication and the snapshot key.

The history holds at most one observation per snapshot key (route, airline,
travel date, UTC scrape day). Landed observations are screened (price > 0,
duration > 0 or unknown), then the first ingested row of each key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["route_code", "airline", "travel_date", "scraped_date"]

HISTORY_COLUMNS = [
    "obs_id", "route_code", "from_iata", "to_iata", "from_city", "to_city", "airline",
    "travel_date", "scraped_at", "scraped_date", "days_before_travel", "price_inr",
    "departure_time", "arrival_time", "duration_minutes", "stops", "layover_airport",
    "co2_kg", "co2_vs_avg", "trip_type",
]

# first ingested wins; ties to the smaller id, then the earlier scrape
FIRST_WINS_ORDER = ["ingested_at", "obs_id", "scraped_at"]


def scrape_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (sessions run in UTC)."""
    return F.to_date(ts)


def with_scrape_day(observations: DataFrame) -> DataFrame:
    return observations.withColumn("scraped_date", scrape_day(F.col("scraped_at")))


def quarantine_reason(df: DataFrame) -> Column:
    """Why a landed row may not enter the history, or null when it may."""
    return (F.when(F.col("price_inr").isNull() | (F.col("price_inr") <= 0), F.lit("price"))
            .when(F.col("duration_minutes") <= 0, F.lit("duration")))


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key, the first by `order`.

    Written as row_number() = 1 so Catalyst plans a partial WindowGroupLimit
    before the shuffle: each map task forwards one row per key, so a hot key
    costs no more than a cold one.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_ingested(valid: DataFrame) -> DataFrame:
    """In-batch deduplication: one row per snapshot key, first ingested wins."""
    return first_per_key(valid, SNAPSHOT_KEY, [F.col(c).asc() for c in FIRST_WINS_ORDER])


def to_history_rows(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project deduplicated rows onto the history schema (plus `extra` columns)."""
    return (df.withColumn("days_before_travel",
                          F.datediff(F.col("travel_date"), F.col("scraped_date")).cast("int"))
            .select(*HISTORY_COLUMNS, *extra))


def valid_landed(observations: DataFrame) -> DataFrame:
    """Landed rows that pass the value checks, with their scrape day."""
    landed = with_scrape_day(observations)
    return landed.where(quarantine_reason(landed).isNull())


def history_of(observations: DataFrame) -> DataFrame:
    """The history an empty store holds after appending `observations`.

    Because the first ingested row of a key wins and existing keys are never
    overwritten, appending in any split by ingest time yields these rows.
    """
    return to_history_rows(first_ingested(valid_landed(observations)))


def append_report(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Per scrape day: landed, distinct, quarantined, skipped and written counts."""
    landed = with_scrape_day(observations)
    flagged = landed.withColumn("_bad", quarantine_reason(landed).isNotNull())
    # copies share obs_id, so one row per (day, obs_id) counts each distinct row once
    per_obs = (flagged.groupBy("scraped_date", "obs_id")
               .agg(F.count(F.lit(1)).alias("copies"), F.max("_bad").alias("bad")))
    per_day = per_obs.groupBy("scraped_date").agg(
        F.sum("copies").alias("landed"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("bad"), 1)).alias("quarantined"))
    written = history.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("written"))
    return (per_day.join(written, "scraped_date", "left")
            .withColumn("written", F.coalesce(F.col("written"), F.lit(0)).cast("bigint"))
            .withColumn("skipped", F.col("distinct_rows") - F.col("quarantined") - F.col("written"))
            .select("scraped_date", "landed", "distinct_rows", "quarantined", "skipped", "written"))


# SQL of the history over a `fare_observations` view, as a common table
# expression other statements build on.
HISTORY_SQL = """
WITH landed AS (
  SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_date FROM fare_observations
  WHERE price_inr > 0 AND (duration_minutes IS NULL OR duration_minutes > 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_code, airline, travel_date, scraped_date
                               ORDER BY ingested_at, obs_id, scraped_at) AS rn
  FROM landed
), history AS (
  SELECT obs_id, route_code, from_iata, to_iata, from_city, to_city, airline, travel_date,
         scraped_at, scraped_date, CAST(travel_date - scraped_date AS INTEGER) AS days_before_travel,
         price_inr, departure_time, arrival_time, duration_minutes, stops, layover_airport,
         co2_kg, co2_vs_avg, trip_type
  FROM ranked WHERE rn = 1
)
"""

OBSERVATION_APPEND_SQL = HISTORY_SQL + "SELECT * FROM history"

OBSERVATION_APPEND_REPORT_SQL = """
WITH landed AS (
  SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_date,
         NOT (price_inr > 0 AND (duration_minutes IS NULL OR duration_minutes > 0)) AS bad
  FROM fare_observations
), per_obs AS (
  SELECT scraped_date, obs_id, count(*) AS copies, bool_or(bad) AS bad FROM landed GROUP BY ALL
), per_day AS (
  SELECT scraped_date, sum(copies) AS landed, count(*) AS distinct_rows,
         count(*) FILTER (WHERE bad) AS quarantined FROM per_obs GROUP BY ALL
), written AS (
  SELECT scraped_date, count(*) AS written FROM (
    SELECT *, row_number() OVER (PARTITION BY route_code, airline, travel_date, scraped_date
                                 ORDER BY ingested_at, obs_id, scraped_at) AS rn
    FROM landed WHERE NOT bad) z WHERE rn = 1 GROUP BY ALL
)
SELECT d.scraped_date, d.landed, d.distinct_rows, d.quarantined,
       d.distinct_rows - d.quarantined - coalesce(w.written, 0) AS skipped,
       coalesce(w.written, 0) AS written
FROM per_day d LEFT JOIN written w USING (scraped_date)
"""
