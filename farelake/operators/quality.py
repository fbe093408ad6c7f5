"""Data-quality reports: uniqueness, checks, nulls, references, widths, logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.history import SNAPSHOT_KEY, with_scrape_day

REQUIRED_COLUMNS = ["route_code", "from_iata", "to_iata", "airline", "travel_date", "scraped_at",
                    "price_inr", "stops"]


def _rules(df: DataFrame, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (id, broken rule)."""
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.select(id_col, F.explode(arr).alias("rule"))


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """Snapshot keys carried by more than one landed row.

    Of the columns that only tell whether two rows are copies, a 64-bit hash is moved instead of the values. It decides
    only between rows with the same key, obs_id, price and arrival.
    """
    landed = with_scrape_day(observations)
    used = [*SNAPSHOT_KEY, "price_inr", "ingested_at", "obs_id"]
    others = [c for c in landed.columns if c not in used]
    # the hash passes over nulls, so it also takes which values are null
    others_hash = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    # level 1 collapses exact copies (partial aggregation map-side); level 2 is per key
    rows = landed.groupBy(*used, others_hash.alias("_others")).agg(F.count(F.lit(1)).alias("_c"))
    per_key = rows.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("price_inr").alias("distinct_prices"),
        F.min(F.struct("ingested_at", "obs_id")).alias("_f"))
    return per_key.where(F.col("rows") > 1).select(*SNAPSHOT_KEY, "rows", "distinct_rows", "distinct_prices",
                                                   F.col("_f.obs_id").alias("first_obs_id"))


def check_violations(observations: DataFrame) -> DataFrame:
    o = observations
    rules = [
        ("price_positive", o.price_inr <= 0),
        ("duration_positive", o.duration_minutes <= 0),
        ("stops_nonnegative", o.stops < 0),
        ("layover_code", o.layover_airport.isNotNull() & ~o.layover_airport.rlike(r"\A[A-Z]{3}\z")),
        ("route_code_form", ~F.equal_null(o.route_code, F.concat(o.from_iata, F.lit("-"), o.to_iata))),
    ]
    return _rules(o, "obs_id", rules).distinct()


def not_null_counts(observations: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    wide = observations.agg(F.count(F.lit(1)).alias("rows"),
                            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return wide.unpivot("rows", columns, "column_name", "nulls").select("column_name", "nulls", "rows")


def foreign_keys(airports: DataFrame, checked: dict[str, DataFrame]) -> DataFrame:
    """Codes of the checked tables' from_iata/to_iata that are not airports."""
    codes = airports.select(F.col("iata").alias("code"))
    parts = []
    for table, df in checked.items():
        for column in ("from_iata", "to_iata"):
            parts.append(df.where(F.col(column).isNotNull())
                         .groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 "code", "rows"))
    used = parts[0]
    for p in parts[1:]:
        used = used.unionByName(p)
    return used.join(codes, "code", "left_anti").select("table_name", "column_name", "code", "rows")


def numeric_range(observations: DataFrame) -> DataFrame:
    o = observations
    rules = [(c, F.col(c).isNotNull() & (F.length(c) != 3)) for c in ("from_iata", "to_iata", "layover_airport")]
    rules.append(("co2_vs_avg", (F.col("co2_vs_avg") < -9999.9) | (F.col("co2_vs_avg") > 9999.9)))
    rules += [(c, F.col(c).isNotNull() & (F.length(c) > 16)) for c in ("departure_time", "arrival_time")]
    return _rules(o, "obs_id", rules).withColumnRenamed("rule", "column_name").distinct()


def city_spelling(observations: DataFrame) -> DataFrame:
    sides = observations.select(
        "route_code", F.explode(F.array(F.struct(F.lit("from").alias("side"), F.col("from_city").alias("city")),
                                        F.struct(F.lit("to").alias("side"), F.col("to_city").alias("city")))).alias("s")
    ).select("route_code", "s.side", "s.city").where(F.col("city").isNotNull())
    # per spelling first (combined map-side), so a busy route is one small row per spelling
    per_city = sides.groupBy("route_code", "side", "city").agg(F.count(F.lit(1)).alias("n"))
    per_side = per_city.groupBy("route_code", "side").agg(
        F.sort_array(F.collect_list("city")).alias("spellings"), F.sum("n").alias("rows"))
    return per_side.where(F.size("spellings") > 1)


def run_log_rules(runs: DataFrame) -> DataFrame:
    r = runs
    rules = [
        ("status_value", ~F.coalesce(r.status.isin("ok", "partial", "failed"), F.lit(False))),
        ("failed_wrote_rows", (r.status == "failed") & (r.rows_written > 0)),
        ("ok_with_error", (r.status == "ok") & r.error_msg.isNotNull()),
        ("error_too_long", F.length(r.error_msg) > 500),
        ("negative_count", (r.rows_written < 0) | (r.routes_scraped < 0)),
    ]
    return _rules(r, "run_id", rules).distinct()


def late_arrivals(observations: DataFrame) -> DataFrame:
    delay = F.call_function("div", F.unix_micros("ingested_at") - F.unix_micros("scraped_at"), F.lit(1_000_000))
    per_obs = (with_scrape_day(observations).groupBy("scraped_date", "obs_id")
               .agg(F.max(delay).alias("delay")))
    return per_obs.groupBy("scraped_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("delay") > 172800, 1)).alias("late_2d"),
        F.max("delay").cast("bigint").alias("max_delay_sec"))


def route_config_rules(route_carriers: DataFrame) -> DataFrame:
    """Per (route, rule): rows of the route involved in a broken rule."""
    rc = route_carriers
    by_route = Window.partitionBy("route_code")
    flagged = (rc.withColumn("_na", F.count(F.lit(1)).over(Window.partitionBy("route_code", "airline")))
               .withColumn("_nr", F.count(F.lit(1)).over(Window.partitionBy("route_code", "rank")))
               .withColumn("_any_active", F.bool_or(F.coalesce("active", F.lit(False))).over(by_route)))
    rules = [
        ("duplicate_airline", F.col("_na") > 1),
        ("duplicate_rank", F.col("rank").isNotNull() & (F.col("_nr") > 1)),
        ("rank_range", F.col("rank").isNull() | (F.col("rank") < 1) | (F.col("rank") > 3)),
        ("route_code_form", ~F.equal_null(F.col("route_code"), F.concat("from_iata", F.lit("-"), "to_iata"))),
        ("no_active", ~F.col("_any_active")),
    ]
    return (_rules(flagged, "route_code", rules).groupBy("route_code", "rule")
            .agg(F.count(F.lit(1)).alias("rows")))


DQ_NOT_NULL_SQL = """
SELECT column_name, nulls, rows FROM (
  SELECT count(*) AS rows, count(*) - count(route_code) AS route_code, count(*) - count(from_iata) AS from_iata,
         count(*) - count(to_iata) AS to_iata, count(*) - count(airline) AS airline,
         count(*) - count(travel_date) AS travel_date, count(*) - count(scraped_at) AS scraped_at,
         count(*) - count(price_inr) AS price_inr, count(*) - count(stops) AS stops FROM fare_observations
) UNPIVOT (nulls FOR column_name IN (route_code, from_iata, to_iata, airline, travel_date, scraped_at, price_inr, stops))
"""

DQ_DUPLICATE_KEYS_SQL = """
WITH l AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_date FROM fare_observations)
SELECT route_code, airline, travel_date, scraped_date, count(*) AS rows,
       count(DISTINCT (obs_id, route_code, from_iata, to_iata, from_city, to_city, airline, travel_date, scraped_at,
                       ingested_at, price_inr, departure_time, arrival_time, duration_minutes, stops, layover_airport,
                       co2_kg, co2_vs_avg, trip_type)) AS distinct_rows,
       count(DISTINCT price_inr) AS distinct_prices, arg_min(obs_id, (ingested_at, obs_id)) AS first_obs_id
FROM l GROUP BY ALL HAVING count(*) > 1
"""

DQ_CHECK_VIOLATIONS_SQL = """
SELECT DISTINCT obs_id, rule FROM (
  SELECT obs_id, 'price_positive' AS rule FROM fare_observations WHERE price_inr <= 0
  UNION ALL SELECT obs_id, 'duration_positive' FROM fare_observations WHERE duration_minutes <= 0
  UNION ALL SELECT obs_id, 'stops_nonnegative' FROM fare_observations WHERE stops < 0
  UNION ALL SELECT obs_id, 'layover_code' FROM fare_observations
            WHERE layover_airport IS NOT NULL AND NOT regexp_full_match(layover_airport, '[A-Z]{3}')
  UNION ALL SELECT obs_id, 'route_code_form' FROM fare_observations
            WHERE route_code IS DISTINCT FROM (from_iata || '-' || to_iata))
"""

DQ_LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT obs_id, CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_date,
                  (epoch_us(ingested_at) - epoch_us(scraped_at)) // 1000000 AS delay FROM fare_observations)
SELECT scraped_date, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_1d,
       count(*) FILTER (WHERE delay > 172800) AS late_2d, max(delay) AS max_delay_sec
FROM d GROUP BY ALL
"""

DQ_CITY_SPELLING_SQL = """
WITH s AS (SELECT route_code, 'from' AS side, from_city AS city FROM fare_observations WHERE from_city IS NOT NULL
           UNION ALL SELECT route_code, 'to', to_city FROM fare_observations WHERE to_city IS NOT NULL)
SELECT route_code, side, list_sort(list(DISTINCT city)) AS spellings, count(*) AS rows
FROM s GROUP BY ALL HAVING count(DISTINCT city) > 1
"""

DQ_RUN_LOG_SQL = """
SELECT DISTINCT run_id, rule FROM (
  SELECT run_id, 'status_value' AS rule FROM scrape_runs WHERE status IS NULL OR status NOT IN ('ok', 'partial', 'failed')
  UNION ALL SELECT run_id, 'failed_wrote_rows' FROM scrape_runs WHERE status = 'failed' AND rows_written > 0
  UNION ALL SELECT run_id, 'ok_with_error' FROM scrape_runs WHERE status = 'ok' AND error_msg IS NOT NULL
  UNION ALL SELECT run_id, 'error_too_long' FROM scrape_runs WHERE length(error_msg) > 500
  UNION ALL SELECT run_id, 'negative_count' FROM scrape_runs WHERE rows_written < 0 OR routes_scraped < 0)
"""

DQ_NUMERIC_RANGE_SQL = """
SELECT DISTINCT obs_id, column_name FROM (
  UNPIVOT (SELECT obs_id, length(from_iata) <> 3 AS from_iata, length(to_iata) <> 3 AS to_iata, length(layover_airport) <> 3 AS layover_airport,
                  abs(co2_vs_avg) > 9999.9 AS co2_vs_avg, length(departure_time) > 16 AS departure_time, length(arrival_time) > 16 AS arrival_time
           FROM fare_observations)
  ON COLUMNS(* EXCLUDE obs_id) INTO NAME column_name VALUE broken) WHERE broken
"""
