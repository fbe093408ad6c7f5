"""Views over the history: latest prices, price curves, carrier comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.history import HISTORY_SQL

from farelake.functions.rounding import decimal_units, ratio_round, ratio_round_sql

LATEST_COLUMNS = [
    "obs_id", "route_code", "from_iata", "to_iata", "from_city", "to_city", "airline", "travel_date",
    "scraped_at", "days_before_travel", "price_inr", "departure_time", "arrival_time",
    "duration_minutes", "stops", "layover_airport", "co2_kg", "co2_vs_avg",
]


def latest_prices(history: DataFrame) -> DataFrame:
    """Latest observation per (route, airline, travel date); ties to the larger id."""
    w = Window.partitionBy("route_code", "airline", "travel_date").orderBy(
        F.col("scraped_at").desc(), F.col("obs_id").desc())
    return (history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*LATEST_COLUMNS))


def price_curves(history: DataFrame) -> DataFrame:
    """Each history row with the rounded average price at its lead time.

    The average is an aggregate joined back on (route, airline, lead) rather
    than a window, so a busy route is combined map-side instead of sorted in
    one task; the aggregate is at most routes x airlines x 91 rows.
    """
    key = ["route_code", "airline", "days_before_travel"]
    avg = history.groupBy(*key).agg(
        ratio_round("sum(CAST(price_inr AS BIGINT))", "count(1)").alias("avg_price_at_lead_time"))
    return (history.select("obs_id", "route_code", "airline", "travel_date", "days_before_travel",
                           "price_inr", "scraped_at")
            .join(avg, key)
            .select("obs_id", "route_code", "airline", "travel_date", "days_before_travel", "price_inr",
                    "scraped_at", "avg_price_at_lead_time"))


def eco_score(n_vs: str, sum_vs: str) -> Column:
    """round(100 - avg co2_vs_avg), exactly; null when no value is present.

    `n_vs` and `sum_vs` name the count and sum of co2_vs_avg."""
    vs10 = decimal_units(sum_vs, 1)
    return F.expr(f"CASE WHEN {n_vs} > 0 THEN {ratio_round_sql(f'{n_vs} * 1000 - {vs10}', f'{n_vs} * 10')} END")


def airline_comparison(history: DataFrame) -> DataFrame:
    key = ["route_code", "from_city", "to_city", "airline"]
    g = history.groupBy(*key).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.col("price_inr").cast("bigint")).alias("_sp"),
        F.min("price_inr").alias("min_price"),
        F.count("co2_vs_avg").alias("_nv"),
        F.sum("co2_vs_avg").alias("_sv"),
    )
    return g.select(
        *key, "observations",
        ratio_round("_sp", "observations").alias("avg_price"),
        "min_price",
        ratio_round(decimal_units("_sv", 1), "_nv * 10", 1, 5).alias("avg_co2_vs_avg"),
        eco_score("_nv", "_sv").alias("eco_score"),
    )


LATEST_PRICES_SQL = HISTORY_SQL + """
SELECT obs_id, route_code, from_iata, to_iata, from_city, to_city, airline, travel_date, scraped_at,
       days_before_travel, price_inr, departure_time, arrival_time, duration_minutes, stops,
       layover_airport, co2_kg, co2_vs_avg
FROM (SELECT *, row_number() OVER (PARTITION BY route_code, airline, travel_date
                                   ORDER BY scraped_at DESC, obs_id DESC) AS rn FROM history) z
WHERE rn = 1
"""

PRICE_CURVES_SQL = HISTORY_SQL + """
SELECT obs_id, route_code, airline, travel_date, days_before_travel, price_inr, scraped_at,
       CAST(round(avg(price_inr) OVER (PARTITION BY route_code, airline, days_before_travel)) AS BIGINT)
         AS avg_price_at_lead_time
FROM history
"""

AIRLINE_COMPARISON_SQL = HISTORY_SQL + """
SELECT route_code, from_city, to_city, airline, count(*) AS observations,
       CAST(round(avg(price_inr)) AS BIGINT) AS avg_price, min(price_inr) AS min_price,
       CAST(round(avg(co2_vs_avg), 1) AS DECIMAL(5,1)) AS avg_co2_vs_avg,
       CAST(round(100 - avg(co2_vs_avg)) AS BIGINT) AS eco_score
FROM history GROUP BY route_code, from_city, to_city, airline
"""
