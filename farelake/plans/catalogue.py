"""Names that analysts can use in Spark SQL: views, questions and the distance function.

After `register`, for instance:

    SELECT * FROM latest_prices WHERE route_code = 'ORY-XTJ'
    SELECT * FROM price_curve_route('ORY-XTJ', carrier => 'skylark') ORDER BY travel_date
    SELECT haversine_km(a.lat, a.lon, b.lat, b.lon) FROM ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.geo import EARTH_RADIUS_KM
from farelake.functions.rounding import ratio_round_sql
from farelake.operators import analytics, summary, views

HISTORY, AIRPORTS = "price_history", "airports"
# what is summed for the control total of each name that gives rows
TOTALS = {
    "latest_prices": "price_inr", "price_curves": "avg_price_at_lead_time", "airline_comparison": "avg_price",
    "price_curve_route()": "min_price", "cheapest_per_km": "avg_price_inr", "best_weekday()": "avg_price",
    "co2_by_airline": "avg_co2_kg", "health_check": "rows_written", "spike_alert": "current_price",
}

# without a route, the one with most observations; without a carrier, the one with most on that route
ROUTE = f"coalesce(route, (SELECT route_code FROM {HISTORY} GROUP BY route_code ORDER BY count(*) DESC, route_code LIMIT 1))"
USUAL = f"""(SELECT route_code, min(struct(-n, name)).name AS usual FROM
    (SELECT route_code, lower(airline) AS name, count(*) AS n FROM {HISTORY} GROUP BY route_code, lower(airline)) GROUP BY route_code)"""
FUNCTIONS = {
    "haversine_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DECIMAL(8,1)": f"""
        CAST(round({2 * EARTH_RADIUS_KM}D * asin(sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2))), 1) AS DECIMAL(8,1))""",
    """price_curve_route(route STRING DEFAULT NULL, carrier STRING DEFAULT NULL)
        RETURNS TABLE(travel_date DATE, days_before_travel INT, airline STRING, avg_price DOUBLE, min_price INT)""": f"""
        SELECT travel_date, days_before_travel, airline, avg(price_inr), min(price_inr) FROM {HISTORY} JOIN {USUAL} USING (route_code)
        WHERE route_code = {ROUTE} AND contains(lower(airline), coalesce(lower(carrier), usual)) GROUP BY travel_date, days_before_travel, airline""",
    """best_weekday(route STRING DEFAULT NULL)
        RETURNS TABLE(weekday STRING, dow_num INT, avg_price BIGINT, samples BIGINT)""": f"""
        SELECT rpad(date_format(min(travel_date), 'EEEE'), 9, ' '), dayofweek(travel_date) - 1,
            {ratio_round_sql("sum(CAST(price_inr AS BIGINT))", "count(1)")}, count(1)
        FROM {HISTORY} WHERE route_code = {ROUTE} GROUP BY dayofweek(travel_date)""",
}


def register(spark: SparkSession, history: DataFrame, airports: DataFrame, distances: DataFrame, runs: DataFrame) -> None:
    """Makes the names known to the session. `history` should be a stored table, as each use reads it."""
    frames = {
        HISTORY: history, AIRPORTS: airports,
        "latest_prices": views.latest_prices(history), "price_curves": views.price_curves(history),
        "airline_comparison": views.airline_comparison(history), "co2_by_airline": analytics.co2_by_airline(history),
        "cheapest_per_km": analytics.cheapest_per_km(summary.route_summary(history, distances)),
        "spike_alert": analytics.spike_alert(history), "health_check": analytics.health_check(runs),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def control_totals(spark: SparkSession) -> DataFrame:
    """For each name, how many rows it gives and the sum of one of its columns; for the distance function, over all pairs of airports."""
    parts = [f"SELECT '{name.rstrip('()')}' AS name, count(*) AS rows, CAST(sum({column}) AS DOUBLE) AS total FROM {name}"
             for name, column in TOTALS.items()]
    parts.append(f"""SELECT 'haversine_km', count(*), CAST(sum(haversine_km(a.lat, a.lon, b.lat, b.lon)) AS DOUBLE)
        FROM {AIRPORTS} a JOIN {AIRPORTS} b ON a.iata <> b.iata""")
    return spark.sql(" UNION ALL ".join(parts))
