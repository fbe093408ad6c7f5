"""Route configuration: the target carriers of each route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_config(route_carriers: DataFrame) -> DataFrame:
    """Per route with an active row: codes and cities of its first active row,
    and its active airline names ordered by rank, then name.

    A route's configuration is at most a few rows, so the per-route list is
    bounded by the configuration, not by the data.
    """
    active = route_carriers.where(F.col("active"))
    ordered = F.sort_array(F.collect_list(F.struct("rank", "airline")))
    head = F.min(F.struct("rank", "airline", "from_iata", "to_iata", "from_city", "to_city"))
    return (active.groupBy("route_code")
            .agg(head.alias("_h"), ordered.alias("_a"))
            .select("route_code",
                    F.col("_h.from_iata").alias("from_iata"), F.col("_h.to_iata").alias("to_iata"),
                    F.col("_h.from_city").alias("from_city"), F.col("_h.to_city").alias("to_city"),
                    F.array_distinct(F.transform("_a", lambda x: x["airline"])).alias("airlines")))


def route_targets(config: DataFrame) -> DataFrame:
    """One row per (route, configured target airline), with the target's rank position."""
    return config.select("route_code", F.posexplode("airlines").alias("target_pos", "target_airline"))


ROUTE_CONFIG_LOAD_SQL = """
WITH a AS (SELECT * FROM route_carriers WHERE active),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_code ORDER BY rank, airline) rn FROM a) WHERE rn = 1)
SELECT h.route_code, h.from_iata, h.to_iata, h.from_city, h.to_city,
       (SELECT list(airline ORDER BY rank, airline) FROM a WHERE a.route_code = h.route_code) AS airlines
FROM h
"""
