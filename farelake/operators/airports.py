"""Airports: cleaning the raw upload and the great-circle route matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.cardtext import strip_text
from farelake.functions.geo import distance_km
from farelake.operators.dims import sized_broadcast

# alternative spellings of each field in an upload, in the order they are tried
CODE_COLUMNS = ("iata", "iata_code", "code")
CITY_COLUMNS = ("city", "city_name")
LAT_COLUMNS = ("lat", "latitude")
LON_COLUMNS = ("lon", "longitude", "lng")


def _first_text(df: DataFrame, names: tuple[str, ...]) -> Column:
    present = [n for n in names if n in df.columns]
    vals = [F.nullif(strip_text(F.col(n).cast("string")), F.lit("")) for n in present]
    return F.coalesce(*vals) if vals else F.lit(None).cast("string")


def _first_coordinate(df: DataFrame, names: tuple[str, ...]) -> Column:
    present = [n for n in names if n in df.columns]
    # 0 stands for "missing" in an upload, so it falls through to the next column
    vals = [F.nullif(F.col(n).cast("double"), F.lit(0.0)) for n in present]
    value = F.coalesce(*vals, F.lit(0.0)) if vals else F.lit(0.0)
    return F.round(value, 5).cast("decimal(8,5)")


def resolve_airports(upload: DataFrame) -> DataFrame:
    """code, city, lat, lon of every upload row, before any row is rejected."""
    return upload.select(
        F.upper(_first_text(upload, CODE_COLUMNS)).alias("code"),
        _first_text(upload, CITY_COLUMNS).alias("city"),
        _first_coordinate(upload, LAT_COLUMNS).alias("lat"),
        _first_coordinate(upload, LON_COLUMNS).alias("lon"),
    )


def _ranked(upload: DataFrame) -> DataFrame:
    """Rows with a code and a city, numbered per code by city."""
    w = Window.partitionBy("code").orderBy(F.col("city").asc(), F.col("lat"), F.col("lon"))
    usable = resolve_airports(upload).where("code is not null and city is not null")
    return usable.withColumn("_rn", F.row_number().over(w))


def load_airports(upload: DataFrame) -> DataFrame:
    """One row per airport code; the usable row with the smallest city wins."""
    return _ranked(upload).where("_rn = 1").select(F.col("code").alias("iata"), "city", "lat", "lon")


def airport_quarantine(upload: DataFrame) -> DataFrame:
    """Upload rows the load rejects (no code, no city) or overrides (duplicate code)."""
    rows = resolve_airports(upload)
    reason = F.when(rows.code.isNull(), F.lit("no_code")).when(rows.city.isNull(), F.lit("no_city"))
    rejected = rows.withColumn("reason", reason).where("reason is not null")
    overridden = _ranked(upload).where("_rn > 1").withColumn("reason", F.lit("duplicate_code"))
    return rejected.select("code", "city", "reason").unionByName(overridden.select("code", "city", "reason"))


def expanded_distances(published: DataFrame, listed: DataFrame) -> DataFrame:
    """The published distances, unchanged, and the listed routes that they lack, marked `added`."""
    columns = ["route_code", "from_iata", "to_iata", "distance_km"]
    new = listed.select(*columns).join(published.select("route_code"), "route_code", "left_anti")
    return (published.select(*columns, F.lit(False).alias("added"))
            .unionByName(new.select(*columns[:3], F.col("distance_km").cast("decimal(8,1)").alias("distance_km"), F.lit(True).alias("added"))))


def route_distances(airports: DataFrame) -> DataFrame:
    """Every ordered pair of distinct airports with its great-circle distance.

    The output is by definition all n(n-1) pairs of a small dimension; the second
    side is broadcast after its size check, giving a nested-loop join on the
    inequality.
    """
    a = airports.select(F.col("iata").alias("from_iata"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = airports.select(F.col("iata").alias("to_iata"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    pairs = a.join(sized_broadcast(b), F.col("from_iata") != F.col("to_iata"))
    return pairs.select(
        F.concat_ws("-", "from_iata", "to_iata").alias("route_code"),
        "from_iata", "to_iata",
        distance_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("distance_km"),
    )


AIRPORT_CTES = """
airport_resolved AS (
  SELECT upper(coalesce(nullif(trim(iata), ''), nullif(trim(iata_code), ''), nullif(trim(code), ''))) AS code,
         coalesce(nullif(trim(city), ''), nullif(trim(city_name), '')) AS city,
         CAST(round(coalesce(nullif(lat, 0), nullif(latitude, 0), 0), 5) AS DECIMAL(8,5)) AS lat,
         CAST(round(coalesce(nullif(lon, 0), nullif(longitude, 0), nullif(lng, 0), 0), 5) AS DECIMAL(8,5)) AS lon
  FROM airport_list
), airport_ranked AS (
  SELECT *, CASE WHEN code IS NOT NULL AND city IS NOT NULL THEN
         row_number() OVER (PARTITION BY code, (code IS NOT NULL AND city IS NOT NULL)
                            ORDER BY city, lat, lon) END AS rn
  FROM airport_resolved
), airports AS (
  SELECT code AS iata, city, lat, lon FROM airport_ranked WHERE rn = 1
)
"""

DISTANCE_CTE = """
distances AS (
SELECT a.iata || '-' || b.iata AS route_code, a.iata AS from_iata, b.iata AS to_iata,
       CAST(round(2 * 6371 * asin(sqrt(pow(sin((radians(CAST(b.lat AS DOUBLE)) - radians(CAST(a.lat AS DOUBLE))) / 2), 2)
            + cos(radians(CAST(a.lat AS DOUBLE))) * cos(radians(CAST(b.lat AS DOUBLE)))
            * pow(sin((radians(CAST(b.lon AS DOUBLE)) - radians(CAST(a.lon AS DOUBLE))) / 2), 2))), 1) AS DECIMAL(8,1)) AS distance_km
FROM airports a JOIN airports b ON a.iata <> b.iata)
"""

AIRPORT_LOAD_SQL = "WITH " + AIRPORT_CTES + "SELECT * FROM airports"

AIRPORT_QUARANTINE_SQL = "WITH " + AIRPORT_CTES + """
SELECT code, city, CASE WHEN code IS NULL THEN 'no_code' WHEN city IS NULL THEN 'no_city'
                        ELSE 'duplicate_code' END AS reason
FROM airport_ranked WHERE rn IS NULL OR rn > 1
"""

ROUTE_DISTANCES_SQL = "WITH " + AIRPORT_CTES + ", " + DISTANCE_CTE + "SELECT * FROM distances"
