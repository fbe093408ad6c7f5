"""Finds the known airport behind an upload without a code, and the usual name behind each spelling of a city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import haversine_km
from farelake.operators.airports import AIRPORT_CTES, resolve_airports

# the same name this near is the same airport; at the same spot the name doesn't matter
NEAR_KM, SAME_SPOT_KM = 10, 1
# names may differ in one letter if both have this many; longer ones than the maximum must be equal
MIN_FUZZY, MAX_FUZZY = 5, 60
# in order of trust
RULES = ("code", "name_and_place", "place", "name")
UPLOAD = ["code", "city", "lat", "lon"]


def folded(city: Column) -> Column:
    """A name in small letters without blanks and punctuation; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(city), r"[^\p{L}\p{N}]", ""), F.lit(""))


def alike(a: Column, b: Column) -> Column:
    """Whether two folded names are equal or, if neither is short or very long, one letter apart."""
    fuzzy = (F.least(F.length(a), F.length(b)) >= MIN_FUZZY) & (F.greatest(F.length(a), F.length(b)) <= MAX_FUZZY)
    return (a == b) | (fuzzy & (F.levenshtein(a, b) <= 1))


def _with_blocks(rows: DataFrame, name: str) -> DataFrame:
    """A row for the name and for each way to leave out one letter; names one letter apart share one of them."""
    size = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    blocks = F.when(size.between(MIN_FUZZY, MAX_FUZZY), F.concat(F.array(name), shorter)).otherwise(F.array(name))
    return rows.where(F.col(name).isNotNull()).withColumn("_block", F.explode(F.array_distinct(blocks)))


def city_names(airports: DataFrame, *tables: DataFrame) -> DataFrame:
    """Every name that the airports and the routes of `tables` give a code's city, with its number of rows."""
    ends = F.inline(F.array(*[F.struct(F.col(f"{e}_iata").alias("iata"), F.col(f"{e}_city").alias("city")) for e in ("from", "to")]))
    counted = [t.select(ends).groupBy("iata", "city").count() for t in tables]
    named = reduce(DataFrame.unionByName, [airports.groupBy("iata", "city").count(), *counted])
    return named.where("iata is not null and city is not null").groupBy("iata", "city").agg(F.sum("count").alias("rows"))


def usual_names(names: DataFrame) -> DataFrame:
    """The name that most rows give each code's city; of equally frequent ones, the smallest."""
    return names.groupBy("iata").agg(F.min(F.struct(-F.col("rows"), "city"))["city"].alias("known_city"))


def _km(known: str, row: str) -> Column:
    """The distance between two places, null where a coordinate is missing; 0 stands for a missing one."""
    ends = [F.nullif(F.col(f"{side}{axis}"), F.lit(0).cast("decimal(8,5)")) for side in (known, row) for axis in ("lat", "lon")]
    return F.when(~reduce(Column.__or__, [e.isNull() for e in ends]), haversine_km(*ends))


def match_uploads(upload: DataFrame, airports: DataFrame, names: DataFrame) -> DataFrame:
    """The airport behind each upload row that lacks its code or city.

    `code`: the code is known. `name_and_place`: an airport within 10 km has this city's name, give or take a letter.
    `place`: one lies within 1 km. `name`: one has the name, and a side has no place to compare. The most trusted rule that
    finds an airport decides; if it finds several, or none does, the row has no `iata`. Equal rows are counted in `rows`.
    """
    rows = resolve_airports(upload).where("code is null or city is null").groupBy(*UPLOAD).agg(F.count("*").alias("rows"))
    rows = rows.withColumn("_name", folded(F.col("city")))
    placed = (usual_names(names).select("iata").join(airports.select("iata", "lat", "lon"), "iata", "left")
              .withColumnsRenamed({"lat": "_lat", "lon": "_lon"}))
    open_rows, out = rows.where("code is null"), [*UPLOAD, "rows", "iata", "rule"]

    by_code = rows.join(placed, F.col("code") == F.col("iata")).withColumn("rule", F.lit(RULES.index("code")))
    known = names.select("iata", folded(F.col("city")).alias("_known")).distinct().join(placed, "iata")
    km = _km("_", "")
    by_name = (_with_blocks(open_rows, "_name").join(_with_blocks(known, "_known"), "_block").where(alike(F.col("_name"), F.col("_known")))
               .withColumn("rule", F.when(km <= NEAR_KM, RULES.index("name_and_place")).when(km.isNull(), RULES.index("name")))
               .where("rule is not null"))
    # a tenth of a degree of latitude is 11 km, so places that near lie in the same or a neighbouring band
    band = F.floor(F.col("lat") * 10)
    by_place = (open_rows.withColumn("_band", F.explode(F.array(band - 1, band, band + 1)))
                .join(placed.withColumn("_band", F.floor(F.col("_lat") * 10)), "_band").where(km <= SAME_SPOT_KM)
                .withColumn("rule", F.lit(RULES.index("place"))))
    none = rows.withColumns({"iata": F.lit(None).cast("string"), "rule": F.lit(len(RULES))})
    found = reduce(DataFrame.unionByName, [df.select(*out) for df in (by_code, by_name, by_place, none)]).distinct()
    best = (found.groupBy(*UPLOAD, "rows", "rule").agg(F.count("iata").alias("airports"), F.min("iata").alias("iata"))
            .groupBy(*UPLOAD, "rows").agg(F.min(F.struct("rule", "airports", "iata")).alias("best")))
    single = F.col("best.airports") == 1
    return best.select(*UPLOAD, "rows", F.when(single, F.col("best.iata")).alias("iata"),
                       F.when(single, F.element_at(F.array(*map(F.lit, RULES)), F.col("best.rule") + 1)).alias("rule"),
                       F.col("best.airports").alias("airports"))


def match_spellings(names: DataFrame) -> DataFrame:
    """Each name of a code's city that isn't the usual one; without an `iata` where it is no spelling of that name."""
    other = names.join(usual_names(names), "iata").where("city != known_city")
    same = F.coalesce(alike(folded(F.col("city")), folded(F.col("known_city"))), F.lit(False))
    return other.select(F.col("iata").alias("code"), "city", "rows", F.when(same, F.col("iata")).alias("iata"),
                        F.when(same, "spelling").alias("rule"), F.lit(1).cast("long").alias("airports"))


def match_airports(upload: DataFrame, airports: DataFrame, *tables: DataFrame) -> DataFrame:
    """Uploads without a code or city, and unusual city names, with the known airport and its city's usual name.

    Rows without an `iata` stay unclear: `airports` tells how many would fit equally well.
    """
    names = city_names(airports, *tables)
    columns = ["kind", *UPLOAD, "rows", "iata", "rule", "airports"]
    found = (match_uploads(upload, airports, names).withColumn("kind", F.lit("upload")).select(*columns)
             .unionByName(match_spellings(names).withColumn("kind", F.lit("spelling")), allowMissingColumns=True).select(*columns))
    return found.join(usual_names(names), "iata", "left").select(*columns[:-2], "known_city", "rule", "airports")


AIRPORT_MATCH_SQL = "WITH " + AIRPORT_CTES + r""", named AS (
  SELECT iata, city FROM airports
  UNION ALL SELECT unnest([from_iata, to_iata]), unnest([from_city, to_city]) FROM fare_observations
  UNION ALL SELECT unnest([from_iata, to_iata]), unnest([from_city, to_city]) FROM route_carriers
  UNION ALL SELECT unnest([from_iata, to_iata]), unnest([from_city, to_city]) FROM route_summary_prev
), names AS (
  SELECT iata, city, count(*) AS rows, nullif(regexp_replace(lower(city), '[^\p{L}\p{N}]', '', 'g'), '') AS name
  FROM named WHERE iata IS NOT NULL AND city IS NOT NULL GROUP BY iata, city
), usual AS (
  SELECT iata, city AS known_city, name AS known_name FROM names QUALIFY row_number() OVER (PARTITION BY iata ORDER BY rows DESC, city) = 1
), uploads AS (
  SELECT code, city, lat, lon, count(*) AS rows, nullif(regexp_replace(lower(city), '[^\p{L}\p{N}]', '', 'g'), '') AS name
  FROM airport_resolved WHERE code IS NULL OR city IS NULL GROUP BY ALL
), pairs AS (
  SELECT u.*, n.iata, n.name AS other,
         CASE WHEN u.lat != 0 AND u.lon != 0 AND a.lat != 0 AND a.lon != 0 THEN
              2 * 6371 * asin(sqrt(pow(sin(radians(CAST(a.lat - u.lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(u.lat AS DOUBLE)))
              * cos(radians(CAST(a.lat AS DOUBLE))) * pow(sin(radians(CAST(a.lon - u.lon AS DOUBLE)) / 2), 2))) END AS km
  FROM uploads u, names n LEFT JOIN airports a ON a.iata = n.iata
), ruled AS (
  SELECT *, name = other OR (least(length(name), length(other)) >= 5 AND greatest(length(name), length(other)) <= 60
                             AND levenshtein(name, other) <= 1) AS alike,
         CASE WHEN code IS NOT NULL THEN CASE WHEN code = iata THEN 1 END
              WHEN alike AND km <= 10 THEN 2 WHEN km <= 1 THEN 3 WHEN alike AND km IS NULL THEN 4 END AS rule
  FROM pairs
), best AS (
  SELECT code, city, lat, lon, rows, rule, count(DISTINCT iata) AS airports, min(iata) AS iata FROM ruled WHERE rule IS NOT NULL
  GROUP BY code, city, lat, lon, rows, rule
  QUALIFY row_number() OVER (PARTITION BY code, city, lat, lon ORDER BY rule) = 1
), matched AS (
  SELECT 'upload' AS kind, u.code, u.city, u.lat, u.lon, u.rows, CASE WHEN airports = 1 THEN iata END AS iata,
         CASE WHEN airports = 1 THEN ['code', 'name_and_place', 'place', 'name'][rule] END AS rule, coalesce(airports, 0) AS airports
  FROM uploads u LEFT JOIN best b ON (u.code, u.city, u.lat, u.lon) IS NOT DISTINCT FROM (b.code, b.city, b.lat, b.lon)
  UNION ALL
  SELECT 'spelling', iata, city, NULL, NULL, rows, CASE WHEN same THEN iata END, CASE WHEN same THEN 'spelling' END, 1
  FROM (SELECT *, coalesce(name = known_name OR (least(length(name), length(known_name)) >= 5 AND greatest(length(name), length(known_name)) <= 60
                           AND levenshtein(name, known_name) <= 1), false) AS same
        FROM names JOIN usual USING (iata) WHERE city != known_city)
)
SELECT kind, code, city, lat, lon, rows, iata, known_city, rule, airports FROM matched LEFT JOIN usual USING (iata)
"""
