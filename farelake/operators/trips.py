"""Trips put together from one-way fares: returns, and changes made on one's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.cardtext import TIME
from farelake.operators.views import LATEST_PRICES_SQL

MAX_NIGHTS = 14


def cheapest_round_trip(legs: DataFrame, max_nights: int = MAX_NIGHTS) -> DataFrame:
    """For each route and outbound day, the cheapest pair of legs 1 to `max_nights` nights apart.

    Of a day's legs only the cheapest (then the smallest airline) can be in the answer, so one leg for each
    route and day remains before returns are matched by their possible outbound days.
    """
    best = (legs.where("price_inr is not null").groupBy("from_iata", "to_iata", "travel_date")
            .agg(F.min(F.struct("price_inr", "airline")).alias("leg")))
    back = best.select(F.col("to_iata").alias("from_iata"), F.col("from_iata").alias("to_iata"),
                       F.col("travel_date").alias("return_date"), F.col("leg").alias("back"),
                       F.explode(F.sequence(F.lit(1), F.lit(max_nights))).alias("nights"))
    back = back.withColumn("travel_date", F.date_sub("return_date", F.col("nights")))
    total = (F.col("leg.price_inr").cast("long") + F.col("back.price_inr")).alias("total_price")
    trips = best.join(back, ["from_iata", "to_iata", "travel_date"]).select(
        "from_iata", "to_iata", F.col("travel_date").alias("outbound_date"),
        F.struct(total, "return_date", F.col("leg.airline").alias("outbound_airline"),
                 F.col("back.airline").alias("return_airline"), F.col("leg.price_inr").alias("outbound_price"),
                 F.col("back.price_inr").alias("return_price"), "nights").alias("trip"))
    return (trips.groupBy("from_iata", "to_iata", "outbound_date").agg(F.min("trip").alias("trip"))
            .select("from_iata", "to_iata", "outbound_date", "trip.return_date", "trip.nights", "trip.outbound_airline",
                    "trip.return_airline", "trip.outbound_price", "trip.return_price", "trip.total_price"))


MIN_TRANSFER = 120  # minutes


def minute_of_day(time: Column) -> Column:
    """Minutes after midnight of a text that is one clock time such as `6:05 AM`; null for any other."""
    parts = [F.regexp_extract(time, r"(?U)\A(\d{1,2}):(\d{2})\s?([AP]M)\z", i) for i in (1, 2, 3)]
    hour, minute = (part.try_cast("int") for part in parts[:2])
    valid = time.rlike(TIME) & hour.between(1, 12) & (minute < 60)
    return F.when(valid, hour % 12 * 60 + minute + F.when(parts[2] == "PM", 720).otherwise(0))


def _useful(legs: DataFrame, by: Column) -> DataFrame:
    """Without the legs that another one of their airports and day beats in both price and time.

    `by` orders legs from the best time to the worst.
    """
    offer = F.struct("price_inr", "obs_id")
    better = Window.partitionBy("from_iata", "to_iata", "travel_date").orderBy(by, "price_inr", "obs_id").rowsBetween(Window.unboundedPreceding, -1)
    return legs.withColumn("_best", F.min(offer).over(better)).where(F.col("_best").isNull() | (offer < F.col("_best"))).drop("_best")


def self_transfer_trips(fares: DataFrame, min_transfer: int = MIN_TRANSFER) -> DataFrame:
    """Per pair of airports and day, the cheapest two flights with a change of at least `min_transfer` minutes.

    through_price is the cheapest fare sold for the whole way that day. Times are those of one time zone. Only
    legs that are the cheapest for their time can be in an answer, so few of them meet at an airport.
    """
    start = minute_of_day(F.col("departure_time"))
    legs = (fares.withColumn("start", start).where("start is not null and duration_minutes is not null and price_inr is not null")
            .withColumn("end", F.col("start").cast("long") + F.col("duration_minutes"))
            .select("from_iata", "to_iata", "travel_date", "start", "end", "price_inr", "obs_id", "airline"))
    first = _useful(legs, F.col("end").asc()).select("from_iata", F.col("to_iata").alias("via_iata"), "travel_date", "end",
                                                     *[F.col(c).alias(f"first_{c}") for c in ("obs_id", "airline", "price_inr")])
    second = _useful(legs, F.col("start").desc()).select(F.col("from_iata").alias("via_iata"), "to_iata", "travel_date", "start",
                                                         *[F.col(c).alias(f"second_{c}") for c in ("obs_id", "airline", "price_inr")])
    met = first.join(second, ["via_iata", "travel_date"]).where(
        (F.col("start") >= F.col("end") + min_transfer) & (F.col("from_iata") != F.col("to_iata"))
        & (F.col("from_iata") != F.col("via_iata")) & (F.col("via_iata") != F.col("to_iata")))
    key = ["from_iata", "to_iata", "travel_date"]
    total = (F.col("first_price_inr").cast("long") + F.col("second_price_inr")).alias("total_price")
    best = met.groupBy(*key).agg(F.min(F.struct(total, "first_obs_id", "second_obs_id", "via_iata", "first_airline", "second_airline")).alias("trip"))
    through = fares.groupBy(*key).agg(F.min("price_inr").alias("through_price"))
    return best.join(through, key, "left").select(*key, "trip.via_iata", "trip.first_obs_id", "trip.second_obs_id", "trip.first_airline",
                                                  "trip.second_airline", "trip.total_price", "through_price")


SELF_TRANSFER_TRIPS_SQL = rf"""
WITH fares AS ({LATEST_PRICES_SQL}),
timed AS (
  SELECT *, regexp_extract(departure_time, '^([0-9]{{1,2}}):([0-9]{{2}})[\s\x{{202F}}\x{{A0}}]?([AP]M)$', ['h', 'm', 'half']) AS t FROM fares),
legs AS (
  SELECT *, CAST(t.h AS INT) % 12 * 60 + CAST(t.m AS INT) + CASE WHEN t.half = 'PM' THEN 720 ELSE 0 END AS start FROM timed
  WHERE t.h <> '' AND CAST(nullif(t.h, '') AS INT) BETWEEN 1 AND 12 AND CAST(nullif(t.m, '') AS INT) < 60 AND duration_minutes IS NOT NULL),
through AS (SELECT from_iata, to_iata, travel_date, min(price_inr) AS through_price FROM fares GROUP BY ALL)
SELECT a.from_iata, b.to_iata, a.travel_date, a.to_iata AS via_iata, a.obs_id AS first_obs_id, b.obs_id AS second_obs_id,
       a.airline AS first_airline, b.airline AS second_airline, CAST(a.price_inr AS BIGINT) + b.price_inr AS total_price, through_price
FROM legs a JOIN legs b ON b.from_iata = a.to_iata AND b.travel_date = a.travel_date
  AND b.start >= a.start + a.duration_minutes + {MIN_TRANSFER}
  AND a.from_iata <> b.to_iata AND a.from_iata <> a.to_iata AND b.from_iata <> b.to_iata
LEFT JOIN through t ON t.from_iata = a.from_iata AND t.to_iata = b.to_iata AND t.travel_date = a.travel_date
QUALIFY row_number() OVER (PARTITION BY a.from_iata, b.to_iata, a.travel_date ORDER BY total_price, first_obs_id, second_obs_id) = 1
"""

CHEAPEST_ROUND_TRIP_SQL = f"""
WITH legs AS ({LATEST_PRICES_SQL})
SELECT o.from_iata, o.to_iata, o.travel_date AS outbound_date, r.travel_date AS return_date,
       CAST(r.travel_date - o.travel_date AS INT) AS nights, o.airline AS outbound_airline,
       r.airline AS return_airline, o.price_inr AS outbound_price, r.price_inr AS return_price,
       CAST(o.price_inr AS BIGINT) + r.price_inr AS total_price
FROM legs o JOIN legs r ON r.from_iata = o.to_iata AND r.to_iata = o.from_iata
 AND r.travel_date - o.travel_date BETWEEN 1 AND {MAX_NIGHTS}
QUALIFY row_number() OVER (PARTITION BY o.from_iata, o.to_iata, o.travel_date
  ORDER BY total_price, return_date, outbound_airline, return_airline, outbound_price) = 1
"""
