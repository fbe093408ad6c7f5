"""What a fare will cost: a model learned from the price history and kept as a table.

The logarithm of a price is a sum of effects: of the distance, the route, the carrier, that carrier on that route,
the days before travel and the weekday. Each effect is the average of what the others leave unexplained, drawn
towards zero where few prices speak for it. A route without history still has its distance, and a carrier without
history its route, so every fare gets a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.dims import sized_broadcast
from farelake.plans.store import VersionedTable

TERMS = ("distance", "route", "carrier", "carrier_on_route", "lead", "weekday")
# each effect is fitted this often, as the others change it
ROUNDS = 2
# an effect counts as if this many more prices had shown none
CAUTION = 5
LONGEST_LEAD = 91
DAYS_HELD_BACK = 14
BASE = "all"


def fare_levels(fares: DataFrame, distances: DataFrame) -> DataFrame:
    """`fares` with the level of each term that they belong to, as text; null where it isn't known.

    Reads route_code, airline, travel_date and scraped_date, which are known before a fare is seen.
    """
    band = F.floor(4 * F.log2(F.greatest(F.col("distance_km").cast("double"), F.lit(1.0))))
    lead = F.greatest(F.least(F.datediff("travel_date", "scraped_date"), F.lit(LONGEST_LEAD)), F.lit(0))
    levels = {"distance": band, "route": F.col("route_code"), "carrier": F.col("airline"),
              "carrier_on_route": F.concat("route_code", F.lit(" "), "airline"), "lead": lead, "weekday": F.dayofweek("travel_date")}
    km = distances.groupBy("route_code").agg(F.max("distance_km").alias("distance_km"))
    return (fares.join(sized_broadcast(km), "route_code", "left")
            .withColumns({f"_{term}": level.cast("string") for term, level in levels.items()}).drop("distance_km"))


def _with_effects(rows: DataFrame, effects: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """`rows` beside the effects that apply to them, and their sum."""
    total = F.lit(0.0)
    for term, effect in effects.items():
        rows = rows.join(effect.select(F.col("level").alias(f"_{term}"), F.col("effect").alias(f"_{term}_effect")), f"_{term}", "left")
        total = total + F.coalesce(f"_{term}_effect", F.lit(0.0))
    return rows, total


class FareModel:
    """A model as the current version of a table: term, level, effect, prices."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def learn(self, history: DataFrame, distances: DataFrame, work: str) -> None:
        """Fits the model to all of `history` and publishes it. `work` is a folder for tables in between.

        Prices are first added up per combination of levels; the fit reads only these sums.
        """
        spark, keys = history.sparkSession, [f"_{term}" for term in TERMS]
        fare_levels(history, distances).groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum(F.log("price_inr")).alias("logs")).write.parquet(f"{work}/sums")
        sums = spark.read.parquet(f"{work}/sums")
        whole = sums.agg(F.sum("n").alias("n"), (F.sum("logs") / F.sum("n")).alias("mean")).first()
        mean, effects = whole["mean"] or 0.0, {}
        for turn in range(ROUNDS):
            for term in TERMS:
                rows, others = _with_effects(sums, {t: e for t, e in effects.items() if t != term})
                left = F.sum(F.col("logs") - F.col("n") * (F.lit(mean) + others))
                path = f"{work}/{turn}/{term}"
                (rows.filter(f"_{term} is not null").groupBy(F.col(f"_{term}").alias("level"))
                 .agg((left / (F.sum("n") + CAUTION)).alias("effect"), F.sum("n").alias("prices")).write.parquet(path))
                effects[term] = sized_broadcast(spark.read.parquet(path))
        model = spark.createDataFrame([(BASE, BASE, float(mean), whole["n"] or 0)], "term string, level string, effect double, prices long")
        for term, effect in effects.items():
            model = model.unionByName(effect.select(F.lit(term).alias("term"), "level", "effect", "prices"))
        self.table.publish(model)

    def forecast(self, fares: DataFrame, distances: DataFrame) -> DataFrame:
        """`fares` with predicted_price, always above 0. They need no price."""
        model = self.table.read()
        effects = {term: sized_broadcast(model.filter(F.col("term") == term)) for term in TERMS}
        rows, total = _with_effects(fare_levels(fares, distances), effects)
        mean = model.filter(F.col("term") == BASE).first()["effect"]
        return rows.select(*[F.col(f"`{c}`") for c in fares.columns], F.exp(F.lit(mean) + total).alias("predicted_price"))


def default_cutoff(history: DataFrame) -> dt.date | None:
    """The last scrape day but two weeks."""
    last = history.agg(F.max("scraped_date")).first()[0]
    return last and last - dt.timedelta(days=DAYS_HELD_BACK)
