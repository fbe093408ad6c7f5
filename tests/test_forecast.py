"""Forecast fares: better than a plain average, blind to what comes later, and never missing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.plans.forecast import FareModel
from farelake.plans import jobs
from farelake.plans.context import Inputs
from farelake.plans.store import VersionedTable


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_error_against_the_plain_average(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    history = Inputs(spark, folder).history
    found = jobs.fare_forecast(spark, folder).persist()
    first = found.agg(F.min("scraped_date")).first()[0]
    known = history.where(F.col("scraped_date") < first)
    assert known.agg(F.max("scraped_date")).first()[0] == history.agg(F.max("scraped_date")).first()[0] - dt.timedelta(days=14)
    pair = known.groupBy("route_code", "airline").agg(F.avg("price_inr").alias("usual"))
    everything = known.agg(F.avg("price_inr")).first()[0]
    errors = found.join(pair, ["route_code", "airline"], "left").agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted_price") > 0).alias("given"),
        F.avg(F.abs(F.col("predicted_price") - F.col("price_inr"))).alias("model"),
        F.avg(F.abs(F.coalesce("usual", F.lit(everything)) - F.col("price_inr"))).alias("plain")).first()
    assert errors.n == errors.given == history.where(F.col("scraped_date") >= first).count()
    assert errors.model <= 0.9 * errors.plain


@pytest.fixture(scope="module")
def model(spark, sf01, tmp_path_factory):
    inp, work = Inputs(spark, sf01), str(tmp_path_factory.mktemp("model"))
    FareModel(VersionedTable(spark, f"{work}/model")).learn(inp.history, inp.distances, f"{work}/fit")
    return VersionedTable(spark, f"{work}/model"), inp


def test_a_stored_model_forecasts_fares_not_yet_seen(spark, model):
    table, inp = model
    some, other = [r.route_code for r in inp.distances.orderBy("route_code").limit(2).collect()]
    day = dt.date(2026, 7, 1)
    asked = [(some, "Skylark Air", 30), (some, "Skylark Air", 0), (other, "New Air", 400), ("XXX-YYY", None, -3), (None, None, None)]
    fares = spark.createDataFrame([(r, a, lead is not None and day + dt.timedelta(days=lead) or None, day, 1) for r, a, lead in asked],
                                  "route_code string, airline string, travel_date date, scraped_date date, level int")
    found = FareModel(table).forecast(fares, inp.distances)
    assert found.columns == [*fares.columns, "predicted_price"]
    price = {(r.route_code, r.airline, r.travel_date): r.predicted_price for r in found.collect()}
    assert len(price) == 5 and all(p > 0 for p in price.values())
    assert price[some, "Skylark Air", day] > price[some, "Skylark Air", day + dt.timedelta(days=30)]  # late bookings cost more


def test_nothing_is_learned_without_history(spark, model, scratch):
    _, inp = model
    empty = FareModel(VersionedTable(spark, f"{scratch}/model"))
    empty.learn(inp.history.limit(0), inp.distances, f"{scratch}/fit")
    assert empty.forecast(inp.history.limit(3), inp.distances).where("predicted_price > 0").count() == 3
