"""Names called from SQL give the rows that the Python functions give."""

import pytest
from pyspark.sql import functions as F

from farelake.operators import analytics, views
from farelake.plans import jobs
from farelake.plans.catalogue import TOTALS


@pytest.fixture(scope="module")
def totals(spark, sf01):
    return {r.name: (r.rows, r.total) for r in jobs.sql_catalogue(spark, sf01).collect()}


@pytest.mark.parametrize("name", sorted(TOTALS))
def test_each_name_gives_its_rows(spark, sf01, totals, name):
    job, column = name.rstrip("()"), TOTALS[name]
    want = getattr(jobs, job)(spark, sf01)
    got = spark.sql(f"SELECT * FROM {name}").select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert totals[job] == (want.count(), pytest.approx(float(want.agg(F.sum(column)).first()[0])))


def test_distance_of_all_pairs(spark, sf01, totals):
    want = jobs.route_distances(spark, sf01).agg(F.count("*"), F.sum("distance_km")).first()
    assert totals["haversine_km"] == (want[0], pytest.approx(float(want[1])))
    assert spark.sql("SELECT haversine_km(1, 2, NULL, 3) AS km").first().km is None


def test_a_question_with_its_parameters(spark, sf01, totals):
    history = jobs.observation_append(spark, sf01)
    route = history.agg(F.min("route_code")).first()[0]
    for sql, want in ((f"price_curve_route('{route}', 'AIR')", analytics.price_curve_route(history, route, "air")),
                      (f"price_curve_route(route => '{route}')", analytics.price_curve_route(history, route)),
                      (f"best_weekday('{route}')", analytics.best_weekday(history, route))):
        got = spark.sql(f"SELECT * FROM {sql}")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
    assert views.latest_prices(history).columns == spark.table("latest_prices").columns
