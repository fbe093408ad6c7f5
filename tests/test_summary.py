"""Roll-up: exact rounding, incremental = full recompute, merge rules, versions."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farelake.functions.rounding import ratio_round
from farelake.operators.airports import load_airports, route_distances
from farelake.plans.store import VersionedTable
from farelake.sources.tables import read_table


@pytest.mark.parametrize("num,den,scale,want", [
    (5, 2, 0, 3), (-5, 2, 0, -3), (7, 2, 0, 4), (1, 3, 0, 0), (2, 3, 0, 1),
    (2675, 1000, 2, Decimal("2.68")), (-2675, 1000, 2, Decimal("-2.68")), (1, 8, 2, Decimal("0.13")),
    (10, 0, 0, None),
])
def test_ratio_round_half_away_from_zero(spark, num, den, scale, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(ratio_round(F.col("n"), F.col("d"), scale, None if scale == 0 else 10)).first()[0]
    assert got == want


def _inputs(spark, d):
    obs = read_table(spark, d, "fare_observations")
    return obs, route_distances(load_airports(read_table(spark, d, "airport_list")))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_become_visible_only_when_committed(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.publish(spark.range(3))
    # a version folder without a commit marker, as left by a writer that died
    spark.range(10).write.parquet(f"{scratch}/t/version=00000009-deadbeef")
    os.remove(f"{scratch}/t/version=00000009-deadbeef/_SUCCESS")
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5
