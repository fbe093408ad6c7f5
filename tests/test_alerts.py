"""Price alerts: the same for any split into micro-batches and any restarts, and equal to a plain loop."""

import pytest

from farelake.operators.history import FIRST_WINS_ORDER, history_of
from farelake.plans import jobs
from farelake.sources.tables import read_table
from farelake.streaming.alerts import LowPrices
from test_history import COLS, row


def plain_alerts(observations):
    """obs_id and previous low of each alert, row by row."""
    order = {r.obs_id: tuple(r) for r in observations.select("obs_id", *FIRST_WINS_ORDER).collect()}
    kept = sorted(history_of(observations).collect(), key=lambda r: order[r.obs_id][1:])
    lows, alerts = {}, {}
    for r in kept:
        trip = r.route_code, r.travel_date
        if r.price_inr < lows.get(trip, 0):
            alerts[r.obs_id] = lows[trip]
        lows[trip] = min(r.price_inr, lows.get(trip, r.price_inr))
    return alerts


def read(spark, folder):
    rows = spark.read.parquet(f"{folder}/alerts").collect()
    assert len({r.obs_id for r in rows}) == len(rows)
    return {r.obs_id: r.previous_low for r in rows}


def test_registered_alerts(spark, sf001):
    got = {r.obs_id: r.previous_low for r in jobs.new_low_alerts(spark, sf001).collect()}
    assert got == plain_alerts(read_table(spark, sf001, "fare_observations"))


def test_a_repeated_micro_batch_changes_nothing(spark, scratch, monkeypatch):
    """Also after an attempt that broke off before the lowest prices were kept."""
    first, second = (spark.createDataFrame(rows, COLS) for rows in (
        [row(1, price=5000, ingested=(2, 1))], [row(2, airline="Low", price=4000, ingested=(3, 1)), row(3, airline="Lower", price=3000, ingested=(3, 2))]))
    prices = LowPrices(spark, f"{scratch}/alerts", f"{scratch}/state")
    prices.add(first, 0)
    write = LowPrices._write

    def broken(table, rows):
        if table is prices.lows:
            raise RuntimeError("disk is full")
        write(table, rows)

    with monkeypatch.context() as patch:
        patch.setattr(LowPrices, "_write", staticmethod(broken))
        with pytest.raises(RuntimeError, match="full"):
            prices.add(second, 1)
    for _ in range(2):
        prices.add(second, 1)
        assert read(spark, scratch) == {2: 5000, 3: 4000}


def test_stored_rows_join_the_new_ones_in_the_same_windows(spark, scratch, monkeypatch):
    """Made-up fares without a route: a missing value is a key like any other, also in what is stored."""
    plans, write = [], LowPrices._write

    def seen(table, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(table, rows)

    monkeypatch.setattr(LowPrices, "_write", staticmethod(seen))
    prices = LowPrices(spark, f"{scratch}/alerts", f"{scratch}/state")
    for batch, (obs_id, airline, price) in enumerate([(1, "X", 5000), (2, "X", 100), (3, None, 4000), (4, None, 50), (5, "Y", 4000), (6, "Z", 3999)]):
        fare = row(obs_id, airline=airline, price=price, ingested=(2 + batch, 1))
        prices.add(spark.createDataFrame([(fare[0], None, *fare[2:])], COLS), batch)
    assert read(spark, scratch) == {3: 5000, 6: 4000}  # 2 and 4 repeat a snapshot
    assert plans and not any("Join" in plan for plan in plans)
