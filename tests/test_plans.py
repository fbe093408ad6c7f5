"""Physical plans: the shapes that keep the jobs cheap at scale."""

from farelake.operators import analytics, views
from farelake.plans.context import Inputs


def plan(df) -> str:
    """The executed plan after adaptive re-planning (its final plan only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_latest_prices_limits_each_key_before_the_shuffle(spark, sf001):
    p = plan(views.latest_prices(Inputs(spark, sf001).history))
    assert "WindowGroupLimit" in p


def test_history_scan_prunes_columns(spark, sf001):
    df = analytics.co2_by_airline(Inputs(spark, sf001).history)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in p and "departure_time" not in p.split("ReadSchema")[1].split("\n")[0]


def test_price_curves_aggregate_instead_of_window(spark, sf001):
    p = plan(views.price_curves(Inputs(spark, sf001).history))
    assert "HashAggregate" in p


def test_coverage_counts_without_listing_expected_rows(spark, sf001):
    from farelake.operators import coverage
    inp = Inputs(spark, sf001)
    p = plan(coverage.coverage_by_tier(inp.config, inp.history, inp.calendar_days))
    # no join on the observation key: the history is aggregated by (route, tier) and
    # meets the per-route expected counts only after that
    assert "FullOuter" not in p
    assert not any("Join" in line and "travel_date" in line for line in p.splitlines())


def test_spike_alert_reads_the_history_once_without_a_window(spark, sf001):
    # one history pass (its own first-wins step excepted) and no join of two passes
    p = plan(analytics.spike_alert(Inputs(spark, sf001).history))
    assert p.count("Scan parquet") == 1 and "SortMergeJoin" not in p and "BroadcastHashJoin" not in p
