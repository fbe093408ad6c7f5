"""When to book: best lead per route and airline, ties and exact rounding."""

from decimal import Decimal

from farelake.operators.analytics import best_booking_lead


def test_best_lead_ties_to_earlier_booking(spark):
    # made-up history rows: (route, airline, days before travel, price)
    rows = [
        ("AAA-BBB", "Aerovista", 10, 100), ("AAA-BBB", "Aerovista", 10, 200),  # lead 10 averages 150
        ("AAA-BBB", "Aerovista", 20, 150),                                      # lead 20 ties at 150
        ("AAA-BBB", "Aerovista", 5, 300),
        ("AAA-BBB", "Ternway", 7, 99),                                          # one lead only
    ]
    hist = spark.createDataFrame(rows, "route_code string, airline string, days_before_travel int, price_inr int")
    got = {r.airline: r for r in best_booking_lead(hist).collect()}
    a = got["Aerovista"]
    # overall 750 / 4 = 187.5 rounds away from zero; saving (187.5 - 150) / 187.5 = 20 %
    assert (a.best_lead, a.best_avg_price, a.best_observations, a.avg_price, a.saving_pct, a.leads_observed) == \
        (20, 150, 1, 188, Decimal("20.0"), 3)
    t = got["Ternway"]
    assert (t.best_lead, t.best_avg_price, t.avg_price, t.saving_pct, t.leads_observed) == (7, 99, 99, Decimal("0.0"), 1)
