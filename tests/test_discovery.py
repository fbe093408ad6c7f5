"""Discovery: weights, top three with first-seen ties, configuration merge and review."""

import datetime as dt

from pyspark.sql import functions as F

from farelake.operators import discovery as disc
from farelake.plans.context import Inputs
from farelake.plans.discovery_run import discovery_frames

SEL = ["li", "[role=listitem]", "article", "div[data-iata]"]


def test_top_carriers_match_a_python_ranking(spark, sf01):
    frames = discovery_frames(Inputs(spark, sf01))
    cards = [r.asDict() for r in frames.cards.collect()]
    per: dict = {}
    for c in cards:
        k = (c["route_code"], c["airline"])
        seen = (c["lead"], c["fetched_at"], c["page_id"], not c["nonstop"], c["price_inr"] is None,
                c["price_inr"] or 0, SEL.index(c["selector"]), c["ordinal"], c["block_id"])
        w, first = per.get(k, (0, None))
        per[k] = (w + (2 if c["nonstop"] else 1), seen if first is None or seen < first else first)
    want = set()
    routes = {k[0] for k in per}
    for r in routes:
        ranked = sorted([(-w, f, a) for (rr, a), (w, f) in per.items() if rr == r])[:3]
        want |= {(r, i + 1, a, -nw) for i, (nw, f, a) in enumerate(ranked)}
    got = {(r.route_code, r.rank, r.airline, r.weight) for r in frames.top.collect()}
    assert got == want
    freq = {(r.route_code, r.airline): r.weight for r in frames.frequency.collect()}
    assert freq == {k: v[0] for k, v in per.items()}


CFG = ("route_code string, from_iata string, to_iata string, from_city string, to_city string, airline string, "
       "rank smallint, active boolean, created_at timestamp")
T0 = dt.datetime(2026, 1, 1)


def _config(spark):
    # made-up configuration rows
    return spark.createDataFrame([
        ("AAA-BBB", "AAA", "BBB", "Old A", "Old B", "Aerovista", 1, True, T0),
        ("AAA-BBB", "AAA", "BBB", "Old A", "Old B", "Ternway", 2, False, T0),
        ("AAA-BBB", "AAA", "BBB", "Old A", "Old B", "Peakhop", 3, True, T0),
        ("CCC-DDD", "CCC", "DDD", "C", "D", "Coralwing", 1, True, T0),
    ], CFG)


def _top(spark):
    return spark.createDataFrame([("AAA-BBB", 1, "Ternway", 9), ("AAA-BBB", 2, "Aerovista", 5),
                                  ("AAA-BBB", 3, "Zephyrion", 2)], "route_code string, rank int, airline string, "
                                                                    "weight long")


def test_upsert_rules(spark):
    airports = spark.createDataFrame([("AAA", "New A"), ("BBB", "New B")], "iata string, city string")
    run = F.lit("2026-06-01 00:00:00").cast("timestamp")
    out = {(r.route_code, r.airline): r for r in
           disc.upsert_route_carriers(_config(spark), disc.with_route_cities(_top(spark), airports), run).collect()}
    assert len(out) == 5
    t = out[("AAA-BBB", "Ternway")]
    assert (t.rank, t.active, t.from_city, t.created_at) == (1, True, "New A", T0)
    assert out[("AAA-BBB", "Peakhop")].active and out[("AAA-BBB", "Peakhop")].rank == 3
    z = out[("AAA-BBB", "Zephyrion")]
    assert (z.from_iata, z.to_iata, z.to_city, z.active, z.created_at) == ("AAA", "BBB", "New B", True,
                                                                          dt.datetime(2026, 6, 1))
    assert out[("CCC-DDD", "Coralwing")].from_city == "C"


def test_review_changes(spark):
    got = {(r.route_code, r.airline): r.change for r in disc.discovery_review(_config(spark), _top(spark)).collect()}
    assert got == {("AAA-BBB", "Aerovista"): "rank_change", ("AAA-BBB", "Ternway"): "reactivate",
                   ("AAA-BBB", "Peakhop"): "dropped", ("AAA-BBB", "Zephyrion"): "new"}


def test_dead_routes_have_no_carrier(spark, sf01):
    inp = Inputs(spark, sf01)
    frames = discovery_frames(inp)
    dead = disc.dead_routes(inp.t.searches, frames.frequency)
    assert dead.join(frames.frequency, "route_code").count() == 0
    assert dead.where("failed > searches").count() == 0
