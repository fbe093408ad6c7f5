"""Discovery: which carriers serve a route, and the configuration merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.cards import selector_priority
from farelake.operators.coverage import search_lead

TOP_N = 3


def discovery_cards(parsed_discovery: DataFrame, searches: DataFrame) -> DataFrame:
    """Discovery-parsed cards joined to their discovery search."""
    s = search_lead(searches.where(F.col("purpose") == "discovery")).select(
        "page_id", "route_code", "fetched_at", "lead", "http_status")
    return parsed_discovery.join(s, "page_id")


def carrier_frequency(cards: DataFrame) -> DataFrame:
    return cards.groupBy("route_code", "airline").agg(
        F.sum(F.when(F.col("nonstop"), 2).otherwise(1)).cast("bigint").alias("weight"),
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("nonstop"), 1)).alias("nonstop_cards"))


def top_carriers(cards: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per route the `n` heaviest carriers; ties to the carrier seen first.

    First sight orders pages by (lead, fetch time, page) and cards within a page
    by (nonstop first, price with nulls last, selector, ordinal, block).
    """
    seen = F.struct(F.col("lead"), F.col("fetched_at"), F.col("page_id"), (~F.col("nonstop")).alias("ns"),
                    F.col("price_inr").isNull().alias("pn"), F.col("price_inr"), F.col("_prio"),
                    F.col("ordinal"), F.col("block_id"))
    per = (cards.withColumn("_prio", selector_priority())
           .groupBy("route_code", "airline").agg(
               F.sum(F.when(F.col("nonstop"), 2).otherwise(1)).cast("bigint").alias("weight"),
               F.min(seen).alias("_first")))
    w = Window.partitionBy("route_code").orderBy(F.col("weight").desc(), F.col("_first").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("route_code", "rank", "airline", "weight"))


def dead_routes(searches: DataFrame, frequency: DataFrame) -> DataFrame:
    disc = searches.where(F.col("purpose") == "discovery").groupBy("route_code").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), 1)).alias("failed"))
    return disc.join(frequency.select("route_code").distinct(), "route_code", "left_anti")


CONFIG_COLUMNS = ["route_code", "from_iata", "to_iata", "from_city", "to_city", "airline", "rank", "active",
                  "created_at"]


def with_route_cities(top: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds from/to codes split from route_code and their cities."""
    codes = (top.withColumn("from_iata", F.split_part("route_code", F.lit("-"), F.lit(1)))
             .withColumn("to_iata", F.split_part("route_code", F.lit("-"), F.lit(2))))
    a_from = airports.select(F.col("iata").alias("from_iata"), F.col("city").alias("from_city"))
    a_to = airports.select(F.col("iata").alias("to_iata"), F.col("city").alias("to_city"))
    return codes.join(a_from, "from_iata", "left").join(a_to, "to_iata", "left")


def upsert_route_carriers(target: DataFrame, source: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Merge source (route_code, airline, rank, from/to codes and cities) into the configuration.

    Matched rows take rank and cities from the source and become active, keeping
    created_at; new rows are inserted active at `run_time`; other rows stay.
    """
    run_time = run_time if run_time is not None else F.current_timestamp()
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in CONFIG_COLUMNS])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in
                        ["route_code", "airline", "rank", "from_iata", "to_iata", "from_city", "to_city"]])
    j = t.join(s, (F.col("t_route_code") == F.col("s_route_code")) & (F.col("t_airline") == F.col("s_airline")),
               "full_outer")
    in_t, in_s = F.col("t_route_code").isNotNull(), F.col("s_route_code").isNotNull()

    def pick(c, source_wins):
        if source_wins:
            return F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        return F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))

    return j.select(
        pick("route_code", False).alias("route_code"),
        pick("from_iata", False).alias("from_iata"),
        pick("to_iata", False).alias("to_iata"),
        pick("from_city", True).alias("from_city"),
        pick("to_city", True).alias("to_city"),
        pick("airline", False).alias("airline"),
        pick("rank", True).cast("smallint").alias("rank"),
        F.when(in_s, F.lit(True)).otherwise(F.col("t_active")).alias("active"),
        F.when(in_t, F.col("t_created_at")).otherwise(run_time).alias("created_at"),
    )


def discovery_review(config_rows: DataFrame, top: DataFrame) -> DataFrame:
    routes = top.select("route_code").distinct()
    cfg = config_rows.join(routes, "route_code", "left_semi").select(
        "route_code", "airline", F.col("rank").alias("config_rank"), F.col("active").alias("config_active"))
    d = top.select("route_code", "airline", F.col("rank").alias("discovery_rank"))
    j = cfg.join(d, ["route_code", "airline"], "full_outer")
    in_cfg, in_top = F.col("config_active").isNotNull(), F.col("discovery_rank").isNotNull()
    change = (F.when(~in_cfg, F.lit("new"))
              .when(~F.col("config_active") & in_top, F.lit("reactivate"))
              .when(F.col("config_active") & in_top & (F.col("config_rank") != F.col("discovery_rank")),
                    F.lit("rank_change"))
              .when(F.col("config_active") & in_top, F.lit("same"))
              .when(F.col("config_active") & ~in_top, F.lit("dropped"))
              .otherwise(F.lit("inactive")))
    return j.select("route_code", "airline", F.col("config_rank").cast("smallint").alias("config_rank"),
                    "config_active", F.col("discovery_rank").cast("int").alias("discovery_rank"),
                    change.alias("change"))
