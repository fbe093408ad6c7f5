"""From landed text blocks to parsed flight cards.

Steps, each a Column-level transformation:
  dedup   one block per (page, 120-character prefix), best selector first
  screen  the first failed validity rule, or null for a flight card
  parse   typed fields of every valid card
The carrier list is turned into an expression once (see functions.carriers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import cardtext as ct
from farelake.functions.carriers import canonical_carrier, card_carrier

# selector kinds in priority order (1 = preferred)
SELECTORS = ("li", "[role=listitem]", "article", "div[data-iata]")
PREFIX_CHARS = 120


def selector_priority(col="selector"):
    expr = F.lit(len(SELECTORS) + 1)
    for i, sel in reversed(list(enumerate(SELECTORS, start=1))):
        expr = F.when(F.col(col) == sel, F.lit(i)).otherwise(expr)
    return expr


def dedup_blocks(card_blocks: DataFrame) -> DataFrame:
    """One kept block per (page, text prefix), with its trimmed text.

    The window key is (page, prefix), so groups are small; copies of a block
    share page and prefix and collapse in the same step.
    """
    trimmed = (card_blocks
               .select("block_id", "page_id", "selector", "ordinal", ct.strip_text(F.col("text")).alias("text"))
               .where(F.col("text").isNotNull() & (F.col("text") != ""))
               .withColumn("prio", selector_priority()))
    w = Window.partitionBy("page_id", F.substring("text", 1, PREFIX_CHARS)).orderBy("prio", "ordinal", "block_id")
    return (trimmed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("block_id", "page_id", "selector", "ordinal", "text"))


def with_card_fields(blocks: DataFrame, carrier_list: list[str]) -> DataFrame:
    """Adds _times, airline and reason (first failed rule, null when valid)."""
    t = F.col("text")
    df = blocks.withColumn("_times", ct.times(t))
    df = df.withColumn("airline", card_carrier(t, F.get(F.col("_times"), 0), carrier_list))
    reason = (F.when(F.size("_times") < 2, F.lit("times"))
              .when(~t.rlike(ct.PRICE), F.lit("price"))
              .when(~t.rlike(ct.DURATION), F.lit("duration"))
              .when(t.rlike(ct.OVERNIGHT), F.lit("overnight"))
              .when(t.rlike(ct.ROUND_TRIP), F.lit("round_trip"))
              .when(~F.regexp_extract(t, ct.PRICE, 0).rlike("[0-9]"), F.lit("price_digits"))
              .when(F.col("airline").isNull(), F.lit("carrier")))
    return df.withColumn("reason", reason)


def screen(blocks: DataFrame, carrier_list: list[str]) -> DataFrame:
    return with_card_fields(blocks, carrier_list).select("block_id", "page_id", "reason")


def reject_counts(screened: DataFrame) -> DataFrame:
    return (screened.withColumn("reason", F.coalesce("reason", F.lit("valid")))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("blocks"), F.count_distinct("page_id").alias("pages")))


PARSED_COLUMNS = ["block_id", "page_id", "airline", "price_inr", "departure_time", "arrival_time",
                  "duration_minutes", "stops", "layover_airport", "co2_kg", "co2_vs_avg", "trip_type"]


def parse(blocks: DataFrame, carrier_list: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every valid card (daily reading)."""
    return parse_screened(with_card_fields(blocks, carrier_list), keep)


def parse_screened(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """parse() of blocks that already carry with_card_fields' columns."""
    t = F.col("text")
    valid = fields.where(F.col("reason").isNull())
    parsed = (valid
              .withColumn("stops", ct.stops(t))
              .select(*PARSED_COLUMNS[:2], "airline",
                      ct.price_inr(t).alias("price_inr"),
                      F.get(F.col("_times"), 0).alias("departure_time"),
                      F.get(F.col("_times"), 1).alias("arrival_time"),
                      ct.duration_minutes(t).alias("duration_minutes"),
                      "stops",
                      ct.layover_airport(t, F.col("stops")).alias("layover_airport"),
                      ct.co2_kg(t).alias("co2_kg"),
                      ct.co2_vs_avg(t).alias("co2_vs_avg"),
                      ct.trip_type(t).alias("trip_type"),
                      *keep))
    return parsed


def parse_discovery(blocks: DataFrame, carrier_list: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Discovery reading of valid cards: duration as text, stop label, nonstop flag."""
    return parse_discovery_screened(with_card_fields(blocks, carrier_list), keep)


def parse_discovery_screened(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """parse_discovery() of blocks that already carry with_card_fields' columns."""
    t = F.col("text")
    valid = fields.where(F.col("reason").isNull())
    return (valid
            .withColumn("stops_label", ct.stops_label(t))
            .select("block_id", "page_id", "airline",
                    ct.price_inr(t).alias("price_inr"),
                    F.get(F.col("_times"), 0).alias("departure_time"),
                    F.get(F.col("_times"), 1).alias("arrival_time"),
                    ct.duration_text(t).alias("duration_text"),
                    "stops_label",
                    (F.col("stops_label") == "Nonstop").alias("nonstop"),
                    *keep))


def carrier_of_blocks(blocks: DataFrame, carrier_list: list[str]) -> DataFrame:
    return with_card_fields(blocks, carrier_list).select("block_id", "airline")


def best_cards(daily_pages: DataFrame, parsed: DataFrame, targets: DataFrame,
               carrier_list: list[str]) -> DataFrame:
    """For each (daily page, configured target), the card that represents the target.

    daily_pages: page_id and route_code of successful daily searches (plus any
    search columns the caller wants carried). parsed: parse() output with
    `selector` and `ordinal` kept. targets: route_code, target_airline.
    A target's canonical name is its carrier match, or the name itself; two
    targets with one canonical name both receive the card. The window key is
    (page, target), so no route or carrier concentrates in one task.
    """
    wanted = (daily_pages.join(targets, "route_code")
              .withColumn("_canonical", F.coalesce(canonical_carrier(F.col("target_airline"), carrier_list),
                                                   F.col("target_airline"))))
    cards = (parsed.withColumnRenamed("page_id", "_page")
             .withColumn("_prio", selector_priority()))
    cand = wanted.join(cards, (wanted.page_id == cards._page) & (wanted._canonical == cards.airline))
    w = Window.partitionBy("page_id", "target_airline").orderBy(
        F.col("price_inr").asc_nulls_last(), (F.col("stops") != 0).asc(), "_prio", "ordinal", "block_id")
    return (cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "_page", "_prio", "_canonical"))


def best_card(best: DataFrame) -> DataFrame:
    return best.select("page_id", "target_airline", "block_id", "price_inr", "stops")
