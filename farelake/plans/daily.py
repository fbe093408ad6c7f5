"""The daily run: result pages -> snapshot rows -> history -> summary -> run log; one night or many."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.calendar import run_day
from farelake.functions.carriers import card_carrier
from farelake.operators import cards
from farelake.operators.history import SNAPSHOT_KEY, first_per_key, quarantine_reason, scrape_day
from farelake.plans.context import Inputs
from farelake.plans.history_store import AppendResult, HistoryStore
from farelake.plans.quarantine import CANDIDATE, CARD
from farelake.plans.run_log import Outcome, RunLog
from farelake.plans.summary_state import SummaryState

BATCH_COLUMNS = ["page_id", "route_code", "from_iata", "to_iata", "from_city", "to_city", "airline",
                 "travel_date", "scraped_at", "scraped_date", "days_before_travel", "price_inr",
                 "departure_time", "arrival_time", "duration_minutes", "stops", "layover_airport",
                 "co2_kg", "co2_vs_avg", "trip_type"]
# of candidates with one key, the one fetched first stays
ORDER = ["scraped_at", "page_id"]


def daily_pages(inp: Inputs) -> DataFrame:
    return inp.searches("daily", ok_only=True).select("page_id", "route_code", "travel_date", "fetched_at")


def screened_blocks(inp: Inputs) -> DataFrame:
    """Kept blocks of the successful daily pages with their card fields and screening reason."""
    return cards.with_card_fields(inp.blocks_of(daily_pages(inp)), inp.carrier_list)


def snapshot_candidates(inp: Inputs, screened: DataFrame | None = None) -> DataFrame:
    """Best card per (daily page, target) projected onto the snapshot row."""
    screened = screened if screened is not None else screened_blocks(inp)
    return candidates_of(inp, cards.parse_screened(screened, keep=("selector", "ordinal")))


def candidates_of(inp: Inputs, parsed: DataFrame) -> DataFrame:
    """snapshot_candidates() of cards that are already parsed."""
    best = cards.best_cards(daily_pages(inp), parsed, inp.targets, inp.carrier_list)
    cfg = inp.config.select("route_code", "from_iata", "to_iata", "from_city", "to_city")
    rows = best.join(cfg, "route_code").withColumn("scraped_date", scrape_day(F.col("fetched_at")))
    return rows.select(
        "page_id", "route_code", "from_iata", "to_iata", "from_city", "to_city",
        F.col("target_airline").alias("airline"), "travel_date",
        F.col("fetched_at").alias("scraped_at"), "scraped_date",
        F.datediff("travel_date", "scraped_date").cast("int").alias("days_before_travel"),
        "price_inr", "departure_time", "arrival_time", "duration_minutes", "stops", "layover_airport",
        "co2_kg", "co2_vs_avg", "trip_type",
        # the history's row id is the id of the card block the row was read from
        F.col("block_id").alias("obs_id"))


def parsed_readings(spark: SparkSession, readings: list[Inputs], folder: str) -> list[DataFrame]:
    """The parsed cards of the daily pages for inputs that differ in their carrier names only.

    The cards are read and written once, with the carrier that each reading finds; only the carrier depends on it.
    """
    first, *others = readings
    carriers = F.array("airline", *[card_carrier(F.col("text"), F.get("_times", 0), other.carrier_list) for other in others])
    screened_blocks(first).withColumn("carriers", carriers).write.parquet(f"{folder}/screened")
    # a card without a carrier in one reading can have one in another
    fields = spark.read.parquet(f"{folder}/screened").withColumn("reason", F.nullif("reason", F.lit("carrier")))
    cards.parse_screened(fields, keep=("selector", "ordinal", "carriers")).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    return [parsed.withColumn("airline", F.get("carriers", i)).where("airline is not null").drop("carriers") for i in range(len(readings))]


def new_fares(inp: Inputs, parsed: DataFrame, history: DataFrame) -> DataFrame:
    """The rows that a daily run over these parsed cards would append to `history`, without appending them."""
    rows = candidates_of(inp, parsed)
    fresh = first_per_key(rows.where(quarantine_reason(rows).isNull()), SNAPSHOT_KEY, [F.col(c) for c in ORDER])
    return fresh.join(history.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti").select(*BATCH_COLUMNS)


def changed_fares(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per snapshot key whose rows differ: whether it was added, removed or changed, and both prices."""
    old, new = (df.select(*SNAPSHOT_KEY, F.struct(*BATCH_COLUMNS).alias(side)) for df, side in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, SNAPSHOT_KEY, "full_outer").where(~F.equal_null("old", "new"))
            .select(*SNAPSHOT_KEY, change.alias("change"), F.col("old.price_inr").alias("old_price"), F.col("new.price_inr").alias("new_price")))


def read_pages(spark: SparkSession, inp: Inputs, store: HistoryStore, folder: str) -> DataFrame:
    """Candidates of all daily pages with their run_date, written once; what can't be used goes to the quarantine.

    Whether a card or candidate is sound doesn't depend on the history, so many nights can share one reading.
    """
    screened_blocks(inp).write.parquet(f"{folder}/cards")
    screened = spark.read.parquet(f"{folder}/cards")
    fetched = daily_pages(inp).select("page_id", "fetched_at")
    store.quarantine.add(screened.where(F.col("reason").isNotNull()).select("block_id", "page_id", "reason").join(fetched, "page_id"),
                         CARD, F.col("block_id"), F.col("fetched_at"), ("page_id",))
    rows = snapshot_candidates(inp, screened)
    store.screened(rows).withColumn("run_date", run_day(F.col("scraped_at"))).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    store.quarantine.add(found.where(F.col("reason").isNotNull()), CANDIDATE, F.concat_ws(" ", "page_id", "airline"), F.col("scraped_at"),
                         ("route_code", "travel_date", "price_inr", "duration_minutes"))
    return found.where(F.col("reason").isNull()).drop("reason")


def search_counts(inp: Inputs, *by: str) -> DataFrame:
    """Routes searched and searches that failed among the daily searches of configured routes."""
    configured = inp.config.select("route_code", F.lit(True).alias("_set"))
    refused = F.col("_set") & (F.col("http_status").isNull() | (F.col("http_status") != 200))
    return (inp.searches("daily").withColumn("run_date", run_day(F.col("fetched_at"))).join(configured, "route_code", "left")
            .groupBy(*by).agg(F.count_distinct(F.when(F.col("_set"), F.col("route_code"))).cast("int").alias("routes"),
                              F.count_if(refused).alias("failed")))


@dataclass
class DailyRun:
    appended: DataFrame
    log_row: DataFrame


def _report(outcome: Outcome, written: int, counts) -> None:
    outcome.rows_written, outcome.routes_scraped = written, counts.routes
    if counts.failed:
        outcome.status, outcome.error_msg = "partial", f"{counts.failed} searches timed out or were refused"


def run_daily(spark: SparkSession, inp: Inputs, store: HistoryStore, state: SummaryState,
              run_folder: str, run_time: Column | None = None) -> DailyRun:
    """One run over all daily pages against `store`; returns the appended rows and the log row."""
    log = RunLog(spark, store.root)
    with log.run() as (run_id, outcome):
        if inp.config.isEmpty():
            outcome.status, outcome.error_msg = "failed", "no route is configured"
            appended = spark.createDataFrame([], snapshot_candidates(inp).select(*BATCH_COLUMNS).schema)
        else:
            rows = read_pages(spark, inp, store, run_folder)
            result = AppendResult(days=sorted(r.scraped_date for r in rows.select("scraped_date").distinct().collect()))
            store.append_valid(rows, result, [F.col(c) for c in ORDER], f"{run_folder}/appended", ("page_id",))
            state.refresh_days(store, result.days, run_time)
            _report(outcome, result.written, search_counts(inp).first())
            appended = result.staged.select(*BATCH_COLUMNS)
    return DailyRun(appended=appended, log_row=log.read().where(F.col("run_id") == run_id))


def replay(spark: SparkSession, inp: Inputs, store: HistoryStore, state: SummaryState, run_folder: str) -> DataFrame:
    """The daily run for each night that has searches, in order, each on the history that the last one left.

    Returns the log rows of these runs. A second replay on the same store appends nothing and logs its own rows.

    The nights are worked through together, so the number of jobs doesn't grow with them. A key belongs to the first
    night that found it, as later nights would meet it in the history; each night's summary covers the history before
    the replay and what the nights up to this one added.
    """
    log = RunLog(spark, store.root)
    nights = search_counts(inp, "run_date").orderBy("run_date").collect()  # a row for each night
    with log.runs([night.run_date for night in nights]) as runs:
        if inp.config.isEmpty():
            for _, outcome in runs:
                outcome.status, outcome.error_msg = "failed", "no route is configured"
        elif nights:
            number = F.array_position(F.lit([night.run_date for night in nights]), F.col("run_date")).cast("int") - 1
            rows = read_pages(spark, inp, store, run_folder).withColumn("run", number)
            result = AppendResult(days=sorted(r.scraped_date for r in rows.select("scraped_date").distinct().collect()))
            state.prepare(store, result.days)
            store.append_valid(rows, result, [F.col(c) for c in ("run", *ORDER)], f"{run_folder}/appended", ("run",))
            state.add_runs(result.staged, "run", len(nights), result.days)
            written = {r.run: r["count"] for r in result.staged.groupBy("run").count().collect()}
            for i, (night, (_, outcome)) in enumerate(zip(nights, runs, strict=True)):
                _report(outcome, written.get(i, 0), night)
    return log.read().where(F.col("run_id").isin([run_id for run_id, _ in runs]))
