"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the landed tables as `<table>.parquet`. Jobs that write
(history appends, summary versions, configuration versions, run logs) do so in
a fresh folder below the session's spark.checkpoint.dir and return what they
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.carriers import WholeNames
from farelake.operators import airports as ap
from farelake.operators import analytics as an
from farelake.operators import cards
from farelake.operators import coverage as cov
from farelake.operators import discovery as disc
from farelake.operators import quality as dq
from farelake.operators import summary as sm
from farelake.operators import booking, outages, trips, views
from farelake.operators.airport_match import UPLOAD, match_airports
from farelake.operators.history import HISTORY_COLUMNS, append_report
from farelake.plans import catalogue
from farelake.plans.context import Inputs
from farelake.plans.daily import DailyRun, changed_fares, new_fares, parsed_readings, read_pages, replay, run_daily
from farelake.plans.discovery_run import discovery_frames, run_discovery, upsert_source
from farelake.plans.fare_store import IMPORTS, FareStore
from farelake.plans.forecast import FareModel, default_cutoff
from farelake.plans.history_store import HistoryStore
from farelake.plans.quarantine import Quarantine
from farelake.plans.store import VersionedTable
from farelake.plans.summary_state import SummaryState
from farelake.session import new_run_folder
from farelake.sources.html_blocks import card_like, fallback_blocks, html_blocks
from farelake.streaming.alerts import OBSERVATION_COLUMNS, LowPrices, run_alerts
from farelake.streaming.ingest import run_ingest
from farelake.streaming.replay import land_by_arrival


# --- airports and routes ---------------------------------------------------------

def airport_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the airport upload; writes the airports table and its quarantine."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "airport_load")
    ap.airport_quarantine(inp.t.airport_list).write.parquet(f"{folder}/quarantine")
    table = VersionedTable(spark, f"{folder}/airports")
    table.publish(inp.airports)
    return table.read()


def airport_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.airport_quarantine(Inputs(spark, data_dir).t.airport_list)


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.route_distances(Inputs(spark, data_dir).airports)


def route_config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).config


# --- history ---------------------------------------------------------------------

def observation_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed observations to a new, empty history and return it."""
    inp = Inputs(spark, data_dir)
    store = HistoryStore(spark, new_run_folder(spark, "observation_append"))
    store.append_observations(inp.t.fare_observations)
    return store.read()


def observation_append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return append_report(inp.t.fare_observations, inp.history)


# --- streams ---------------------------------------------------------------------

# a stream over an existing table is stopped and started again this often
STREAM_STEPS, FILES_PER_BATCH = 4, 16


def _streamed(spark: SparkSession, data_dir: str, name: str) -> tuple[HistoryStore, SummaryState]:
    """History and summary after the observations streamed in, each run resuming from the last one's checkpoint."""
    inp = Inputs(spark, data_dir)
    folder, rows = new_run_folder(spark, name), inp.t.fare_observations
    store, state = HistoryStore(spark, folder), SummaryState(spark, folder, inp.distances)
    for _ in land_by_arrival(rows, f"{folder}/landing", STREAM_STEPS):
        run_ingest(spark, f"{folder}/landing/*", rows.schema, store, f"{folder}/checkpoint", state, FILES_PER_BATCH)
    return store, state


def observation_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history that streaming ingestion leaves; the summary is refreshed after each micro-batch."""
    return _streamed(spark, data_dir, "observation_stream_ingest")[0].read()


def summary_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route summary as last published while the observations streamed in."""
    return _streamed(spark, data_dir, "summary_stream_refresh")[1].read_summary()


def new_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each observation below every earlier one of its route and travel date."""
    rows = Inputs(spark, data_dir).t.fare_observations.select(*OBSERVATION_COLUMNS)
    folder = new_run_folder(spark, "new_low_alerts")
    for _ in land_by_arrival(rows, f"{folder}/landing", STREAM_STEPS):
        run_alerts(spark, f"{folder}/landing/*", rows.schema, f"{folder}/alerts", f"{folder}/checkpoint")
    return LowPrices(spark, f"{folder}/alerts", f"{folder}/checkpoint/prices").read()


# --- views and analytics ---------------------------------------------------------

def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_prices(Inputs(spark, data_dir).history)


def price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.price_curves(Inputs(spark, data_dir).history)


def airline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.airline_comparison(Inputs(spark, data_dir).history)


def cheapest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.cheapest_airline(Inputs(spark, data_dir).history)


def _stored_prices(inp: Inputs, name: str, *columns: str) -> DataFrame:
    """Columns of the history as a table, for questions that read it more than once."""
    path = f"{new_run_folder(inp.spark, name)}/prices"
    inp.history.select(*columns).write.parquet(path)
    return inp.spark.read.parquet(path)


def price_curve_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.price_curve_route(_stored_prices(Inputs(spark, data_dir), "price_curve_route", "route_code", "airline", "travel_date",
                                               "days_before_travel", "price_inr"))


def best_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.best_weekday(_stored_prices(Inputs(spark, data_dir), "best_weekday", "route_code", "travel_date", "price_inr"))


def co2_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.co2_by_airline(Inputs(spark, data_dir).history)


def spike_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.spike_alert(Inputs(spark, data_dir).history)


def spike_alert_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.spike_alert_upcoming(Inputs(spark, data_dir).history)


def fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fare_calendar(views.latest_prices(Inputs(spark, data_dir).history))


def price_by_lead_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.price_by_lead_tier(Inputs(spark, data_dir).history)


def best_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.best_booking_lead(Inputs(spark, data_dir).history)


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_price_trend(Inputs(spark, data_dir).history)


def price_change_by_travel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.price_change_by_travel_date(Inputs(spark, data_dir).history)


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.health_check(Inputs(spark, data_dir).t.scrape_runs)


def buy_or_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking.buy_or_wait(Inputs(spark, data_dir).history)


def sql_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the names for SQL users and gives the control totals of each."""
    inp = Inputs(spark, data_dir)
    _, store = _filled_store(spark, "sql_catalogue", inp)
    catalogue.register(spark, store.read(), inp.airports, inp.distances, inp.t.scrape_runs)
    return catalogue.control_totals(spark)


def fare_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Later fares beside the price that a model of all fares up to `cutoff` expects for them.

    `cutoff` is two weeks before the last scrape day if not given. The model stays in the run's folder.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "fare_forecast")
    prices = _stored_prices(inp, "fare_forecast", "obs_id", "route_code", "airline", "travel_date", "scraped_date", "price_inr")
    last = F.lit(cutoff or default_cutoff(prices)).cast("date")
    model = FareModel(VersionedTable(spark, f"{folder}/model"))
    model.learn(prices.where(F.col("scraped_date") <= last), inp.distances, f"{folder}/fit")
    return model.forecast(prices.where(F.col("scraped_date") > last), inp.distances)


# --- route summary ---------------------------------------------------------------

def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sm.route_summary(inp.history, inp.distances)


def route_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the roll-up, publish it as a version, and report split city spellings."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "route_summary_refresh")
    dq.city_spelling(inp.history).write.parquet(f"{folder}/city_spelling")
    table = VersionedTable(spark, f"{folder}/summary")
    table.publish(sm.route_summary(inp.history, inp.distances))
    return table.read()


def cheapest_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.cheapest_per_km(route_summary(spark, data_dir))


def route_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fresh roll-up into the last published summary as a new version."""
    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, f"{new_run_folder(spark, 'route_summary_merge')}/summary")
    table.publish(inp.t.route_summary_prev)
    table.publish(sm.merge_summary(table.read(), sm.route_summary(inp.history, inp.distances)))
    return table.read()


def route_airline_daily_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "route_airline_daily_partials")
    store = HistoryStore(spark, folder)
    store.append_observations(inp.t.fare_observations)
    state = SummaryState(spark, folder, inp.distances)
    state.compute(store, store.days())
    return state.read_partials()


def route_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch the roll-up up one scrape day at a time from daily partials."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "route_summary_incremental")
    store = HistoryStore(spark, folder)
    store.append_observations(inp.t.fare_observations)
    state = SummaryState(spark, folder, inp.distances)
    state.catch_up(store)
    return state.read_summary()


# --- card text -------------------------------------------------------------------

def card_block_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).kept_blocks


def carrier_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cards.carrier_of_blocks(inp.kept_blocks, inp.carrier_list)


def card_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).screened


def card_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.reject_counts(Inputs(spark, data_dir).screened)


def card_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cards.parse(inp.kept_blocks, inp.carrier_list)


def card_parse_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cards.parse_discovery(inp.blocks_of(inp.searches("discovery")), inp.carrier_list)


def card_blocks_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return html_blocks(Inputs(spark, data_dir).t.pages)


def card_blocks_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return fallback_blocks(inp.t.pages, inp.carrier_list)


def result_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight cards of raw result pages, from card elements or else from card-like text.

    The blocks are read, screened and written once; rejected ones go to a quarantine table with the reason.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "result_page_cards")
    pages = inp.t.result_pages

    def parsed(blocks: DataFrame, rule: str) -> DataFrame:
        cards.with_card_fields(blocks, inp.carrier_list).write.parquet(f"{folder}/cards/{rule}")
        fields = spark.read.parquet(f"{folder}/cards/{rule}")
        fields.where("reason is not null").select("page_id", "ordinal", "reason").write.parquet(f"{folder}/rejected/{rule}")
        return (cards.parse_screened(fields, keep=("ordinal",)).withColumn("rule", F.lit(rule))
                .select("page_id", "ordinal", "rule", *cards.PARSED_COLUMNS[2:]))

    found = parsed(cards.dedup_blocks(html_blocks(pages)), "elements")
    with_cards = spark.read.parquet(f"{folder}/cards/elements").where("reason is null").select("page_id").distinct()
    # card-like text is already compared as a whole
    others = parsed(card_like(pages.join(with_cards, "page_id", "left_anti")), "fallback")
    return found.unionByName(others)


def best_card(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pages = inp.searches("daily", ok_only=True).select("page_id", "route_code")
    parsed = cards.parse(inp.blocks_of(pages), inp.carrier_list, keep=("selector", "ordinal"))
    return cards.best_card(cards.best_cards(pages, parsed, inp.targets, inp.carrier_list))


# --- runs ------------------------------------------------------------------------

def _filled_store(spark: SparkSession, name: str, inp: Inputs) -> tuple[str, HistoryStore]:
    """A new store whose history holds the landed observations."""
    folder = new_run_folder(spark, name)
    store = HistoryStore(spark, folder)
    store.append_observations(inp.t.fare_observations)
    return folder, store


def _daily(spark: SparkSession, data_dir: str) -> DailyRun:
    inp = Inputs(spark, data_dir)
    folder, store = _filled_store(spark, "daily_fare_batch", inp)
    return run_daily(spark, inp, store, SummaryState(spark, folder, inp.distances), folder)


def daily_fare_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).appended


def run_log_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).log_row.select("run_at", "rows_written", "routes_scraped", "duration_sec", "status", "error_msg")


def daily_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after the daily job was replayed for each night with searches, on a growing history."""
    inp = Inputs(spark, data_dir)
    folder, store = _filled_store(spark, "daily_run_backfill", inp)
    runs = replay(spark, inp, store, SummaryState(spark, folder, inp.distances), folder)
    return runs.select("run_date", "rows_written", "routes_scraped", "status")


def daily_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published summary after a daily run: all routes are current, and what was published before is kept."""
    inp = Inputs(spark, data_dir)
    folder, store = _filled_store(spark, "daily_summary_publish", inp)
    state = SummaryState(spark, folder, inp.distances, keep_published=True)
    state.summary.publish(inp.t.route_summary_prev.select(*sm.SUMMARY_COLUMNS))
    run_daily(spark, inp, store, state, folder)
    return state.read_summary()


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the history and the reading of daily pages turned away, counted per night, source and reason."""
    inp = Inputs(spark, data_dir)
    folder, store = _filled_store(spark, "quarantine_report", inp)
    read_pages(spark, inp, store, folder)
    return store.quarantine.report()


def store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the landed tables into a new store under its declared rules; reports the rows of each table and outcome."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "store_import")
    store, run_time = FareStore(spark, folder), F.lit(dt.datetime.now(dt.timezone.utc))
    store.set_airports(inp.airports)
    reports = [store.load(name, getattr(inp.t, name), f"{folder}/import/{name}", run_time).withColumn("table_name", F.lit(name))
               for name in IMPORTS]
    return reduce(DataFrame.unionByName, reports).select("table_name", "outcome", "rows", "defaulted")


def carrier_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares that a daily run credits to a carrier whose name is part of the right one, and what they should be.

    Both readings meet the same history, which stays as it is.
    """
    inp, exact = Inputs(spark, data_dir), Inputs(spark, data_dir)
    exact.carrier_list = WholeNames(inp.carrier_list)
    folder, store = _filled_store(spark, "carrier_correction", inp)
    parsed = parsed_readings(spark, [inp, exact], f"{folder}/cards")
    return changed_fares(*[new_fares(reading, found, store.read()) for reading, found in zip((inp, exact), parsed, strict=True)])


# --- trips and new airports --------------------------------------------------------

def cheapest_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest return trip for each route and outbound day."""
    return trips.cheapest_round_trip(latest_prices(spark, data_dir))


def self_transfer_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest trips with a change made on one's own, beside the fare for the whole way."""
    return trips.self_transfer_trips(latest_prices(spark, data_dir))


def airport_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published route distances with those of newly listed airports added.

    Airports that are already in the airports table stay as they are.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "airport_expansion")
    published = inp.t.route_summary_prev
    ends = [published.select(F.col(f"{e}_iata").alias("iata"), F.col(f"{e}_city").alias("city")) for e in ("from", "to")]
    places = inp.airports.select("iata", "lat", "lon")
    known = (ends[0].unionByName(ends[1]).where("iata is not null").groupBy("iata").agg(F.min("city").alias("city"))
             .join(places, "iata", "left"))
    airports = VersionedTable(spark, f"{folder}/airports")
    airports.publish(known)
    new = inp.airports.select("iata", "city", "lat", "lon").join(known, "iata", "left_anti")
    airports.publish(airports.read().unionByName(new))
    distances = VersionedTable(spark, f"{folder}/distances")
    distances.publish(ap.expanded_distances(published, ap.route_distances(inp.airports)))
    return distances.read()


def airport_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known airports behind uploads without a code and behind unusual city names; unclear ones go to the quarantine."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "airport_match")
    table = VersionedTable(spark, f"{folder}/airport_matches")
    table.publish(match_airports(inp.t.airport_list, inp.airports, inp.t.fare_observations, inp.t.route_carriers, inp.t.route_summary_prev))
    unclear = table.read().where("iata is null").withColumn("reason", F.when(F.col("airports") > 1, "several_airports").otherwise("no_airport"))
    Quarantine(spark, folder).add(unclear, "airport", F.to_json(F.struct("kind", *UPLOAD)), F.current_timestamp(), ("rows",))
    return table.read()


# --- sampling calendar and coverage ------------------------------------------------

def route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.route_schedule(inp.config, inp.calendar_days)


def expected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.expected_observations(cov.route_schedule(inp.config, inp.calendar_days), inp.config)


def coverage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.coverage_by_tier(inp.config, inp.history, inp.calendar_days)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.coverage_gaps(expected_observations(spark, data_dir), inp.history)


def coverage_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.coverage_outages(expected_observations(spark, data_dir), Inputs(spark, data_dir).history)


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.search_outcomes(inp.t.searches, inp.screened)


def discovery_sample_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.discovery_sample_plan(route_distances(spark, data_dir))


def discovery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cov.discovery_coverage(ap.route_distances(inp.airports), inp.t.searches, inp.screened)


# --- discovery -------------------------------------------------------------------

def carrier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery_frames(Inputs(spark, data_dir)).frequency


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery_frames(Inputs(spark, data_dir)).top


def dead_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return disc.dead_routes(inp.t.searches, discovery_frames(inp).frequency)


def route_carriers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, f"{new_run_folder(spark, 'route_carriers_upsert')}/route_carriers")
    merged = disc.upsert_route_carriers(inp.t.route_carriers, upsert_source(inp, discovery_frames(inp).top))
    table.publish(merged)
    return table.read()


def discovery_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "discovery_batch")
    return run_discovery(inp, VersionedTable(spark, f"{folder}/route_carriers"), folder,
                         target=inp.t.route_carriers)


def discovery_review(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return disc.discovery_review(inp.t.route_carriers, discovery_frames(inp).top)


# --- data quality ----------------------------------------------------------------

def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.duplicate_keys(Inputs(spark, data_dir).t.fare_observations)


def dq_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.check_violations(Inputs(spark, data_dir).t.fare_observations)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.not_null_counts(Inputs(spark, data_dir).t.fare_observations)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return dq.foreign_keys(inp.airports, {"fare_observations": inp.t.fare_observations,
                                          "route_carriers": inp.t.route_carriers,
                                          "route_summary_prev": inp.t.route_summary_prev})


def dq_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.numeric_range(Inputs(spark, data_dir).t.fare_observations)


def dq_city_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.city_spelling(Inputs(spark, data_dir).t.fare_observations)


def dq_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.run_log_rules(Inputs(spark, data_dir).t.scrape_runs)


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.late_arrivals(Inputs(spark, data_dir).t.fare_observations)


def dq_route_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.route_config_rules(Inputs(spark, data_dir).t.route_carriers)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F")]
