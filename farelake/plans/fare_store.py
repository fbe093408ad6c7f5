"""A store with all its tables, filled from existing data under the rules that each table declares."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.functions.calendar import run_day
from farelake.operators.airports import AIRPORT_CTES, route_distances
from farelake.operators.discovery import CONFIG_COLUMNS
from farelake.operators.history import HISTORY_COLUMNS, scrape_day, to_history_rows
from farelake.operators.rules import HISTORY, ROUTE_CARRIERS, RUN_LOG, SUMMARY, TableRules, filled, with_reason
from farelake.operators.summary import SUMMARY_COLUMNS
from farelake.plans import run_log
from farelake.plans.history_store import HistoryStore
from farelake.plans.store import VersionedTable

OUTCOMES = ("airport", "value", "duplicate", "loaded")
LANDED_COLUMNS = [c for c in HISTORY_COLUMNS if c not in ("scraped_date", "days_before_travel")] + ["ingested_at"]


@dataclass(frozen=True)
class Import:
    """How rows of one kind enter the store: their columns, rules, and the time that their rejections are filed under."""

    columns: list[str]
    rules: TableRules
    time: str


IMPORTS = {
    "route_carriers": Import(CONFIG_COLUMNS, ROUTE_CARRIERS, "created_at"),
    "fare_observations": Import(LANDED_COLUMNS, HISTORY, "scraped_at"),
    "route_summary_prev": Import(SUMMARY_COLUMNS, SUMMARY, "last_updated"),
    "scrape_runs": Import(run_log.SCHEMA.names, RUN_LOG, "run_at"),
}


def without_keys(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key is not in `stored`; null keys are equal to each other."""
    stored = stored.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = reduce(Column.__and__, [F.equal_null(c, f"_{c}") for c in key])
    return rows.join(stored, same, "left_anti")


class FareStore:
    """Airports, distances, route configuration, history, summary and run log below one folder.

    The tables lie where the daily run, the discovery run and the summary's refresh expect them, so these jobs can go
    on with an imported store. What they append to the history then follows the same rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = HistoryStore(spark, root)
        self.airports, self.quarantine = self.history.airports, self.history.quarantine
        self.distances = VersionedTable(spark, f"{root}/route_distances")
        self.route_carriers = VersionedTable(spark, f"{root}/route_carriers")
        self.summary = VersionedTable(spark, f"{root}/summary")
        self.run_log = run_log.RunLog(spark, root)

    def set_airports(self, airports: DataFrame) -> None:
        """Publishes the airports and the distances between them; all other tables refer to these airports."""
        self.airports.publish(airports)
        self.distances.publish(route_distances(self.airports.read()))

    def _stored(self, name: str, days: list) -> DataFrame | None:
        """The rows of a table that new ones could repeat."""
        if name == "fare_observations":
            return self.history.existing_keys(days)
        if name == "scrape_runs":
            return self.run_log.read()
        table = self._versioned(name)
        return table.read() if table.current_path() else None

    def _versioned(self, name: str) -> VersionedTable:
        return self.route_carriers if name == "route_carriers" else self.summary

    def _write(self, name: str, rows: DataFrame) -> None:
        if name == "fare_observations":
            self.history.table.append(to_history_rows(rows))
        elif name == "scrape_runs":
            self.run_log.table.append(rows.select(*run_log.SCHEMA.names))
        else:
            table, rows = self._versioned(name), rows.select(*IMPORTS[name].columns)
            table.publish(table.read().unionByName(rows) if table.current_path() else rows)

    def load(self, name: str, rows: DataFrame, folder: str, run_time: Column | None = None) -> DataFrame:
        """Adds rows of the kind `name` (a key of IMPORTS); returns the number of rows for each outcome.

        The outcome is `airport` or `value` where a row breaks such a rule, `duplicate` where the store or another
        accepted row has its key, else `loaded`; `defaulted` counts the loaded rows that had a missing value filled in.
        Rows that are turned away go to the quarantine with their outcome. Loading the same rows again loads nothing.

        `folder` must be new; it keeps each row with its outcome. Rows are numbered there, so that the one that stays is
        found by an aggregate of numbers for each key and joined back by number: a key with many rows stays spread out.
        Days and counts are taken while the rows are written, not by reading them again.
        """
        kind = IMPORTS[name]
        key = kind.rules.key
        rows = filled(rows.select(*kind.columns), kind.rules, run_time, mark="defaulted")
        if name == "fare_observations":
            rows = rows.withColumn("scraped_date", scrape_day(F.col("scraped_at")))
        numbered, seen = with_reason(rows, self.airports.read()).withColumn("number", F.monotonically_increasing_id()), Observation()
        if name == "fare_observations":
            numbered = numbered.observe(seen, F.collect_set("scraped_date").alias("days"))
        numbered.write.parquet(f"{folder}/checked")
        checked = self.spark.read.parquet(f"{folder}/checked")

        first = (checked.where("reason is null").groupBy(*key)
                 .agg(F.min(F.struct(*kind.rules.order, "number")).alias("first")))
        stored = self._stored(name, seen.get["days"] if name == "fare_observations" else [])
        if stored is not None:
            first = without_keys(first, stored, key)
        new = first.select(F.col("first.number").alias("number"), F.lit(True).alias("new"))
        outcome = (F.when(F.col("reason") == "airport", "airport").when(F.col("reason").isNotNull(), "value")
                   .when(F.col("new"), "loaded").otherwise("duplicate"))
        loaded, counts = F.col("outcome") == "loaded", Observation()
        # not partitioned by outcome, as that would sort all rows
        (checked.join(new, "number", "left").withColumn("outcome", outcome).drop("number", "reason", "new")
         .observe(counts, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES], F.count_if(F.col("defaulted") & loaded).alias("defaulted"),
                  F.collect_set(F.when(~loaded, run_day(F.col(kind.time)))).alias("days"))
         .write.parquet(f"{folder}/judged"))
        judged, found = self.spark.read.parquet(f"{folder}/judged"), counts.get

        self.quarantine.add(judged.where(~loaded).withColumn("reason", F.col("outcome")), name,
                            F.concat_ws(" ", *(["obs_id"] if name == "fare_observations" else key)), F.col(kind.time), tuple(kind.columns),
                            (sum(found[o] for o in OUTCOMES if o != "loaded"), found["days"]))
        self._write(name, judged.where(loaded))
        report = [F.struct(F.lit(o).alias("outcome"), F.lit(found[o]).cast("long").alias("rows"),
                           F.lit(found["defaulted"] if o == "loaded" else 0).cast("long").alias("defaulted")) for o in OUTCOMES]
        return self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*report))).where("rows > 0")


STORE_IMPORT_SQL = "WITH " + AIRPORT_CTES + """, offered AS (
  SELECT 'route_carriers' AS table_name, concat_ws('|', route_code, airline) AS key, from_iata, to_iata, true AS sound,
         active IS NULL OR created_at IS NULL AS missing
  FROM route_carriers
  UNION ALL
  SELECT 'fare_observations', concat_ws('|', route_code, airline, travel_date, CAST(timezone('UTC', scraped_at) AS DATE)), from_iata, to_iata,
         price_inr > 0 AND coalesce(duration_minutes, 1) > 0 AND coalesce(length(layover_airport), 0) <= 3, stops IS NULL OR scraped_at IS NULL
  FROM fare_observations
  UNION ALL
  SELECT 'route_summary_prev', route_code, from_iata, to_iata, true, snapshot_count IS NULL OR last_updated IS NULL FROM route_summary_prev
  UNION ALL
  SELECT 'scrape_runs', CAST(run_id AS VARCHAR), (SELECT min(iata) FROM airports), (SELECT min(iata) FROM airports), true,  -- refers to none
         run_at IS NULL OR run_date IS NULL OR rows_written IS NULL OR routes_scraped IS NULL OR status IS NULL
  FROM scrape_runs
), checked AS (
  SELECT o.*, CASE WHEN a.iata IS NULL OR b.iata IS NULL THEN 'airport' WHEN sound THEN 'loaded' ELSE 'value' END AS fault
  FROM offered o LEFT JOIN airports a ON a.iata = from_iata LEFT JOIN airports b ON b.iata = to_iata
), judged AS (
  SELECT table_name, missing, CASE WHEN fault = 'loaded' AND row_number() OVER (PARTITION BY table_name, key, fault) > 1
                                   THEN 'duplicate' ELSE fault END AS outcome
  FROM checked
)
SELECT table_name, outcome, count(*) AS rows, count(*) FILTER (outcome = 'loaded' AND missing) AS defaulted FROM judged GROUP BY ALL
"""
