"""Price alerts while observations stream in.

For each route and travel date the stream keeps the lowest price so far, and for each scrape day which snapshots it has
counted. Both are tables beside the stream's progress, and every row there and in the alerts belongs to a numbered
micro-batch. A micro-batch that is repeated after a failure sees only what earlier ones left and adds only what is
missing, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.history import FIRST_WINS_ORDER, SNAPSHOT_KEY, first_per_key, valid_landed
from farelake.plans.store import PartitionedTable
from farelake.streaming.ingest import observation_batches, wait_for

TRIP = ["route_code", "travel_date"]
ALERT_COLUMNS = ["obs_id", *TRIP, "airline", "scraped_at", "price_inr", "previous_low"]
ALERT_SCHEMA = ("obs_id long, route_code string, travel_date date, airline string, scraped_at timestamp, "
                "price_inr int, previous_low int, batch long")
LOWS_SCHEMA = "route_code string, travel_date date, lowest int, batch long"
COUNTED_SCHEMA = "route_code string, airline string, travel_date date, scraped_date date, batch long, day string"
#: What alerts need of an observation.
OBSERVATION_COLUMNS = ["obs_id", *TRIP, "airline", "scraped_at", "ingested_at", "price_inr", "duration_minutes"]


class LowPrices:
    """The alerts at `alerts`, and below `state` what the stream has to remember.

    Of a snapshot (route, carrier, travel date, scrape day) only the first observation counts. An equal price and the
    first price of a route and travel date give no alert. Micro-batches must keep the order of arrival; within one, rows
    are ordered here. `lows` holds a row for each route and travel date, `counted` one for each snapshot, of which a
    micro-batch reads only the scrape days that it touches.
    """

    def __init__(self, spark: SparkSession, alerts: str, state: str):
        self.spark = spark
        self.alerts = PartitionedTable(spark, alerts, "batch", StructType.fromDDL(ALERT_SCHEMA))
        self.lows = PartitionedTable(spark, f"{state}/lows", "batch", StructType.fromDDL(LOWS_SCHEMA))
        self.counted = PartitionedTable(spark, f"{state}/counted", "day", StructType.fromDDL(COUNTED_SCHEMA))

    def add(self, observations: DataFrame, batch: int) -> None:
        """Judges the observations of micro-batch number `batch`."""
        numbers = [n for n in map(int, self.lows.partition_values()) if n < batch]
        # what earlier micro-batches left goes through the same windows as the new rows, ahead of them
        order = [F.desc("stored"), *[F.asc_nulls_last(c) for c in FIRST_WINS_ORDER]]
        rows = valid_landed(observations).withColumn("day", F.coalesce(F.col("scraped_date").cast("string"), F.lit("none")))
        days = [r.day for r in rows.select("day").distinct().collect()]  # one row for each scrape day
        counted = self.counted.read_partitions(days).where(F.col("batch") < batch).select(*SNAPSHOT_KEY, F.lit(True).alias("stored"))
        offered = rows.withColumn("stored", F.lit(False)).unionByName(counted, allowMissingColumns=True)
        new = first_per_key(offered, SNAPSHOT_KEY, order).where("not stored").withColumn("batch", F.lit(batch).cast("long")).persist()

        lows = self.lows.read_partitions([max(numbers)] if numbers else [])
        prices = new.unionByName(lows.select(*TRIP, F.col("lowest").alias("price_inr"), F.lit(True).alias("stored")), allowMissingColumns=True)
        before = F.min("price_inr").over(Window.partitionBy(*TRIP).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
        if str(batch) not in self.alerts.partition_values():
            judged = prices.withColumn("previous_low", before).where("not stored and price_inr < previous_low")
            self._write(self.alerts, judged.select(*ALERT_COLUMNS, "batch"))
        lowest = prices.groupBy(*TRIP).agg(F.min("price_inr").alias("lowest"))
        self._write(self.lows, lowest.withColumn("batch", F.lit(batch).cast("long")))
        # last, as Spark drops persisted rows that were read from a table once that table is written to;
        # rows that an earlier attempt has left here do no harm
        self.counted.append(new.select(*SNAPSHOT_KEY, "batch", "day"))
        new.unpersist()

    @staticmethod
    def _write(table: PartitionedTable, rows: DataFrame) -> None:
        """Adds a micro-batch's partition, which appears as a whole or not at all."""
        rows.write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table.path)

    def read(self) -> DataFrame:
        return self.alerts.read().select(*ALERT_COLUMNS)


def run_alerts(spark: SparkSession, landing: str, schema: StructType, alerts: str, checkpoint: str,
               files_per_batch: int | None = None) -> LowPrices:
    """Judges everything that has landed, adds the alerts to the table at `alerts`, then stops.

    Call again with the same checkpoint to go on after more has landed.
    """
    prices = LowPrices(spark, alerts, f"{checkpoint}/prices")
    query = (observation_batches(spark, landing, schema, files_per_batch).writeStream.foreachBatch(prices.add)
             .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True).start())
    wait_for(query)
    return prices
