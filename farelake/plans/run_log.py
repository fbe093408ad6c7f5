"""The log of the nightly runs: one lasting row for each run, failed ones included."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.rules import RUN_LOG, filled
from farelake.plans.store import PartitionedTable

MAX_ERROR_CHARS = 500

SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_at", T.TimestampType()), T.StructField("rows_written", T.IntegerType()),
    T.StructField("routes_scraped", T.IntegerType()), T.StructField("duration_sec", T.DecimalType(8, 2)),
    T.StructField("status", T.StringType()), T.StructField("error_msg", T.StringType()), T.StructField("run_date", T.DateType())])


@dataclass
class Outcome:
    """What a run reports; None stands for the log's default."""

    rows_written: int | None = None
    routes_scraped: int | None = None
    status: str | None = None
    error_msg: str | None = None


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = PartitionedTable(spark, f"{root}/run_log", "run_date", SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def add(self, outcome: Outcome, run_id: int, run_date: dt.date | None, seconds: float) -> None:
        self.add_all([(outcome, run_id, run_date)], seconds)

    def add_all(self, runs: list[tuple[Outcome, int, dt.date | None]], seconds: float) -> None:
        """A row for each run, in one write; `seconds` is what each of them took."""
        rows = []
        for outcome, run_id, run_date in runs:
            message = outcome.error_msg and outcome.error_msg[:MAX_ERROR_CHARS]
            row = (run_id, None, outcome.rows_written, outcome.routes_scraped, Decimal(f"{seconds:.2f}"), outcome.status, message, run_date)
            rows.append(F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, SCHEMA, strict=True)]))
        # in one task, made without Python workers
        self.table.append(filled(self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))), RUN_LOG))

    @contextmanager
    def run(self, run_date: dt.date | None = None) -> Iterator[tuple[int, Outcome]]:
        """Logs the run inside the block under the id given to it.

        If the block raises, the run is logged as failed, with zero counts and the error's message, and the error
        goes on.
        """
        with self.runs([run_date]) as [(run_id, outcome)]:
            yield run_id, outcome

    @contextmanager
    def runs(self, run_dates: list[dt.date | None]) -> Iterator[list[tuple[int, Outcome]]]:
        """run() for several runs that are worked through together; each is logged with an even share of the time.

        If the block raises, none of them is complete, and all are logged as failed.
        """
        started, first = time.time(), time.time_ns() // 1000
        runs = [(first + i, Outcome()) for i in range(len(run_dates))]

        def add(outcomes: list[Outcome]) -> None:
            if runs:
                self.add_all([(o, run_id, day) for o, (run_id, _), day in zip(outcomes, runs, run_dates, strict=True)],
                             (time.time() - started) / len(runs))

        try:
            yield runs
        except Exception as error:
            add([Outcome(0, 0, "failed", str(error) or type(error).__name__)] * len(runs))
            raise
        add([outcome for _, outcome in runs])
