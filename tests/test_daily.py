"""The daily run: snapshot rows from result pages, idempotent append, summary refresh, run log."""

import datetime as dt
import tempfile

import pytest

from farelake.operators.history import SNAPSHOT_KEY
from farelake.operators.quality import run_log_rules
from farelake.plans.run_log import Outcome, RunLog
from farelake.plans.store import VersionedTable


def _key(r):
    return tuple(r[c] for c in SNAPSHOT_KEY)


def test_a_log_row_is_written_without_python_workers(spark, scratch, monkeypatch):
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    log = RunLog(spark, scratch)
    assert log.read().isEmpty()
    log.add(Outcome(3, status="partial", error_msg="x" * 600), 7, dt.date(2026, 3, 1), 1.5)
    row = log.read().first()
    assert (row.run_id, row.rows_written, row.routes_scraped, float(row.duration_sec), row.status, len(row.error_msg), row.run_date) == (
        7, 3, 0, 1.5, "partial", 500, dt.date(2026, 3, 1)) and row.run_at is not None


def test_a_version_without_rows_is_published_too(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    table.publish_each(spark.range(2).selectExpr("id AS value", "cast(2 * id AS int) AS number"), "number", 4)
    found = [spark.read.parquet(f"{table.path}/{v}") for v in table.versions()]
    assert [[r.value for r in df.collect()] for df in found] == [[0], [], [1], []] and all(df.columns == ["value"] for df in found)
