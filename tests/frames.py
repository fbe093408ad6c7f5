"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("airport_list", "carriers", "route_carriers", "route_summary_prev", "searches", "card_blocks",
          "fare_observations", "scrape_runs", "pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bool,)):
        return bool(v)
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns)


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two sorted row lists (empty when equal)."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if len(problems) >= limit:
            break
        if not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
    return problems


def _normalized(columns: dict[str, str], source: str) -> str:
    """SELECT list that makes Spark output and DuckDB output comparable."""
    exprs = []
    for name, kind in columns.items():
        c = f'"{name}"'
        if kind in ("double", "float", "decimal"):
            exprs.append(f"round(CAST({c} AS DOUBLE), 4) AS {c}")
        elif kind in ("int", "bigint", "smallint", "tinyint"):
            exprs.append(f"CAST({c} AS BIGINT) AS {c}")
        elif kind == "timestamp":
            exprs.append(f"CAST(timezone('UTC', CAST({c} AS TIMESTAMPTZ)) AS VARCHAR) AS {c}")
        elif kind == "array":
            exprs.append(f"CAST({c} AS VARCHAR) AS {c}")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs)} FROM ({source})"


def _kind(dtype) -> str:
    name = dtype.typeName()
    if name == "decimal":
        return "decimal"
    if name == "integer":
        return "int"
    if name == "long":
        return "bigint"
    if name == "short":
        return "smallint"
    if name in ("timestamp", "timestamp_ntz"):
        return "timestamp"
    return name


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, out_dir: str,
            skip: tuple[str, ...] = ("last_updated",)) -> dict:
    """Rows of `df` against rows of `sql`, as multisets, through a parquet copy of `df`."""
    cols = {f.name: _kind(f.dataType) for f in df.schema.fields if f.name not in skip}
    df.select(*cols).write.mode("overwrite").parquet(out_dir)
    a = _normalized(cols, f"SELECT * FROM read_parquet('{out_dir}/*.parquet')")
    b = _normalized(cols, sql.strip().rstrip(";"))
    con.execute(f"CREATE OR REPLACE TEMP TABLE _a AS {a}")
    con.execute(f"CREATE OR REPLACE TEMP TABLE _b AS {b}")
    only_a = con.execute("SELECT count(*) FROM (SELECT * FROM _a EXCEPT ALL SELECT * FROM _b)").fetchone()[0]
    only_b = con.execute("SELECT count(*) FROM (SELECT * FROM _b EXCEPT ALL SELECT * FROM _a)").fetchone()[0]
    n_a = con.execute("SELECT count(*) FROM _a").fetchone()[0]
    n_b = con.execute("SELECT count(*) FROM _b").fetchone()[0]
    sample = []
    if only_a or only_b:
        sample = con.execute("SELECT * FROM (SELECT * FROM _a EXCEPT ALL SELECT * FROM _b) LIMIT 3").fetchall() + \
            [("vs",)] + con.execute("SELECT * FROM (SELECT * FROM _b EXCEPT ALL SELECT * FROM _a) LIMIT 3").fetchall()
    return {"spark_rows": n_a, "sql_rows": n_b, "only_spark": only_a, "only_sql": only_b, "sample": sample}
