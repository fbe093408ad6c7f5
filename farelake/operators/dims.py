"""Small dimension tables and the guard that decides when they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides (airports, routes, carriers, route configuration) are
# broadcast only after their row count is checked against this bound; above it
# the join is left to Spark's adaptive planner, which shuffles.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows, else `df` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
