"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts after counting it. The sides broadcast here are
# narrow (a few dates and ids), so this stays in the tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count proves it has at most ``max_rows`` rows. Beyond that the
    planner picks the join (a shuffle join, with adaptive skew splitting), so a side that grows
    with the data never has to fit in memory."""
    return F.broadcast(df) if df.count() <= max_rows else df
