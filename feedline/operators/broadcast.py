"""Broadcast joins behind a checked size.

Only dimension-like sides are ever broadcast, and only after their row count is known to
be under a limit; beyond it the join stays a shuffle join, which adaptive execution may
still turn into a broadcast at run time from the real shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows. Reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is checked to be within ``limit`` rows, else ``df``."""
    rows = known_rows if known_rows is not None else (0 if is_small(df, limit) else limit + 1)
    return F.broadcast(df) if rows <= limit else df
