"""Joining the large establishment table to small dimensions.

Broadcasting is only safe for a side whose size is known to be small, so
``broadcast_if_small`` checks the row count first (reading at most
``max_rows + 1`` rows) and otherwise leaves the choice to Spark, where AQE
may still pick a broadcast from runtime sizes or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapforge.functions import to_long

# A dimension row is a code and a name: 100k rows stay well under 10 MB.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def numeric_code(c: Column) -> Column:
    """A text code read as a base-10 64-bit integer; NULL when not a number,
    so such rows never match an integer key."""
    return to_long(c)
