"""Row fingerprint and audit columns.

The fingerprint is what makes change detection cheap: a snapshot row is
compared with the stored row through one 64-character string instead of
every column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the values of a fingerprint: two pipe characters.
SEPARATOR = "||"


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by ``||``.

    NULLs are skipped, so (a, NULL, b) and (a, b, NULL) hash alike; dates are
    written yyyy-MM-dd and integers in decimal. The separator is not escaped.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def as_timestamp(at: datetime | Column | None) -> Column:
    """A load time: a datetime literal, a timestamp Column (one load time per
    row, e.g. per month), or the query start time when None."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at.cast("timestamp")
    return F.lit(at).cast("timestamp")


def null_timestamp() -> Column:
    """A NULL of timestamp type (the update time of a new row)."""
    return F.lit(None).cast("timestamp")


def null_mask(columns: Sequence[str]) -> Column:
    """Bit i set when column i is NULL; a cheap, deterministic tie-breaker
    between rows whose fingerprints are equal."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << (i % 62))).otherwise(0)
    return mask
