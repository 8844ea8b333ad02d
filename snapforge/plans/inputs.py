"""Where the registry tables live and how a month is addressed.

The landed registry tables are Parquet tables in one folder: one row per
CSV line as read, plus its month folder (``ref_month``), archive
(``source_file``) and, for a line with fewer fields than the layout, the
line itself (``malformed_line``).
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapforge.registry import ESTABLISHMENTS, MUNICIPALITIES
from snapforge.spec import TableSpec

# Landed table of each registry table.
RAW_TABLES = {
    ESTABLISHMENTS.name: "establishment_raw",
    MUNICIPALITIES.name: "municipality_raw",
}
LISTING_TABLE = "landing_listing"
REQUESTS_TABLE = "refresh_requests"
PROVENANCE = ("ref_month", "source_file", "malformed_line")

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def table_path(data_dir: str, table: str) -> str:
    """Path of a landed table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def raw_rows(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """All landed rows of one registry table, with provenance columns."""
    return read_table(spark, data_dir, RAW_TABLES[spec.name])


def month_rows(raw: DataFrame, month: str) -> DataFrame:
    """The rows of one month; the filter reaches the Parquet scan."""
    return raw.where(F.col("ref_month") == month)


def load_time(month: str) -> datetime:
    """The scheduled load time of a month: day 5, 08:00 UTC."""
    m = _MONTH.match(month)
    if not m:
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    return datetime(int(m.group(1)), int(m.group(2)), 5, 8, 0, 0, tzinfo=timezone.utc)


def load_time_of(month: Column) -> Column:
    """The scheduled load time of each row's month (day 5, 08:00 UTC)."""
    return F.make_timestamp(F.substring(month, 1, 4).cast("int"), F.substring(month, 6, 2).cast("int"),
                            F.lit(5), F.lit(8), F.lit(0), F.lit(0), F.lit("UTC"))


def months_of(raw: DataFrame) -> list[str]:
    """Distinct months present, in order (a handful of values)."""
    return sorted(r[0] for r in raw.select("ref_month").distinct().collect() if r[0] is not None)


def previous_month(month: str, back: int = 1) -> str:
    """The ``YYYY-MM`` month ``back`` months before ``month``."""
    y, m = int(month[:4]), int(month[5:7])
    idx = y * 12 + (m - 1) - back
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"
