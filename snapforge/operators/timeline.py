"""All versions a key has had in Gold, with the months each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapforge.operators.changes import all_present
from snapforge.spec import TableSpec


def timeline(kept: DataFrame, spec: TableSpec, month_col: str = "ref_month") -> DataFrame:
    """One row per version of every complete key: the Gold columns as the month's merge left
    them, ``valid_from`` (that month) and ``valid_until`` (the month of the next version, else NULL).

    ``kept`` holds one row per (month, key group). A version starts where the fingerprint differs
    from the key's last appearance; a value that an update left NULL is carried on from the version
    before. One shuffle by key serves every window, with at most one row per key and month.
    """
    keys, a = list(spec.keys), spec.audit
    by_month = Window.partitionBy(*keys).orderBy(month_col)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = kept.where(all_present(keys)).withColumn("__prev", F.lag(a.fingerprint).over(by_month))
    starts = seq.where(F.col("__prev").isNull() | (F.col("__prev") != F.col(a.fingerprint)))
    carried = {c: F.last(c, ignorenulls=True).over(so_far) for c in spec.business_columns if c not in keys}
    carried[a.updated_at] = F.when(F.col("__prev").isNotNull(), F.col(a.loaded_at))
    return starts.select(*[carried.get(c, F.col(c)).alias(c) for c in spec.silver_columns],
                         F.col(month_col).alias("valid_from"), F.lead(month_col).over(by_month).alias("valid_until"))
