"""Month-over-month analyses of the snapshots themselves.

These read every month at once: all months are standardized in one
projection (each row stamped with its own month's load time), reduced to
one row per (month, key) by one window, and compared across months with
windows ordered by month over each key. A key occurs at most once per
month after the reduction, so no window partition can grow beyond the
number of months, whatever the skew of the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapforge.operators.changes import all_present, change_counts, classify_changes, deduplicate
from snapforge.operators.changes import apply_updates as overlay
from snapforge.operators.changes import split_changes as split_inserts_updates
from snapforge.operators.standardize import standardize
from snapforge.plans.history import first_load_table, kept_month, kept_months, standardized_month
from snapforge.plans.inputs import load_time, load_time_of, raw_rows
from snapforge.registry import ESTABLISHMENTS, MUNICIPALITIES
from snapforge.spec import STATUS_CHANGED, TableSpec

KEYS = list(ESTABLISHMENTS.keys)
STATUS = "situacao_cadastral"


def standardized_months(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Silver rows of every month, each stamped at its month's load time,
    with ``ref_month`` carried along."""
    return standardize(raw, spec, load_time_of(F.col("ref_month")), carry=("ref_month",))


def month_index(month_col: str = "ref_month"):
    """Months as consecutive integers, so 'the month before' is index - 1."""
    c = F.col(month_col)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def diff_snapshots(old: DataFrame, new: DataFrame, keys: list[str], fingerprint: str = "sys_vlrhash") -> DataFrame:
    """Keys added, removed or changed between two one-row-per-key snapshots;
    keys with a NULL part are left out."""
    a = old.where(all_present(keys)).select(*keys, F.col(fingerprint).alias("old_vlrhash"))
    b = new.where(all_present(keys)).select(*keys, F.col(fingerprint).alias("new_vlrhash"))
    j = a.join(b, keys, "full_outer")
    kind = (F.when(F.col("old_vlrhash").isNull(), "added")
             .when(F.col("new_vlrhash").isNull(), "removed")
             .when(F.col("old_vlrhash") != F.col("new_vlrhash"), "changed"))
    return (j.select(*keys, kind.alias("change_kind"), "old_vlrhash", "new_vlrhash")
             .where(F.col("change_kind").isNotNull()))


def transitions(kept: DataFrame, keys: list[str], column: str, first_month: str | None = None) -> DataFrame:
    """Per month M, keys present in M and in the month just before it whose
    ``column`` moved from one value to another, counted per (from, to)."""
    w = Window.partitionBy(*keys).orderBy("__m")
    seq = (kept.where(all_present(keys))
               .select(*keys, "ref_month", month_index().alias("__m"), F.col(column).alias("to_status"))
               .withColumn("__pm", F.lag("__m").over(w))
               .withColumn("from_status", F.lag("to_status").over(w)))
    moved = seq.where((F.col("__pm") == F.col("__m") - 1)
                      & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    if first_month is not None:
        moved = moved.where(F.col("ref_month") >= first_month)
    return (moved.groupBy("ref_month", "from_status", "to_status")
                 .agg(F.count(F.lit(1)).alias("establishments")))


def status_counts(kept: DataFrame) -> DataFrame:
    """Kept keys per month and decoded registration status."""
    return kept.groupBy("ref_month", STATUS).agg(F.count(F.lit(1)).alias("key_count"))


def duplicate_keys_by_month(silver: DataFrame, keys: list[str], fingerprint: str = "sys_vlrhash") -> DataFrame:
    """(month, key) groups with more than one row and their distinct versions."""
    return (silver.groupBy("ref_month", *keys)
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.countDistinct(fingerprint).alias("versions"))
                  .where(F.col("row_count") > 1))


def name_changes(kept: DataFrame) -> DataFrame:
    """Municipality codes whose incoming row changed in a monthly merge, with
    the name stored before and the incoming one.

    Replays the merge rule with windows: Gold's fingerprint before a month is
    the one of the key's previous appearance, and its stored name is the last
    non-NULL name among the rows that were applied (inserted or changed)."""
    w = Window.partitionBy("idMunicipio").orderBy("ref_month")
    seq = (kept.where(F.col("idMunicipio").isNotNull())
               .select("ref_month", "idMunicipio", "txtMunicipio", "sys_vlrhash")
               .withColumn("__prev_hash", F.lag("sys_vlrhash").over(w)))
    applied = F.col("__prev_hash").isNull() | (F.col("__prev_hash") != F.col("sys_vlrhash"))
    seq = seq.withColumn("__applied_name", F.when(applied, F.col("txtMunicipio")))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (seq.withColumn("old_name", F.last("__applied_name", ignorenulls=True).over(before))
               .where(F.col("__prev_hash").isNotNull() & (F.col("__prev_hash") != F.col("sys_vlrhash")))
               .select("ref_month", "idMunicipio", "old_name", F.col("txtMunicipio").alias("new_name")))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment keys added, removed or changed from 2025-12 to 2026-01."""
    a = kept_month(spark, data_dir, ESTABLISHMENTS, "2025-12")
    b = kept_month(spark, data_dir, ESTABLISHMENTS, "2026-01")
    return diff_snapshots(a, b, KEYS)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration status moves between consecutive monthly snapshots."""
    kept = kept_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS)
    return transitions(kept, KEYS, STATUS)


def snapshot_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys per decoded status in every monthly snapshot."""
    return status_counts(kept_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once within a month, with their versions."""
    silver = standardized_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS)
    return duplicate_keys_by_month(silver, KEYS)


def municipality_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and incoming names of municipality codes changed by a merge."""
    return name_changes(kept_months(raw_rows(spark, data_dir, MUNICIPALITIES), MUNICIPALITIES))


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and unchanged keys that 2025-09 brings to each Gold table
    built from 2025-08, after per-key deduplication."""
    frames = []
    for spec in (ESTABLISHMENTS, MUNICIPALITIES):
        gold = spark.read.parquet(first_load_table(spark, data_dir, spec, "2025-08"))
        snap = standardized_month(spark, data_dir, spec, "2025-09")
        kept = classify_changes(deduplicate(snap, list(spec.keys), spec.audit.fingerprint), gold, list(spec.keys), spec.audit)
        frames.append(kept.agg(F.lit(spec.name).alias("table_name"), *change_counts(kept, spec.audit)))
    return frames[0].unionByName(frames[1])


def split_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of 2025-09 to insert (NOVO) or update (ATUALIZADO) in the
    Gold built from 2025-08, one per key."""
    spec = ESTABLISHMENTS
    gold = spark.read.parquet(first_load_table(spark, data_dir, spec, "2025-08"))
    snap = standardized_month(spark, data_dir, spec, "2025-09")
    kept = classify_changes(deduplicate(snap, KEYS, spec.audit.fingerprint), gold, KEYS, spec.audit)
    inserts, updates = split_inserts_updates(kept, spec.audit)
    return inserts.unionByName(updates)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2025-08 Gold with the changed rows of 2025-09 overlaid; no inserts."""
    spec = ESTABLISHMENTS
    gold = spark.read.parquet(first_load_table(spark, data_dir, spec, "2025-08"))
    snap = standardized_month(spark, data_dir, spec, "2025-09")
    kept = classify_changes(deduplicate(snap, KEYS, spec.audit.fingerprint), gold, KEYS, spec.audit)
    changed = kept.where(F.col(spec.audit.status) == STATUS_CHANGED).drop(spec.audit.status)
    return overlay(gold, changed, KEYS, load_time("2025-09"), spec.audit)


def snapshot_target_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2025-09 row with the fingerprint Gold (2025-08) stores for its key."""
    spec = ESTABLISHMENTS
    gold = spark.read.parquet(first_load_table(spark, data_dir, spec, "2025-08"))
    snap = standardized_month(spark, data_dir, spec, "2025-09")
    stored = gold.where(all_present(KEYS)).select(*KEYS, F.col("sys_vlrhash").alias("gold_vlrhash"))
    return snap.select(*KEYS, "sys_vlrhash").join(stored, KEYS, "left")
