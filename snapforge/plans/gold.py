"""Merging months into Gold, in whatever order their archives land.

The Silver of every merged month is kept, one row per key, in a folder of its own that
is never changed; the state published with Gold names the folder of each month. A month
after all others is merged with one join. Any other month changes history: the keys that
it touches are worked out again from all kept months, and the rest of Gold stays as it is.
So Gold always equals the merge of everything landed so far in month order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapforge.functions import null_mask
from snapforge.operators.changes import all_present, deduplicate, rebuild_gold, upsert
from snapforge.plans.inputs import load_time
from snapforge.sources.storage import (
    discard_own,
    live_path,
    new_run_id,
    publish_staged,
    read_buckets,
    read_optional,
    read_state,
    setting,
    stage_table,
    write_table,
)
from snapforge.spec import TableSpec

#: Spark's setting that makes a join shuffle sides which are not partitioned by its whole key.
CO_PARTITION = "spark.sql.requireAllClusterKeysForCoPartition"
#: Spark's setting that reads stored parts as plain files where no join needs them; copying such files would cut each part up.
PLAIN_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


@dataclass
class MonthResult:
    table_name: str
    ref_month: str
    new_rows: int
    changed_rows: int
    unchanged_rows: int
    gold_rows: int
    skipped: bool = False


def months_path(gold_path: str) -> str:
    """Where the Silver of merged months is kept, beside the Gold it belongs to."""
    return f"{gold_path}.__months"


def keep_month(kept: DataFrame, gold_path: str, month: str) -> str:
    """Write a month's Silver (one row per key) to a new folder of its own; return its path."""
    path = f"{months_path(gold_path)}/{month}-{new_run_id()}"
    write_table(kept, path, "errorifexists")
    return path


def touched_keys(spec: TableSpec, new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Complete keys whose row of a month is new, gone or different between two versions of its Silver."""
    keys, h = list(spec.keys), spec.audit.fingerprint
    # Equal fingerprints can hide a value that moved from one column to another.
    mark = F.struct(F.col(h), null_mask([c for c in spec.business_columns if c not in keys])).alias("mark")
    rows = new.where(all_present(keys)).select(*keys, mark)
    if old is None:
        return rows.select(*keys)
    rows = rows.unionByName(old.where(all_present(keys)).select(*keys, mark))
    seen = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("mark").alias("a"), F.max("mark").alias("b"))
    return seen.where((F.col("n") == 1) | (F.col("a") != F.col("b"))).select(*keys)


def remerge(target: DataFrame, touched: DataFrame, history: DataFrame, spec: TableSpec) -> tuple[DataFrame, Observation]:
    """Gold with the touched keys worked out again from ``history``, all months' Silver with ``ref_month``.

    Rows with a NULL key part belong to Gold once per month, so they are always taken from history.
    The observation counts new and changed complete keys, and rows with a NULL key part.
    """
    keys, columns = list(spec.keys), list(spec.silver_columns)
    again = history.join(touched.withColumn("__touched", F.lit(True)), keys, "left")
    again = rebuild_gold(again.where(F.col("__touched").isNotNull() | ~all_present(keys)).drop("__touched"), spec)
    values = F.struct(*columns)
    before = target.where(all_present(keys)).join(touched, keys, "left_semi").select(*keys, values.alias("__before"))
    again = again.withColumn("__now", values).join(before, keys, "left")
    whole, counts = all_present(keys), Observation(f"remerge_{spec.name}")
    again = again.observe(
        counts, F.count_if(whole & F.col("__before").isNull()).alias("new_rows"),
        F.count_if(whole & (F.col("__before") != F.col("__now"))).alias("changed_rows"),
        F.count_if(~whole).alias("loose_rows"))
    rest = target.where(all_present(keys)).join(touched, keys, "left_anti")
    return rest.select(*columns).unionByName(again.select(*columns)), counts


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame | None:
    """The current Gold, or None when there is none; stored parts stay recognisable to joins."""
    stored = (read_state(spark, gold_path) or {}).get("stored_by")
    return read_buckets(spark, live_path(spark, gold_path), *stored) if stored else read_optional(spark, gold_path)


def apply_month(spark: SparkSession, snapshot: DataFrame, spec: TableSpec, gold_path: str, month: str,
                deduplicated: bool = False, at: datetime | None = None, archives: dict[str, str] | None = None,
                silver: str | None = None, partitions: int | None = None, parts: int | None = None) -> MonthResult:
    """Merge one standardized month into the Gold at ``gold_path`` and publish it.

    The month, its counts, its archives (name to size and time) and the Gold size are recorded
    inside the published version. A month whose archives are the recorded ones is not applied
    again, so a rerun after a stop changes nothing. ``silver`` is the folder that keeps the
    month's rows; without it a month before or equal to one already merged gets one here, and
    months merged without one cannot be followed by such a month. ``at`` is the load time that the
    rows carry, by default the scheduled one.

    ``parts`` stores Gold in so many parts by a hash of the first key column, and later merges keep
    that. A month after all others is then moved to the parts, and Gold itself is not shuffled.
    """
    state = read_state(spark, gold_path) or {}
    applied = state.get("applied", {})
    if month in applied and applied[month].get("archives") == archives:
        return MonthResult(spec.name, month, 0, 0, 0, int(state.get("gold_rows", -1)), skipped=True)
    at = at or load_time(month)
    by = (spec.keys[0], parts) if parts else state.get("stored_by")
    target = read_gold(spark, gold_path)
    before = 0 if target is None else int(state.get("gold_rows", -1))
    if before < 0:
        before = target.count()

    if target is None or all(m < month for m in applied):
        merged = upsert(target, snapshot, spec, at, deduplicated)
        # The parts hold whole companies, so they also serve a join on the whole key.
        with setting(spark, CO_PARTITION, "false" if by else None), setting(spark, PLAIN_SCAN, "false" if by else None):
            staged = stage_table(merged.table, gold_path, partitions, bucket_by=by)
        counts = merged.counts()
        counts["gold_rows"] = before + counts["new_rows"]
    else:
        if silver is None:
            silver = keep_month(snapshot if deduplicated else deduplicate(snapshot, list(spec.keys)), gold_path, month)
        folders = {m: a.get("silver") for m, a in applied.items()} | {month: silver}
        if missing := sorted(m for m, folder in folders.items() if not folder):
            raise ValueError(f"{spec.name}: {month} is late and the rows of {', '.join(missing)} were not kept; rebuild Gold")
        months = {m: spark.read.parquet(folder) for m, folder in folders.items()}
        old = spark.read.parquet(applied[month]["silver"]) if month in applied else None
        touched_path = keep_month(touched_keys(spec, months[month], old), gold_path, "touched")
        history = None
        for m, rows in months.items():
            rows = rows.select(*spec.silver_columns, F.lit(m).alias("ref_month"))
            history = rows if history is None else history.unionByName(rows)
        loose = target.where(~all_present(list(spec.keys))).count()
        table, seen = remerge(target, spark.read.parquet(touched_path), history, spec)
        staged = stage_table(table, gold_path, partitions, bucket_by=by)
        found = seen.get
        counts = {"new_rows": found["new_rows"] + found["loose_rows"] - loose, "changed_rows": found["changed_rows"], "unchanged_rows": 0,
                  "gold_rows": spark.read.parquet(staged).count()}
        discard_own(spark, touched_path)

    record = {**counts, "archives": archives, "silver": silver, "at": at.isoformat()}
    publish_staged(spark, staged, gold_path, {
        "table": spec.name, "month": month, "published_at": at.isoformat(), "stored_by": by, **counts, "applied": applied | {month: record}})
    return MonthResult(spec.name, month, *(int(counts[c]) for c in ("new_rows", "changed_rows", "unchanged_rows", "gold_rows")))
