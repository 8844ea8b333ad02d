"""Change handling: deduplicate, classify, split, overlay and upsert.

Gold is a type-1 table: one current row per business key, never deleted.
A snapshot is reduced to one row per key (the greatest fingerprint wins),
compared with Gold on the key, and merged: new keys are appended, changed
keys are overlaid column by column (an incoming NULL keeps the stored
value), unchanged keys are left alone.

Key parts that are NULL never match anything, so a row with a NULL key part
is new every month and Gold gains another copy each time; grouping for
deduplication, on the other hand, treats NULLs as equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from snapforge.functions import as_timestamp, null_mask
from snapforge.spec import (
    STATUS_CHANGED,
    STATUS_NEW,
    STATUS_UNCHANGED,
    AuditColumns,
    TableSpec,
)

_RANK = "__rank"
_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"


def all_present(keys: Sequence[str], prefix: str = "") -> Column:
    """True when every key part is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{prefix}{k}").isNotNull() for k in keys])


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: str = "sys_vlrhash") -> DataFrame:
    """One row per key group (NULLs grouped together): the greatest ``order_by``.

    Ties on the fingerprint are broken by the positions of NULL columns, so
    a recomputed partition picks the same row. Spark plans the rank filter as
    a window group limit that also runs before the shuffle, so a hot key is
    cut to one row per input partition before it moves.
    """
    tie = null_mask([c for c in df.columns if c not in keys])
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), tie.asc())
    return (df.withColumn(_RANK, F.row_number().over(w))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))


def classify_changes(snapshot: DataFrame, target: DataFrame | None, keys: Sequence[str],
                     audit: AuditColumns = AuditColumns()) -> DataFrame:
    """Label every snapshot row: NOVO without a match in ``target``,
    ATUALIZADO when the fingerprints differ, else TRATADO_ANTERIORMENTE.

    Output is the snapshot's columns (any old status dropped) plus the
    status. Only the key and fingerprint of the target are read, and target
    rows with NULL key parts are skipped since they can never match. A key
    repeated many times in the snapshot is a skewed left side of a left outer
    join, which adaptive execution splits.
    """
    h, status = audit.fingerprint, audit.status
    snap = snapshot.drop(status)
    if target is None:
        return snap.withColumn(status, F.lit(STATUS_NEW))
    stored = (target.where(all_present(keys))
                    .select(*keys, F.col(h).alias("__stored_hash"),
                            F.lit(True).alias(_IN_TARGET)))
    joined = snap.join(stored, list(keys), "left")
    label = (F.when(F.col(_IN_TARGET).isNull(), STATUS_NEW)
              .when(F.col(h) != F.col("__stored_hash"), STATUS_CHANGED)
              .otherwise(STATUS_UNCHANGED))
    return joined.select(*snap.columns, label.alias(status))


def split_changes(classified: DataFrame, audit: AuditColumns = AuditColumns()) -> tuple[DataFrame, DataFrame]:
    """(inserts, updates) of a classified snapshot; unchanged rows are dropped."""
    s = F.col(audit.status)
    return classified.where(s == STATUS_NEW), classified.where(s == STATUS_CHANGED)


def change_counts(classified: DataFrame, audit: AuditColumns = AuditColumns()) -> list[Column]:
    """Aggregate expressions counting new, changed and unchanged rows."""
    s = F.col(audit.status)
    return [
        F.count_if(s == STATUS_NEW).alias("new_rows"),
        F.count_if(s == STATUS_CHANGED).alias("changed_rows"),
        F.count_if(s == STATUS_UNCHANGED).alias("unchanged_rows"),
    ]


def apply_updates(target: DataFrame, changed: DataFrame, keys: Sequence[str],
                  at: datetime | None, audit: AuditColumns = AuditColumns()) -> DataFrame:
    """Overlay changed rows on the target, column by column.

    A target row whose complete key equals a changed row's takes the changed
    value wherever it is not NULL, the changed row's load time and
    fingerprint, and ``at`` as update time. Other rows pass through; nothing
    is inserted or deleted. ``changed`` must hold one row per key.
    """
    shared = [c for c in target.columns if c in changed.columns]
    t = target.alias("t")
    u = (changed.where(all_present(keys)).select(*shared)
                .withColumn(_IN_SOURCE, F.lit(True)).alias("u"))
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"u.{k}") for k in keys])
    joined = t.join(u, cond, "left")
    matched = F.col(f"u.{_IN_SOURCE}").isNotNull()
    out = []
    for c in target.columns:
        if c == audit.updated_at:
            out.append(F.when(matched, as_timestamp(at)).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in shared:
            out.append(F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


@dataclass(frozen=True)
class SchemaDifference:
    column_name: str
    in_silver: bool
    in_gold: bool
    silver_type: str | None
    gold_type: str | None


def schema_differences(silver: DataFrame, gold: DataFrame,
                       ignore: Sequence[str] = ("txtControleAtualizacao",)) -> list[SchemaDifference]:
    """Columns present on one side only, or with different types."""
    s = {f.name: f.dataType.simpleString() for f in silver.schema.fields if f.name not in ignore}
    g = {f.name: f.dataType.simpleString() for f in gold.schema.fields if f.name not in ignore}
    out = []
    for name in list(s) + [n for n in g if n not in s]:
        st, gt = s.get(name), g.get(name)
        if st != gt:
            out.append(SchemaDifference(name, st is not None, gt is not None, st, gt))
    return out


SCHEMA_DIFF_DDL = ("column_name string, in_silver boolean, in_gold boolean, "
                   "silver_type string, gold_type string")


def schema_difference_frame(spark, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The differences of ``schema_differences`` as a DataFrame (schemas are
    metadata: this reads no data)."""
    rows = [(d.column_name, d.in_silver, d.in_gold, d.silver_type, d.gold_type)
            for d in schema_differences(silver, gold)]
    return spark.createDataFrame(rows, SCHEMA_DIFF_DDL)


def check_schemas(silver: DataFrame, gold: DataFrame, table: str = "") -> None:
    """Raise one clear error naming every column on which Silver and Gold differ."""
    diffs = schema_differences(silver, gold)
    if diffs:
        detail = ", ".join(f"{d.column_name} (silver: {d.silver_type}, gold: {d.gold_type})" for d in diffs)
        raise ValueError(f"{table or 'table'}: Silver and Gold columns differ: {detail}")


@dataclass
class UpsertResult:
    """The merged table and the counts observed while it is written."""

    table: DataFrame
    observation: Observation

    def counts(self) -> dict[str, int]:
        """New, changed and unchanged key counts; available once ``table``
        has been written (or otherwise fully evaluated)."""
        return {k: int(v) for k, v in self.observation.get.items()}


def upsert(target: DataFrame | None, snapshot: DataFrame, spec: TableSpec,
           at: datetime | None, deduplicated: bool = False) -> UpsertResult:
    """Merge a standardized snapshot into a Gold table: deduplicate,
    update changed keys, insert new keys, never delete.

    The first load (``target`` None) keeps every deduplicated row. Later
    loads use one full outer join of the deduplicated snapshot with the
    target on the key, so the snapshot is shuffled once (the window's
    partitioning is reused by the join) and the target once. Pass
    ``deduplicated=True`` when the snapshot already holds one row per key
    group, to skip the window.
    """
    keys, a = list(spec.keys), spec.audit
    snap = snapshot.drop(a.status)
    kept = snap if deduplicated else deduplicate(snap, keys, a.fingerprint)
    obs = Observation(f"upsert_{spec.name}")
    if target is None:
        counted = kept.observe(obs, F.count(F.lit(1)).alias("new_rows"),
                               F.lit(0).cast("long").alias("changed_rows"),
                               F.lit(0).cast("long").alias("unchanged_rows"))
        return UpsertResult(counted, obs)
    check_schemas(snap, target, spec.name)
    cols = target.columns
    src = kept.select(*cols).withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    tgt = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    cond = reduce(lambda x, y: x & y, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    joined = tgt.join(src, cond, "full_outer")
    in_s, in_t = F.col(f"s.{_IN_SOURCE}").isNotNull(), F.col(f"t.{_IN_TARGET}").isNotNull()
    is_new = in_s & ~in_t
    is_changed = in_s & in_t & (F.col(f"s.{a.fingerprint}") != F.col(f"t.{a.fingerprint}"))
    out = []
    for c in cols:
        sc, tc = F.col(f"s.{c}"), F.col(f"t.{c}")
        if c == a.updated_at:
            merged = F.when(is_new, sc).when(is_changed, as_timestamp(at)).otherwise(tc)
        else:
            merged = F.when(is_new, sc).when(is_changed, F.coalesce(sc, tc)).otherwise(tc)
        out.append(merged.alias(c))
    status = (F.when(is_new, STATUS_NEW).when(is_changed, STATUS_CHANGED)
               .when(in_s, STATUS_UNCHANGED))
    counted = (joined.select(*out, status.alias("__status"))
                     .observe(obs,
                              F.count_if(F.col("__status") == STATUS_NEW).alias("new_rows"),
                              F.count_if(F.col("__status") == STATUS_CHANGED).alias("changed_rows"),
                              F.count_if(F.col("__status") == STATUS_UNCHANGED).alias("unchanged_rows"))
                     .drop("__status"))
    return UpsertResult(counted, obs)


def rebuild_gold(kept: DataFrame, spec: TableSpec, month_col: str = "ref_month") -> DataFrame:
    """The Gold that applying every month of ``kept`` in order would leave,
    computed in one pass instead of one merge per month.

    ``kept`` holds one row per (month, key group), e.g. a Silver history.
    Applying months in order keeps, per complete key: the fingerprint of the
    key's latest appearance; for each column the last non-NULL value among
    the rows that were inserted or changed (a row is changed when its
    fingerprint differs from the key's previous appearance); the load time
    of the last such row; and the load time of the last change as update
    time. Rows with a NULL key part match nothing, so each month's stands in
    a group of its own. One scan and one shuffle by key, with at most one row
    per month per key, so no partition can be skewed.
    """
    keys, a = list(spec.keys), spec.audit
    m = F.col(month_col)
    group = [*keys, "__alone"]
    w = Window.partitionBy(*group).orderBy(m)
    seq = (kept.withColumn("__alone", F.when(~all_present(keys), m))
               .withColumn("__prev", F.lag(a.fingerprint).over(w)))
    applied = (seq.where(F.col("__prev").isNull() | (F.col("__prev") != F.col(a.fingerprint)))
                  .withColumn("__new", F.col("__prev").isNull()))
    values = [F.max_by(c, F.when(F.col(c).isNotNull(), m)).alias(c)
              for c in spec.business_columns if c not in keys]
    merged = applied.groupBy(*group).agg(
        *values,
        F.max_by(a.loaded_at, m).alias(a.loaded_at),
        F.max_by(a.loaded_at, F.when(~F.col("__new"), m)).alias(a.updated_at),
        F.max_by(a.fingerprint, m).alias(a.fingerprint))
    return merged.select(*spec.silver_columns)
