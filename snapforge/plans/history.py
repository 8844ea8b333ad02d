"""Month-by-month Gold maintenance: first load, classify, upsert, replay.

Each month is standardized at its scheduled load time and merged into the
Gold left by the month before, which is published (staged replace) after
every month. Reading the published Gold back cuts the lineage, so month N's
plan never carries months 1..N-1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapforge.operators.changes import apply_updates, classify_changes, deduplicate, rebuild_gold
from snapforge.operators.standardize import clean, standardize, with_audit
from snapforge.plans.gold import MonthResult, apply_month, months_path
from snapforge.plans.inputs import (
    RAW_TABLES,
    load_time,
    load_time_of,
    month_rows,
    months_of,
    raw_rows,
    table_path,
)
from snapforge.registry import ESTABLISHMENTS, MUNICIPALITIES
from snapforge.sources.storage import (
    file_stamp,
    new_run_id,
    read_buckets,
    read_or_empty,
    replace_table,
    scratch_dir,
    table_exists,
    work_root,
    write_buckets,
)
from snapforge.sources.delimited import raw_schema
from snapforge.spec import STATUS_CHANGED, TableSpec

#: Landed rows, of all months together, that a stored part of a replayed Gold stands for, and the least number of parts.
PART_ROWS, LEAST_PARTS = 400_000, 8

COUNTS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("ref_month", StringType()),
    StructField("new_rows", LongType()),
    StructField("changed_rows", LongType()),
    StructField("unchanged_rows", LongType()),
    StructField("gold_rows", LongType()),
])


def standardized_month(spark: SparkSession, data_dir: str, spec: TableSpec, month: str) -> DataFrame:
    """Silver rows of one month, stamped at the month's load time."""
    return standardize(month_rows(raw_rows(spark, data_dir, spec), month), spec, load_time(month))


def kept_months(raw: DataFrame, spec: TableSpec, parts: int | None = None) -> DataFrame:
    """One Silver row per (month, key group) over every month at once, each
    row stamped at its own month's load time; ``ref_month`` is kept.

    Rows move once, before they get their fingerprints, and all months of a
    key meet, so what follows per key needs no further shuffle. ``parts``
    deals them by the first key column alone, into so many partitions.
    """
    carry = ("ref_month",)
    rows = clean(raw.select(*spec.columns, *carry), spec, carry)
    rows = rows.repartition(parts, spec.keys[0]) if parts else rows.repartition(*spec.keys)
    silver = with_audit(rows, spec, load_time_of(F.col("ref_month")), carry)
    return deduplicate(silver, ["ref_month", *spec.keys], spec.audit.fingerprint)


def kept_month(spark: SparkSession, data_dir: str, spec: TableSpec, month: str) -> DataFrame:
    """One Silver row per key group of one month."""
    return deduplicate(standardized_month(spark, data_dir, spec, month), list(spec.keys),
                       spec.audit.fingerprint)


@dataclass
class Replay:
    """Outcome of applying months in order to one Gold table."""

    gold_path: str
    months: list[MonthResult] = field(default_factory=list)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m.table_name, m.ref_month, m.new_rows, m.changed_rows, m.unchanged_rows, m.gold_rows)
                for m in self.months]
        return spark.createDataFrame(rows, COUNTS_SCHEMA)


def replay_history(spark: SparkSession, raw: DataFrame, spec: TableSpec, gold_path: str,
                   months: list[str] | None = None, parts: int | None = None) -> Replay:
    """Apply every month of ``raw`` in order to the Gold at ``gold_path``.

    All months are standardized and reduced to one row per key group in one
    pass, written once as a Silver history partitioned by month (beside the
    Gold). Each month's merge then reads only its own partition, so the raw
    data is scanned once, not once per month, and each merge is one join.
    History and Gold are stored by the first key column, in ``parts`` parts,
    so the merges shuffle nothing; by default their number follows the rows.
    """
    months = months if months is not None else months_of(raw)
    out = Replay(gold_path)
    history_path = f"{months_path(gold_path)}/all-{new_run_id()}"
    parts = parts or max(LEAST_PARTS, raw.count() // PART_ROWS)
    kept = kept_months(raw.where(F.col("ref_month").isin(months)), spec, parts)
    write_buckets(kept, history_path, spec.keys[0], parts, ["ref_month"], "zstd")
    for month in months:
        silver = f"{history_path}/ref_month={month}"
        out.months.append(apply_month(spark, read_buckets(spark, silver, spec.keys[0], parts), spec, gold_path, month,
                                      deduplicated=True, silver=silver, parts=parts))
    return out


# Published replays of this process, keyed by their inputs, so reports over
# the final Gold read the published table instead of rebuilding history.
_REPLAYS: dict[tuple, Replay] = {}


def replayed(spark: SparkSession, data_dir: str, spec: TableSpec) -> Replay:
    """The replay of every landed month of one table, published under the
    session's work folder; reused while the inputs are unchanged."""
    path = table_path(data_dir, RAW_TABLES[spec.name])
    key = (path, file_stamp(spark, path), spec.name, work_root(spark))
    done = _REPLAYS.get(key)
    if done is not None and table_exists(spark, done.gold_path):
        return done
    gold_path = f"{scratch_dir(spark, 'replay')}/{spec.name}"
    rep = replay_history(spark, raw_rows(spark, data_dir, spec), spec, gold_path)
    _REPLAYS[key] = rep
    return rep


def final_gold(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The published Gold after every landed month of ``spec``'s table."""
    return spark.read.parquet(replayed(spark, data_dir, spec).gold_path)


def first_load_table(spark: SparkSession, data_dir: str, spec: TableSpec, month: str) -> str:
    """Publish the first load of ``month`` to a new Gold path; return the path."""
    gold_path = f"{scratch_dir(spark, 'first-load')}/{spec.name}"
    snap = standardized_month(spark, data_dir, spec, month)
    apply_month(spark, snap, spec, gold_path, month)
    return gold_path


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

def published_silver(spark: SparkSession, data_dir: str, spec: TableSpec, month: str) -> DataFrame:
    """A month's Silver, published as the table's current one and read back."""
    path = f"{scratch_dir(spark, 'silver')}/{spec.name}"
    replace_table(standardized_month(spark, data_dir, spec, month), path, {"table": spec.name, "month": month})
    return spark.read.parquet(path)


def standardize_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver establishments of 2025-09, stamped 2025-09-05 08:00 UTC."""
    return published_silver(spark, data_dir, ESTABLISHMENTS, "2025-09")


def standardize_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver municipalities of 2025-10, stamped 2025-10-05 08:00 UTC."""
    return published_silver(spark, data_dir, MUNICIPALITIES, "2025-10")


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned key and fingerprint of every establishment row of 2025-12."""
    snap = standardized_month(spark, data_dir, ESTABLISHMENTS, "2025-12")
    return snap.select(*ESTABLISHMENTS.keys, ESTABLISHMENTS.audit.fingerprint)


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Silver establishment row per key of 2025-10, the greatest fingerprint."""
    return kept_month(spark, data_dir, ESTABLISHMENTS, "2025-10")


def first_load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment Gold built from 2025-08 alone, published by staged replace."""
    return spark.read.parquet(first_load_table(spark, data_dir, ESTABLISHMENTS, "2025-08"))


def first_load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality Gold built from 2025-08 alone, published by staged replace."""
    return spark.read.parquet(first_load_table(spark, data_dir, MUNICIPALITIES, "2025-08"))


def _classified(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Silver of 2025-09 with its status against the first load of 2025-08,
    rewritten in place with the status column (staged replace)."""
    gold = spark.read.parquet(first_load_table(spark, data_dir, spec, "2025-08"))
    silver_path = f"{scratch_dir(spark, 'silver')}/{spec.name}"
    replace_table(standardized_month(spark, data_dir, spec, "2025-09"), silver_path)
    silver = spark.read.parquet(silver_path)
    replace_table(classify_changes(silver, gold, list(spec.keys), spec.audit), silver_path)
    return spark.read.parquet(silver_path)


def classify_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every establishment row of 2025-09 labelled against the 2025-08 Gold."""
    return _classified(spark, data_dir, ESTABLISHMENTS)


def classify_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality row of 2025-09 labelled against the 2025-08 Gold."""
    return _classified(spark, data_dir, MUNICIPALITIES)


def _upserted(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    gold_path = first_load_table(spark, data_dir, spec, "2025-08")
    apply_month(spark, standardized_month(spark, data_dir, spec, "2025-09"), spec, gold_path, "2025-09")
    return spark.read.parquet(gold_path)


def upsert_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment Gold after merging 2025-09 into the first load of 2025-08."""
    return _upserted(spark, data_dir, ESTABLISHMENTS)


def upsert_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality Gold after merging 2025-09 into the first load of 2025-08."""
    return _upserted(spark, data_dir, MUNICIPALITIES)


def replay_establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment Gold after applying every landed month in order."""
    return final_gold(spark, data_dir, ESTABLISHMENTS)


def replay_municipality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality Gold after applying every landed month in order."""
    return final_gold(spark, data_dir, MUNICIPALITIES)


def silver_schema(spark: SparkSession, spec: TableSpec):
    """The Silver (and Gold) schema of a table, from its rules alone."""
    return standardize(spark.createDataFrame([], raw_schema(spec)), spec, load_time("2000-01")).schema


def optional_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment Gold read from a path that may not hold a table yet:
    here the path holds the first load of 2025-08, so its rows come back; a
    missing or empty path gives no rows with the same columns."""
    path = first_load_table(spark, data_dir, ESTABLISHMENTS, "2025-08")
    return read_or_empty(spark, path, silver_schema(spark, ESTABLISHMENTS))


def staged_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a table from itself: the 2025-08 Gold overlaid with the changed
    rows of 2025-09 is published over the path it was read from, through a
    staged swap, and read back."""
    spec = ESTABLISHMENTS
    path = first_load_table(spark, data_dir, spec, "2025-08")
    current = spark.read.parquet(path)
    snap = standardized_month(spark, data_dir, spec, "2025-09")
    kept = classify_changes(deduplicate(snap, list(spec.keys), spec.audit.fingerprint), current, list(spec.keys), spec.audit)
    changed = kept.where(F.col(spec.audit.status) == STATUS_CHANGED).drop(spec.audit.status)
    replace_table(apply_updates(current, changed, list(spec.keys), load_time("2025-09"), spec.audit), path,
                  {"table": spec.name, "month": "2025-09"})
    return spark.read.parquet(path)


def rebuild_establishment_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment Gold rebuilt from every landed month in one pass (one
    shuffle by key) instead of one merge per month; equals the replay."""
    spec = ESTABLISHMENTS
    return rebuild_gold(kept_months(raw_rows(spark, data_dir, spec), spec), spec)


def change_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and unchanged keys and Gold size after every applied month,
    for both tables."""
    frames = [replayed(spark, data_dir, spec).counts_frame(spark)
              for spec in (ESTABLISHMENTS, MUNICIPALITIES)]
    return frames[0].unionByName(frames[1])
