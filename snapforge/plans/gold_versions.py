"""Audit, rollback and retention of the Gold versions that the monthly merges leave behind."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from snapforge.plans.history import replay_history, replayed
from snapforge.plans.inputs import raw_rows
from snapforge.registry import ESTABLISHMENTS, MUNICIPALITIES
from snapforge.sources.storage import scratch_dir
from snapforge.sources.versions import reading, remove_expired, restore, versions

HISTORY_DDL = ("table_name string, ref_month string, gold_rows long, new_rows long, changed_rows long, "
               "size_bytes long, is_current boolean")


def version_history(spark: SparkSession, gold_paths: dict[str, str]) -> DataFrame:
    """One row per kept version of each table (name to path), from the states published with them."""
    rows = [(name, v.month, *(v.state.get(c) for c in ("gold_rows", "new_rows", "changed_rows")), v.size_bytes, v.current)
            for name, path in gold_paths.items() for v in versions(spark, path)]
    return spark.createDataFrame(rows, HISTORY_DDL)


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Gold version left by the replay of all months, with what its merge changed."""
    return version_history(spark, {s.name: replayed(spark, data_dir, s).gold_path for s in (ESTABLISHMENTS, MUNICIPALITIES)})


def own_replay(spark: SparkSession, data_dir: str, spec) -> str:
    """A Gold replayed for one job alone, so that the job may change it; returns its path."""
    path = f"{scratch_dir(spark, 'versions')}/{spec.name}"
    replay_history(spark, raw_rows(spark, data_dir, spec), spec, path)
    return path


def gold_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment Gold of 2025-11, put back after all months were merged."""
    path = own_replay(spark, data_dir, ESTABLISHMENTS)
    restore(spark, path, "2025-11")
    return spark.read.parquet(path)


def gold_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What three retention rules remove of all Gold versions while the one of 2025-09 is being read.

    ``none`` removes nothing, ``number`` keeps the latest three, ``age`` removes those published before
    2025-11-05 08:00 UTC. ``gold_rows`` is counted from the data still there.
    """
    rules = {"none": {}, "number": {"keep_last": 3}, "age": {"published_before": datetime(2025, 11, 5, 8, tzinfo=timezone.utc)}}
    rows = []
    for spec in (MUNICIPALITIES, ESTABLISHMENTS):
        path = own_replay(spark, data_dir, spec)
        for rule, limits in rules.items():
            if rule == "age":  # the rule before has removed versions
                path = own_replay(spark, data_dir, spec)
            start = versions(spark, path)
            read = next(v for v in start if v.month == "2025-09")
            with reading(spark, read.path) if spec is ESTABLISHMENTS else nullcontext():
                gone = {v.path for v in remove_expired(spark, path, **limits)}
            for v in start:
                left = None if v.path in gone else spark.read.parquet(v.path).count()
                rows.append((rule, spec.name, v.month, v.path in gone, left))
    return spark.createDataFrame(rows, "rule string, table_name string, ref_month string, removed boolean, gold_rows long")
