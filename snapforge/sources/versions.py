"""Kept versions of a table: list them, put one back, remove old ones.

Every publish keeps the version it replaces beside the table (see ``storage``). A reader
that needs an old version for long announces itself in it; such a version is never removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapforge.sources.storage import PREVIOUS_TAG, STATE_FILE, _Fs, discard_version, is_own_run, live_path, replace_table

READERS = "_readers"
REMOVING = "_removing"


@dataclass(frozen=True)
class Version:
    """One published version: where it lies, the state published with it, and its size."""

    path: str
    state: dict[str, Any]
    current: bool
    size_bytes: int

    @property
    def month(self) -> str | None:
        return self.state.get("month")

    @property
    def published_at(self) -> datetime | None:
        at = self.state.get("published_at")
        return datetime.fromisoformat(at) if at else None


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The table's kept versions, oldest first and the current one last. Reads names, sizes and states only."""
    fs, live = _Fs(spark, path), live_path(spark, path)
    folders = [f for f in fs.siblings(path, PREVIOUS_TAG) if f != live and not fs.exists(f"{f}/{REMOVING}")]
    if fs.exists(live):
        folders.append(live)
    return [Version(f, json.loads(fs.read_text(f"{f}/{STATE_FILE}") or "{}"), f == live, fs.data_size(f)) for f in folders]


def restore(spark: SparkSession, path: str, month: str) -> Version:
    """Publish the latest version of ``month`` again, with the state it had; return it.

    The recorded months go back with it, so later months apply again. The current version stays
    as it is when it is the one asked for. A month without a version is an error and changes nothing.
    """
    found = [v for v in versions(spark, path) if v.month == month]
    if not found:
        raise LookupError(f"{path} has no version of {month}")
    if not found[-1].current:
        with reading(spark, found[-1].path) as rows:
            replace_table(rows, path, found[-1].state, bucket_by=found[-1].state.get("stored_by"))
    return found[-1]


@contextmanager
def reading(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """The rows of a version that stays in place until the block ends.

    The reader leaves a mark, then looks whether the version is being removed; a removal does
    the same the other way round, so at least one of them sees the other and gives way.
    """
    fs = _Fs(spark, folder)
    mark = f"{folder}/{READERS}/{uuid.uuid4().hex}"
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    fs.write_text(mark, "")
    try:
        if fs.exists(f"{folder}/{REMOVING}"):
            raise FileNotFoundError(f"{folder} is being removed")
        yield spark.read.parquet(folder)
    finally:
        fs.fs.delete(fs.p(mark), False)


def expired(kept: list[Version], keep_last: int | None = None, published_before: datetime | None = None) -> list[Version]:
    """The versions that a rule gives up: all but the latest ``keep_last``, or those published before
    a time. Without a rule none; never the current one."""
    old = kept[:-keep_last] if keep_last else []
    if published_before is not None:
        old = [v for v in kept if v in old or (v.published_at and v.published_at < published_before)]
    return [v for v in old if not v.current]


def remove_expired(spark: SparkSession, path: str, keep_last: int | None = None,
                   published_before: datetime | None = None) -> list[Version]:
    """Delete the versions that the rule gives up and nobody reads; return those deleted.

    Only versions that this process wrote are deleted. Those of other runs are left to whoever owns
    the storage; ``expired`` lists them.
    """
    fs, removed = _Fs(spark, path), []
    for version in expired(versions(spark, path), keep_last, published_before):
        if not is_own_run(version.state.get("run_id")):
            continue
        sign = f"{version.path}/{REMOVING}"
        fs.write_text(sign, "")
        if fs.has_files(f"{version.path}/{READERS}"):
            fs.fs.delete(fs.p(sign), False)
            continue
        discard_version(spark, version.path, version.state["run_id"])
        removed.append(version)
    return removed
