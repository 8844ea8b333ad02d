"""Parquet tables addressed by path: optional reads and staged replaces.

A table is a plain Parquet directory, readable by any Spark job. Replacing
a table that the same job reads is done by writing the new version aside
and swapping directories with two renames, checking each result:

1. write the new version to ``<path>.__staging_<run>`` (plus a state file),
2. rename ``<path>`` to ``<path>.__previous_<run>``,
3. rename the staging directory to ``<path>``.

Between 2 and 3 there is no ``<path>``; the reads here then take the complete
staged version, or the previous one, from where it lies (``live_path``) and
rename nothing. After a stop there, the next write finishes or undoes the
swap (``recover_table``). So these reads see the old or the new version, never
an empty or mixed one; a plain ``spark.read.parquet`` can find no table for a
moment. Previous versions are kept as
rollback points; ``versions`` lists them, puts one back or removes old ones.

All file operations go through Hadoop's FileSystem API. Tables need a file
system that renames a folder in one step, such as HDFS or a local disk; on an
object store a rename is a copy, and a stop within it can leave part of a table.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STATE_FILE = "_snapforge_state.json"
STAGED_MARKER = "_snapforge_staged"
STAGING_TAG = ".__staging_"
PREVIOUS_TAG = ".__previous_"


#: Ids of the writes of this process: it may remove what they made, and nothing else.
_OWN_RUNS: set[str] = set()


def new_run_id() -> str:
    """Sortable, unique id for one write."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _OWN_RUNS.add(run)
    return run


class _Fs:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(self.conf)

    def p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self.p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self.fs.open(self.p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def siblings(self, path: str, tag: str) -> list[str]:
        """Sibling directories named ``<base><tag>...``, sorted by name."""
        target = self.p(path)
        parent = target.getParent()
        if parent is None or not self.fs.exists(parent):
            return []
        base = target.getName() + tag
        names = [s.getPath().getName() for s in self.fs.listStatus(parent)]
        return sorted(str(parent.toString()) + "/" + n for n in names if n.startswith(base))

    def has_data_files(self, path: str) -> bool:
        """True when the directory holds at least one visible data file."""
        it = self.fs.listFiles(self.p(path), True)
        root = str(self.fs.makeQualified(self.p(path)).toString())
        while it.hasNext():
            st = it.next()
            rel = str(st.getPath().toString())[len(root):].strip("/")
            if st.getLen() >= 0 and not any(part.startswith(("_", ".")) for part in rel.split("/")):
                return True
        return False


    def data_size(self, path: str) -> int:
        """Total size of the visible data files of a directory."""
        it, total = self.fs.listFiles(self.p(path), True), 0
        while it.hasNext():
            st = it.next()
            if not str(st.getPath().getName()).startswith(("_", ".")):
                total += int(st.getLen())
        return total

    def has_files(self, path: str) -> bool:
        """True when the directory exists and is not empty."""
        return self.exists(path) and len(self.fs.listStatus(self.p(path))) > 0


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run), a new private folder is made
    and set as the checkpoint directory, so later calls agree on it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapforge-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        # Named in the session's settings but not yet given to the context.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/snapforge/{name}-{new_run_id()}"


def recover_table(spark: SparkSession, path: str) -> str:
    """Finish or undo a swap interrupted between its two renames.

    Returns what was done: ``"ok"`` (nothing to do), ``"completed"`` (the
    staged version was complete and is now in place), ``"restored"`` (the
    previous version is back) or ``"absent"`` (no table at all).
    """
    fs = _Fs(spark, path)
    if fs.exists(path):
        return "ok"
    backups = fs.siblings(path, PREVIOUS_TAG)
    if not backups:
        return "absent"
    latest = backups[-1]
    run = latest.rsplit(PREVIOUS_TAG, 1)[1]
    staged = f"{path}{STAGING_TAG}{run}"
    if fs.exists(staged) and fs.exists(f"{staged}/{STAGED_MARKER}"):
        fs.rename(staged, path)
        return "completed"
    fs.rename(latest, path)
    return "restored"


def live_path(spark: SparkSession, path: str) -> str:
    """Where the table's current version lies: ``path``, or during a swap the
    complete staged version or the previous one. Nothing is renamed."""
    fs = _Fs(spark, path)
    if not fs.exists(path) and (backups := fs.siblings(path, PREVIOUS_TAG)):
        staged = f"{path}{STAGING_TAG}{backups[-1].rsplit(PREVIOUS_TAG, 1)[1]}"
        found = staged if fs.exists(f"{staged}/{STAGED_MARKER}") else backups[-1]
        return path if fs.exists(path) else found  # the swap may have ended meanwhile
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a table with data files."""
    path = live_path(spark, path)
    fs = _Fs(spark, path)
    return fs.exists(path) and fs.has_data_files(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty DataFrame of ``schema`` when the
    path is missing or holds no data files; any other read error propagates."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(live_path(spark, path))


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none yet."""
    return spark.read.parquet(live_path(spark, path)) if table_exists(spark, path) else None


def read_state(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """The state recorded with the table's current version, if any."""
    path = live_path(spark, path)
    text = _Fs(spark, path).read_text(f"{path}/{STATE_FILE}")
    return None if text is None else json.loads(text)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partitions: int | None = None,
                partition_by: list[str] | None = None) -> None:
    """Plain Parquet write; ``partitions`` repartitions round-robin first."""
    out = df.repartition(partitions) if partitions else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage_table(df: DataFrame, path: str, partitions: int | None = None,
                partition_by: list[str] | None = None, bucket_by: tuple[str, int] | None = None) -> str:
    """Write ``df`` beside ``path`` as a staged new version; return its path.
    ``bucket_by`` (column, number) stores the rows by a hash of the column, packed
    tightly, since a table so kept is written again with every month."""
    staged = f"{path}{STAGING_TAG}{new_run_id()}"
    if bucket_by:
        write_buckets(df, staged, *bucket_by, compression="zstd")
    else:
        write_table(df, staged, "errorifexists", partitions, partition_by)
    return staged


def publish_staged(spark: SparkSession, staged: str, path: str,
                   state: dict[str, Any] | Callable[[], dict[str, Any]] | None = None) -> str:
    """Swap a staged version into ``path`` (see the module notes).

    ``state`` (e.g. the month just published) is stored inside the new
    version, so it is published atomically with it; it may be a callable,
    evaluated now (for counts observed while the data was written).
    Returns the path the previous version was moved to ('' when none).
    """
    recover_table(spark, path)
    fs = _Fs(spark, path)
    run = staged.rsplit(STAGING_TAG, 1)[1]
    recorded = state() if callable(state) else (state or {})
    fs.write_text(f"{staged}/{STATE_FILE}", json.dumps({**recorded, "run_id": run}))
    fs.write_text(f"{staged}/{STAGED_MARKER}", path)
    previous = ""
    if fs.exists(path):
        previous = f"{path}{PREVIOUS_TAG}{run}"
        fs.rename(path, previous)
    try:
        fs.rename(staged, path)
    except Exception:  # a failed check, or an error from the file system
        if previous and not fs.exists(path):
            fs.rename(previous, path)
        raise
    return previous


def replace_table(df: DataFrame, path: str,
                  state: dict[str, Any] | Callable[[], dict[str, Any]] | None = None,
                  partitions: int | None = None, partition_by: list[str] | None = None,
                  bucket_by: tuple[str, int] | None = None) -> str:
    """Publish ``df`` as the new version of the table at ``path``.

    Safe when ``df`` reads the same table: the new version is fully written
    before anything is renamed. Returns the path the previous version was
    moved to ('' when none).
    """
    staged = stage_table(df, path, partitions, partition_by, bucket_by)
    return publish_staged(df.sparkSession, staged, path, state)


def partition_dirs(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Partition value -> directory, for the ``column=value`` folders of a table."""
    fs = _Fs(spark, path)
    out = {}
    for st in fs.fs.listStatus(fs.p(path)):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            out[unquote(name[len(column) + 1:])] = f"{path}/{name}"
    return out


def discard_staged(spark: SparkSession, staged: str) -> None:
    """Delete a staged version that this run wrote and will not publish."""
    if STAGING_TAG not in staged.rsplit("/", 1)[-1]:
        raise ValueError(f"refusing to remove {staged}: not a staged output")
    fs = _Fs(spark, staged)
    if not fs.fs.delete(fs.p(staged), True):
        raise OSError(f"could not remove {staged}")


def discard_own(spark: SparkSession, path: str) -> None:
    """Delete a folder whose name ends with the id of a write of this process."""
    if not any(path.endswith(run) for run in _OWN_RUNS):
        raise ValueError(f"refusing to remove {path}: not written by this process")
    fs = _Fs(spark, path)
    if fs.exists(path) and not fs.fs.delete(fs.p(path), True):
        raise OSError(f"could not remove {path}")


def is_own_run(run: str | None) -> bool:
    """Whether a write of this process had this id."""
    return run in _OWN_RUNS


def discard_version(spark: SparkSession, path: str, run: str) -> None:
    """Delete a replaced version of a table that this process wrote as ``run``."""
    fs = _Fs(spark, path)
    written = json.loads(fs.read_text(f"{path}/{STATE_FILE}") or "{}").get("run_id")
    if PREVIOUS_TAG not in path.rsplit("/", 1)[-1] or written != run or not is_own_run(run):
        raise ValueError(f"refusing to remove {path}: not a replaced version written by this process")
    if not fs.fs.delete(fs.p(path), True):
        raise OSError(f"could not remove {path}")


def write_buckets(df: DataFrame, path: str, column: str, parts: int, partition_by: list[str] | None = None,
                  compression: str | None = None) -> None:
    """Write ``df`` to a new folder in ``parts`` buckets by a hash of ``column``.
    With ``partition_by`` each partition's folder holds its own buckets;
    ``compression`` names a Parquet codec other than the session's.

    Spark writes buckets only through its catalog, so the folder is a table
    there for the moment of the write.
    """
    spark, name = df.sparkSession, f"snapforge_{uuid.uuid4().hex}"
    try:
        writer = df.write.format("parquet").bucketBy(parts, column).option("path", path)
        writer = writer.option("compression", compression) if compression else writer
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_buckets(spark: SparkSession, path: str, column: str, parts: int) -> DataFrame:
    """A folder written by ``write_buckets``, read so that joins on ``column`` need no shuffle of it."""
    name, schema = f"snapforge_{uuid.uuid4().hex}", spark.read.parquet(path).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{column}`) INTO {parts} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(name).select("*")
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_json(spark: SparkSession, path: str) -> Any:
    """The value in a small JSON file, or None when there is no such file."""
    text = _Fs(spark, path).read_text(path)
    return None if text is None else json.loads(text)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file over the one before."""
    _Fs(spark, path).write_text(path, json.dumps(value))


@contextmanager
def setting(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """A session setting that holds for a block; None leaves it as it is."""
    before = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if value is not None:
            spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total size and latest change of a file or folder, wherever it lies."""
    fs = _Fs(spark, path)
    it, size, changed = fs.fs.listFiles(fs.p(path), True), 0, 0
    while it.hasNext():
        st = it.next()
        size, changed = size + int(st.getLen()), max(changed, int(st.getModificationTime()))
    return size, changed
