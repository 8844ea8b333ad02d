"""Gold maintained from snapshots arriving as a stream.

Each micro-batch holds whole monthly snapshots: a month is a folder of any
number of files, read once its completion marker is there. ``foreachBatch``
merges every month of the batch, in month order, into Gold through the same
``apply_month`` as the batch jobs, and records the month's change counts.

Exactly-once comes from the sink, not from luck: the month a Gold version
was built from is stored inside that version (published atomically with
it), so a batch replayed after a restart, or a month arriving again, is
skipped. The counts row of a month is written to its own partition with
dynamic partition overwrite, from the state recorded with Gold, so a replay
rewrites the same row instead of adding one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapforge.operators.standardize import standardize
from snapforge.plans.history import COUNTS_SCHEMA, apply_month
from snapforge.plans.inputs import load_time
from snapforge.plans.pipeline import lake_path
from snapforge.sources.storage import read_state
from snapforge.spec import TableSpec


def counts_path(lake: str, spec: TableSpec) -> str:
    """Where the stream records per-month change counts."""
    return lake_path(lake, "change_counts", spec.name)


def apply_snapshot_batch(batch: DataFrame, spec: TableSpec, lake: str) -> list[str]:
    """Merge every month of one micro-batch into Gold, in month order;
    returns the months applied (months already in Gold are skipped)."""
    spark = batch.sparkSession
    gold = lake_path(lake, "gold", spec.name)
    months = sorted(r[0] for r in batch.select("ref_month").distinct().collect() if r[0] is not None)
    applied = []
    for month in months:
        snap = standardize(batch.where(F.col("ref_month") == month), spec, load_time(month))
        result = apply_month(spark, snap, spec, gold, month)
        if not result.skipped:
            applied.append(month)
        state = (read_state(spark, gold) or {}).get("applied", {}).get(month)
        if state:
            row = [(spec.name, month, state["new_rows"], state["changed_rows"],
                    state["unchanged_rows"], state["gold_rows"])]
            (spark.createDataFrame(row, COUNTS_SCHEMA).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy("ref_month")
                  .parquet(counts_path(lake, spec)))
    return applied


def read_change_counts(spark: SparkSession, lake: str, spec: TableSpec) -> DataFrame:
    """Counts recorded per applied month, in the columns of the batch report."""
    return spark.read.parquet(counts_path(lake, spec)).select(*COUNTS_SCHEMA.fieldNames())


# Name of the file a producer writes into a month folder once all of the
# month's files are in place; it must not be empty (Spark's file sources skip
# zero-byte files).
READY_MARKER = "READY"
BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def apply_ready_months(markers: DataFrame, schema: StructType, spec: TableSpec, lake: str) -> list[str]:
    """Merge the month folders whose completion markers are in this
    micro-batch, in folder (month) order; each folder is read whole, however
    many files the month was written as."""
    spark = markers.sparkSession
    folders = sorted({r[0].rsplit("/", 1)[0] for r in markers.select("path").collect()})
    applied = []
    for folder in folders:
        rows = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
        applied += apply_snapshot_batch(rows, spec, lake)
    return applied


def start_gold_stream(spark: SparkSession, root: str, schema: StructType, spec: TableSpec,
                               lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``spec``'s Gold from snapshots landing as one folder per
    month (``<root>/<month>/*.parquet``) of any number of files: the stream
    watches the folders' ``READY`` markers (contents never read), so a month
    is merged only once it is complete."""
    markers = (spark.readStream.format("binaryFile").schema(BINARY_FILE_DDL)
                    .load(f"{root.rstrip('/')}/*/{READY_MARKER}")
                    .select("path"))
    writer = (markers.writeStream
                     .foreachBatch(lambda batch, _epoch: apply_ready_months(batch, schema, spec, lake))
                     .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
