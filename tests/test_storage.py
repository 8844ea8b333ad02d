"""Optional reads and the staged replace, including stops between its steps."""

import os

from snapforge.sources.storage import (
    PREVIOUS_TAG,
    STAGED_MARKER,
    publish_staged,
    read_or_empty,
    read_state,
    recover_table,
    replace_table,
    stage_table,
)

SCHEMA = "k long, v string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_and_empty_paths_read_as_empty(spark, tmp_dir):
    missing = read_or_empty(spark, f"{tmp_dir}/nothing", spark.createDataFrame([], SCHEMA).schema)
    assert missing.count() == 0 and missing.columns == ["k", "v"]
    os.makedirs(f"{tmp_dir}/empty")
    open(f"{tmp_dir}/empty/_SUCCESS", "w").close()
    open(f"{tmp_dir}/empty/.hidden", "w").close()
    assert read_or_empty(spark, f"{tmp_dir}/empty", spark.createDataFrame([], SCHEMA).schema).count() == 0


def test_replace_a_table_from_itself(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path, {"month": "2025-08"})
    current = spark.read.parquet(path)
    from pyspark.sql import functions as F
    replace_table(current.withColumn("v", F.concat(current.v, F.lit("x"))), path,
                  {"month": "2025-09"})
    assert rows(spark.read.parquet(path)) == [(1, "ax"), (2, "bx")]
    assert read_state(spark, path)["month"] == "2025-09"


def test_stop_between_renames_completes_the_new_version(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    replace_table(spark.createDataFrame([(1, "old")], SCHEMA), path)
    staged = stage_table(spark.createDataFrame([(1, "new")], SCHEMA), path)
    run = staged.rsplit(".__staging_", 1)[1]
    open(f"{staged}/{STAGED_MARKER}", "w").write(path)
    os.rename(path, f"{path}{PREVIOUS_TAG}{run}")  # the stop: the first rename only
    assert recover_table(spark, path) == "completed"
    assert rows(spark.read.parquet(path)) == [(1, "new")]


def test_stop_before_staging_finished_restores_the_old_version(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    replace_table(spark.createDataFrame([(1, "old")], SCHEMA), path)
    staged = stage_table(spark.createDataFrame([(1, "new")], SCHEMA), path)
    run = staged.rsplit(".__staging_", 1)[1]
    os.rename(path, f"{path}{PREVIOUS_TAG}{run}")  # staged version never marked complete
    # A read takes the old version from where it lies; the next write puts it back.
    assert rows(read_or_empty(spark, path, spark.createDataFrame([], SCHEMA).schema)) == [(1, "old")]
    assert not os.path.exists(path)
    assert recover_table(spark, path) == "restored"
    assert rows(spark.read.parquet(path)) == [(1, "old")]


def test_publish_keeps_the_previous_version(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    replace_table(spark.createDataFrame([(1, "old")], SCHEMA), path)
    staged = stage_table(spark.createDataFrame([(2, "new")], SCHEMA), path)
    previous = publish_staged(spark, staged, path, lambda: {"month": "m"})
    assert rows(spark.read.parquet(previous)) == [(1, "old")]
    assert rows(spark.read.parquet(path)) == [(2, "new")]


def test_an_unreadable_table_is_an_error_not_empty(spark, tmp_dir):
    import pytest
    path = f"{tmp_dir}/broken"
    os.makedirs(path)
    # Bytes made up for the test: a data file that is not Parquet.
    with open(f"{path}/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet at all")
    with pytest.raises(Exception):
        read_or_empty(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
