"""Gold stored by company number: merges leave it where it lies."""

from snapforge.operators.changes import rebuild_gold, upsert
from snapforge.plans.gold import CO_PARTITION, read_gold
from snapforge.plans.history import  kept_months, replay_history
from snapforge.plans.inputs import load_time, raw_rows
from snapforge.registry import ESTABLISHMENTS
from snapforge.sources.storage import read_buckets, read_state, setting


def test_a_replay_shuffles_every_row_once(spark, small_dir, tmp_path):
    path, raw = f"{tmp_path}/gold", raw_rows(spark, small_dir, ESTABLISHMENTS)
    rebuilt = rebuild_gold(kept_months(raw, ESTABLISHMENTS), ESTABLISHMENTS)
    assert rebuilt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    replay_history(spark, raw, ESTABLISHMENTS, path)
    state = read_state(spark, path)
    with setting(spark, CO_PARTITION, "false"):
        month = read_buckets(spark, state["applied"]["2026-01"]["silver"], *state["stored_by"])
        merged = upsert(read_gold(spark, path), month, ESTABLISHMENTS, load_time("2026-01"), deduplicated=True).table
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_gold_stored_in_parts_is_packed_tightly(spark, small_dir, tmp_path):
    path = f"{tmp_path}/gold"
    replay_history(spark, raw_rows(spark, small_dir, ESTABLISHMENTS), ESTABLISHMENTS, path, ["2025-08", "2025-09"])
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(path).inputFiles())
