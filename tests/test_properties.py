"""Properties of the Gold merge on generated months (keys without NULLs
unless stated), checked with Hypothesis on small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapforge.operators.changes import upsert
from snapforge.operators.standardize import standardize
from snapforge.registry import MUNICIPALITIES

AT = [dt.datetime(2025, m, 5, 8, tzinfo=dt.timezone.utc) for m in (8, 9, 10)]
codes = st.sampled_from(["1", "2", "3", "4", "5"])
names = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))
month = st.lists(st.tuples(codes, names), min_size=1, max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def silver(spark, rows, at, partitions=1):
    raw = spark.createDataFrame(rows, "idMunicipio string, txtMunicipio string").repartition(partitions)
    return standardize(raw, MUNICIPALITIES, at)


def merge_all(spark, months, partitions=1):
    gold = None
    for rows, at in zip(months, AT):
        merged = upsert(gold, silver(spark, rows, at, partitions), MUNICIPALITIES, at).table
        gold = spark.createDataFrame(merged.collect(), merged.schema)
    return gold


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(st.lists(month, min_size=1, max_size=3))
def test_keys_are_unique_and_are_the_union_of_all_months(spark, months):
    gold = merge_all(spark, months)
    ids = [r[0] for r in gold.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {int(c) for rows in months for c, _ in rows}


@SETTINGS
@given(month, month)
def test_applying_a_month_twice_equals_once(spark, first, second):
    once = merge_all(spark, [first, second])
    again = upsert(once, silver(spark, second, AT[1]), MUNICIPALITIES, AT[1]).table
    assert as_set(again) == as_set(once)


@SETTINGS
@given(st.lists(month, min_size=2, max_size=3))
def test_result_does_not_depend_on_partitioning(spark, months):
    assert as_set(merge_all(spark, months, 1)) == as_set(merge_all(spark, months, 4))


def test_one_pass_rebuild_equals_the_monthly_replay(spark, data_root):
    from snapforge.operators.changes import rebuild_gold
    from snapforge.plans.history import final_gold, kept_months
    from snapforge.plans.inputs import raw_rows
    from snapforge.registry import ESTABLISHMENTS
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        replayed = final_gold(spark, data_dir, ESTABLISHMENTS)
        rebuilt = rebuild_gold(kept_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS),
                               ESTABLISHMENTS)
        assert as_set(rebuilt) == as_set(replayed)
