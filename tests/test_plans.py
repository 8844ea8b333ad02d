"""Physical plan shapes that the jobs rely on to scale."""

from snapforge.operators.changes import upsert
from snapforge.plans.history import first_load_table, standardized_month
from snapforge.plans.inputs import load_time
from snapforge.registry import ESTABLISHMENTS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_standardize_is_one_scan_with_pushdown_and_no_python(spark, small_dir):
    p = plan(spark, standardized_month(spark, small_dir, ESTABLISHMENTS, "2025-09"))
    assert "EqualTo(ref_month,2025-09)" in p
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_upsert_shuffles_each_side_once_and_limits_before_the_shuffle(spark, small_dir):
    gold = spark.read.parquet(first_load_table(spark, small_dir, ESTABLISHMENTS, "2025-08"))
    merged = upsert(gold, standardized_month(spark, small_dir, ESTABLISHMENTS, "2025-09"), ESTABLISHMENTS,
                    load_time("2025-09")).table
    p = plan(spark, merged)
    tree = p.split("\n\n")[0]
    assert tree.count("Exchange") == 2
    # The rank filter runs as a partial window group limit below the shuffle.
    assert tree.index("WindowGroupLimit") < tree.rindex("Exchange") < tree.rindex("WindowGroupLimit")
    assert "FullOuter" in tree
    assert not any(n in p for n in PYTHON_NODES)
