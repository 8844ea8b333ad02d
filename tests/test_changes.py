"""Deduplication, classification and the Gold merge on small invented tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from snapforge.operators.changes import (
    apply_updates,
    classify_changes,
    deduplicate,
    schema_differences,
    split_changes,
    upsert,
)
from snapforge.operators.standardize import standardize
from snapforge.registry import MUNICIPALITIES

T1 = dt.datetime(2025, 8, 5, 8, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 9, 5, 8, tzinfo=dt.timezone.utc)
KEYS = ["idMunicipio"]

# Two months of municipality lines, invented for the test.
MONTH_1 = [("7107", "sao paulo "), ("0005", "ALFA"), ("6001", "RIO"), ("6001", "RIO DE JANEIRO"),
           ("0009", "BETA"), ("x", "SEM CODIGO")]
MONTH_2 = [("7107", "SAO PAULO"), ("0005", "GAMA"), ("6001", None), ("0011", "DELTA"), ("x", "SEM CODIGO")]


def silver(spark, rows, at):
    raw = spark.createDataFrame(rows, "idMunicipio string, txtMunicipio string")
    return standardize(raw, MUNICIPALITIES, at)


def merged_twice(spark):
    first = upsert(None, silver(spark, MONTH_1, T1), MUNICIPALITIES, T1)
    gold1 = spark.createDataFrame(first.table.collect(), first.table.schema)
    second = upsert(gold1, silver(spark, MONTH_2, T2), MUNICIPALITIES, T2)
    rows = second.table.collect()
    return gold1, rows, second.counts()


def test_two_month_merge(spark):
    gold1, rows, counts = merged_twice(spark)
    assert gold1.count() == 5
    assert len(rows) == 7
    assert counts == {"new_rows": 2, "changed_rows": 2, "unchanged_rows": 1}
    by_id = {r["idMunicipio"]: r for r in rows if r["idMunicipio"] is not None}
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert (by_id[7107]["txtMunicipio"], by_id[7107]["sys_datimportacao"], by_id[7107]["sys_datatualizacao"]) == \
        ("SAO PAULO", t1, None)
    assert (by_id[5]["txtMunicipio"], by_id[5]["sys_datimportacao"], by_id[5]["sys_datatualizacao"]) == ("GAMA", t2, t2)
    # An incoming NULL keeps the stored name, but the incoming fingerprint is stored.
    assert by_id[6001]["txtMunicipio"] == "RIO DE JANEIRO" and by_id[6001]["sys_datatualizacao"] == t2
    assert by_id[6001]["sys_vlrhash"] == silver(spark, [("6001", None)], T2).first()["sys_vlrhash"]
    assert (by_id[9]["txtMunicipio"], by_id[9]["sys_datatualizacao"]) == ("BETA", None)
    assert (by_id[11]["txtMunicipio"], by_id[11]["sys_datimportacao"]) == ("DELTA", t2)
    assert sorted(r["sys_datimportacao"] for r in rows if r["idMunicipio"] is None) == [t1, t2]


def test_greatest_fingerprint_wins_not_the_last_line(spark):
    kept = deduplicate(silver(spark, MONTH_1, T1), KEYS).where(F.col("idMunicipio") == 6001).collect()
    assert [r["txtMunicipio"] for r in kept] == ["RIO DE JANEIRO"]


def test_classify_labels_and_replaces_old_status(spark):
    gold1, _, _ = merged_twice(spark)
    snap = silver(spark, MONTH_2, T2).withColumn("txtControleAtualizacao", F.lit("stale"))
    got = {(r["idMunicipio"], r["txtControleAtualizacao"])
           for r in classify_changes(snap, gold1, KEYS).collect()}
    assert got == {(7107, "TRATADO_ANTERIORMENTE"), (5, "ATUALIZADO"), (6001, "ATUALIZADO"),
                   (11, "NOVO"), (None, "NOVO")}
    assert {r[1] for r in classify_changes(snap, None, KEYS).select(*KEYS, "txtControleAtualizacao").collect()} \
        == {"NOVO"}


def test_upsert_equals_classify_deduplicate_update_and_append(spark):
    """The one-join merge against the step-by-step merge, on random months."""
    rng = random.Random(7)
    gold = None
    for month in range(4):
        at = dt.datetime(2025, 8 + month, 5, 8, tzinfo=dt.timezone.utc)
        rows = [(rng.choice(["1", "2", "3", "4", "x", None]), rng.choice(["A", "B", None])) for _ in range(12)]
        snap = silver(spark, rows, at)
        fast = upsert(gold, snap, MUNICIPALITIES, at).table
        if gold is None:
            slow = deduplicate(snap, KEYS)
        else:
            kept = deduplicate(classify_changes(snap, gold, KEYS), KEYS)
            inserts, updates = split_changes(kept)
            slow = apply_updates(gold, updates.drop("txtControleAtualizacao"), KEYS, at).unionByName(
                inserts.drop("txtControleAtualizacao"))
        assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)
        gold = spark.createDataFrame(fast.collect(), fast.schema)


def test_upsert_twice_changes_nothing_the_second_time(spark):
    gold1, rows, _ = merged_twice(spark)
    gold2 = spark.createDataFrame(rows, gold1.schema)
    again = upsert(gold2, silver(spark, [r for r in MONTH_2 if r[0] != "x"], T2), MUNICIPALITIES, T2)
    assert sorted(map(tuple, again.table.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert again.counts()["new_rows"] == 0 and again.counts()["changed_rows"] == 0


def test_schema_difference_is_named(spark):
    gold1, _, _ = merged_twice(spark)
    snap = silver(spark, MONTH_2, T2).withColumn("extra_note", F.lit("x"))
    diffs = schema_differences(snap, gold1)
    assert [(d.column_name, d.in_silver, d.in_gold, d.silver_type, d.gold_type) for d in diffs] == \
        [("extra_note", True, False, "string", None)]
    try:
        upsert(gold1, snap, MUNICIPALITIES, T2)
    except ValueError as exc:
        assert "extra_note" in str(exc)
    else:
        raise AssertionError("schema difference not reported")
