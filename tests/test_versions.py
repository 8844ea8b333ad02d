"""Kept Gold versions: catalogue, rollback and retention."""

from datetime import datetime, timezone

import pytest
from snapforge.plans.history import replay_history
from snapforge.registry import MUNICIPALITIES
from snapforge.sources import storage
from snapforge.sources.versions import expired, reading, remove_expired, versions

# Rows invented for the test; a row without a code belongs to Gold once per month.
MONTHS = {"2025-01": [("1", "one"), (None, "none")], "2025-02": [("1", "uno"), ("2", "two"), (None, "none")], "2025-03": [("3", "three")]}


@pytest.fixture()
def gold(spark, tmp_path):
    rows = [(code, name, month) for month, lines in MONTHS.items() for code, name in lines]
    raw = spark.createDataFrame(rows, "idMunicipio string, txtMunicipio string, ref_month string").cache()
    path = f"{tmp_path}/gold"
    replay_history(spark, raw, MUNICIPALITIES, path)
    return raw, path


def test_retention_spares_readers_and_what_others_wrote(spark, gold, monkeypatch):
    _, path = gold
    start = versions(spark, path)
    assert remove_expired(spark, path) == []
    assert [v.month for v in expired(start, published_before=datetime(2026, 1, 1, tzinfo=timezone.utc))] == ["2025-01", "2025-02"]
    assert [v.month for v in expired(start, published_before=datetime(2025, 2, 5, 8, tzinfo=timezone.utc))] == ["2025-01"]
    with reading(spark, start[0].path) as rows:
        assert [v.month for v in remove_expired(spark, path, keep_last=1)] == ["2025-02"]
        assert rows.count() == 2
    monkeypatch.setattr(storage, "_OWN_RUNS", set())
    assert remove_expired(spark, path, keep_last=1) == []
    monkeypatch.undo()
    assert [v.month for v in remove_expired(spark, path, keep_last=1)] == ["2025-01"]
    assert remove_expired(spark, path, keep_last=1) == []
    assert [v.month for v in versions(spark, path)] == ["2025-03"]
    with pytest.raises(FileNotFoundError), reading(spark, start[0].path):
        pass
