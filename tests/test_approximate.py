"""Estimates and the closure model against brute force on the landed tables."""

import pytest
from pyspark.sql import functions as F

from snapforge.plans import model
from snapforge.plans.history import final_gold
from snapforge.plans.inputs import raw_rows
from snapforge.plans.snapshots import kept_months
from snapforge.registry import ESTABLISHMENTS


@pytest.fixture(scope="module")
def gold(spark, data_root):
    return final_gold(spark, f"{data_root}/sf0.01", ESTABLISHMENTS)


def test_closure_model_ranks_closures_above_chance(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = model.closure_risk_model(spark, data_dir)
    kept = kept_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS)
    truth = kept.where(F.col("ref_month") == "2026-01").select(
        *model.KEYS, (F.col("situacao_cadastral") == "BAIXADA").cast("int").alias("y"))
    pdf = scores.join(truth, model.KEYS).toPandas()
    assert len(pdf) == scores.count() and not pdf.duplicated(model.KEYS).any()
    assert pdf.closure_score.between(0, 1).all()
    pos, neg = pdf[pdf.y == 1].closure_score, pdf[pdf.y == 0].closure_score
    assert len(pos) >= 200
    ranks = pdf.closure_score.rank()
    auc = (ranks[pdf.y == 1].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.62
