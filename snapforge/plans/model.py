"""Closure risk: which active establishments close in the following month.

Training examples come from consecutive monthly snapshots: a key active in
month P and present in month P+1 is an example, labelled 1 when its status
in P+1 is BAIXADA (closed). Features use only the row of month P.

The model is a smoothed naive-Bayes score: for every categorical feature,
the closure rate of each value (shrunk toward the overall rate with
``prior_weight`` pseudo-examples) gives a log-odds shift, and the shifts
are summed. Fitting is one grouped count over the unpivoted features; the
fitted table holds one row per feature value, so applying it is a join to
small, size-checked broadcast sides. Everything stays in Spark: no example, score
or key passes through the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapforge.operators.changes import all_present
from snapforge.operators.joins import broadcast_if_small
from snapforge.plans.inputs import months_of, raw_rows
from snapforge.plans.snapshots import kept_months, month_index
from snapforge.registry import ESTABLISHMENTS, STATUS_ACTIVE, STATUS_CLOSED
from snapforge.sources.storage import work_root

KEYS = list(ESTABLISHMENTS.keys)


def closure_features() -> dict[str, Column]:
    """Categorical features of a snapshot row, as strings."""
    start_year = F.year("data_inicio_atividade")
    status_year = F.year("data_situacao_cadastral")
    return {
        "email_missing": F.col("email").isNull().cast("string"),
        "second_phone_missing": F.col("telefone_2").isNull().cast("string"),
        "fax_missing": F.col("fax").isNull().cast("string"),
        "start_period": F.coalesce((F.floor(start_year / 5) * 5).cast("string"), F.lit("unknown")),
        "status_period": F.coalesce((F.floor(status_year / 5) * 5).cast("string"), F.lit("unknown")),
        "activity_division": F.coalesce(F.substring("cnae_fiscal_principal", 1, 2), F.lit("unknown")),
        "state": F.coalesce(F.col("uf"), F.lit("unknown")),
        "head_office": F.col("identificador_matriz_filial"),
        "has_trade_name": F.col("nome_fantasia").isNotNull().cast("string"),
        "has_secondary_activities": F.col("cnae_fiscal_secundaria").isNotNull().cast("string"),
    }


def transitions_to_next(kept: DataFrame) -> DataFrame:
    """Each key's row with the status of the same key in the next month, when
    the key is present in the very next month (one window over the key)."""
    w = Window.partitionBy(*KEYS).orderBy("__m")
    return (kept.where(all_present(KEYS))
                .withColumn("__m", month_index())
                .withColumn("__next_m", F.lead("__m").over(w))
                .withColumn("next_status", F.lead("situacao_cadastral").over(w))
                .where(F.col("__next_m") == F.col("__m") + 1)
                .drop("__m", "__next_m"))


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """``df`` plus one ``f_<name>`` column per feature."""
    return df.select(*df.columns, *[c.alias(f"f_{n}") for n, c in features.items()])


@dataclass
class ClosureModel:
    """Base log-odds plus a (feature, value) -> log-odds shift table."""

    base_logit: float
    shifts: DataFrame
    feature_names: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``f_<feature>`` columns) plus ``closure_score`` in [0, 1].

        The shift table has one row per feature value; each feature's slice
        is joined as a size-checked broadcast, so scoring never shuffles."""
        logit = F.lit(self.base_logit)
        out = rows
        for name in self.feature_names:
            table = self.shifts.where(F.col("feature") == name).select(
                F.col("value").alias(f"f_{name}"), F.col("shift").alias(f"w_{name}"))
            out = out.join(broadcast_if_small(table), f"f_{name}", "left")
            logit = logit + F.coalesce(F.col(f"w_{name}"), F.lit(0.0))
        return out.withColumn("closure_score", 1.0 / (1.0 + F.exp(-logit)))


def _logit(p):
    return F.log(p / (1 - p))


def fit_closure_model(examples: DataFrame, feature_names: list[str], prior_weight: float = 20.0) -> ClosureModel:
    """Fit the per-value log-odds shifts from labelled examples (``label``)
    in one pass: features are unpivoted and counted in one aggregation."""
    n, pos = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    # Overall closure rate, with one pseudo-positive and one pseudo-negative.
    base = ((pos or 0) + 1) / (n + 2)
    long = examples.unpivot(["label"], [f"f_{c}" for c in feature_names], "feature", "value")
    counts = (long.groupBy(F.substring("feature", 3, 1000).alias("feature"), "value")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")))
    rate = (F.col("pos") + F.lit(prior_weight * base)) / (F.col("n") + F.lit(prior_weight))
    shifts = counts.select("feature", "value", (_logit(rate) - math.log(base / (1 - base))).alias("shift"))
    return ClosureModel(math.log(base / (1 - base)), shifts.checkpoint(), list(feature_names))


def closure_scores(kept: DataFrame, score_month: str, features: Mapping[str, Column] | None = None) -> DataFrame:
    """Train on every pair of consecutive months before ``score_month`` and
    score the keys active in ``score_month`` and present in the month after.
    The label of the scored month is never used for training. The labelled
    pairs are checkpointed once (lineage cut) and read by fit and score."""
    work_root(kept.sparkSession)
    features = dict(features or closure_features())
    pairs = with_features(transitions_to_next(kept).where(F.col("situacao_cadastral") == STATUS_ACTIVE), features)
    labelled = (pairs.select(*KEYS, "ref_month", *[f"f_{n}" for n in features],
                             (F.col("next_status") == STATUS_CLOSED).cast("int").alias("label"))
                     .checkpoint())
    train = labelled.where(F.col("ref_month") < score_month)
    scored = labelled.where(F.col("ref_month") == score_month)
    model = fit_closure_model(train, list(features))
    return model.score(scored).select(*KEYS, "closure_score")


def closure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure scores of the keys active in the second-to-last landed month,
    learned from all earlier month pairs."""
    raw = raw_rows(spark, data_dir, ESTABLISHMENTS)
    return closure_scores(kept_months(raw, ESTABLISHMENTS), months_of(raw)[-2])
