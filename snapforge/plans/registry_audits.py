"""Histories and checks of the registry: versions of establishments, survival, wrong numbers,
unknown municipalities, and how Gold is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapforge.operators.joins import broadcast_if_small, numeric_code
from snapforge.operators.standardize import standardize
from snapforge.operators.timeline import timeline
from snapforge.plans.history import final_gold, kept_months, replay_history
from snapforge.plans.inputs import load_time_of, months_of, raw_rows
from snapforge.registry import ESTABLISHMENTS, MUNICIPALITIES, STATUS_CLOSED
from snapforge.sources.storage import scratch_dir

# Weights of the 12 digits of an establishment number in its two check digits; the second one
# also counts the first, with weight 2.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3)
#: Parts that Gold is stored in; at least as many as shuffles use, or Spark prefers to shuffle Gold.
STORED_PARTS = 16


def establishment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each establishment has had in Gold, with the months it was valid."""
    return timeline(kept_months(raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS), ESTABLISHMENTS)


def check_digits(number: Column) -> Column:
    """The two check digits of a text of 12 digits: 11 less the weighted sum's remainder by 11, and 0 for 10 or 11."""
    weighted = lambda weights: reduce(lambda a, b: a + b, [F.substring(number, k + 1, 1).try_cast("int") * w for k, w in enumerate(weights)])
    digit = lambda total: (11 - total % 11) % 11 % 10
    first = digit(weighted(FIRST_WEIGHTS))
    return F.concat(first.cast("string"), digit(weighted(SECOND_WEIGHTS) + first * 2).cast("string"))


def wrong_check_digits(est: DataFrame) -> DataFrame:
    """Distinct complete establishment numbers whose check digits are not the expected ones.

    ``expected_dv`` is NULL, and the number counts as wrong, when a part has another length.
    """
    parts = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
    numbers = est.select(*parts).where(" AND ".join(f"{c} IS NOT NULL" for c in parts)).distinct()
    fits = F.col("cnpj_basico").rlike("^[0-9]{8}$") & F.col("cnpj_ordem").rlike("^[0-9]{4}$")
    expected = F.when(fits, check_digits(F.concat("cnpj_basico", "cnpj_ordem")))
    return numbers.withColumn("expected_dv", expected).where(~F.col("cnpj_dv").eqNullSafe(F.col("expected_dv")))


def check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment numbers in Gold whose check digits are wrong."""
    return wrong_check_digits(final_gold(spark, data_dir, ESTABLISHMENTS))


def survival(est: DataFrame, last_year: int) -> DataFrame:
    """Per start year and number of years after it, the establishments not yet closed at that year's end.

    Establishments are counted once by start year and closing year; the years in between are
    generated from these few rows, not per establishment. Those closed at an unknown date are left out.
    """
    start, closed = F.year("data_inicio_atividade"), F.coalesce(F.col("situacao_cadastral") == STATUS_CLOSED, F.lit(False))
    known = est.where((start <= last_year) & (~closed | F.col("data_situacao_cadastral").isNotNull()))
    lived = F.when(closed, F.greatest(F.year("data_situacao_cadastral") - start, F.lit(0)))
    closings = known.groupBy(start.alias("start_year"), lived.alias("years_after")).agg(F.count("*").alias("closed"))
    years = closings.groupBy("start_year").agg(F.sum("closed").alias("started"))
    years = years.withColumn("years_after", F.explode(F.sequence(F.lit(0), last_year - F.col("start_year"))))
    so_far = Window.partitionBy("start_year").orderBy("years_after")
    left = F.col("started") - F.sum(F.coalesce("closed", F.lit(0))).over(so_far)
    return (years.join(closings, ["start_year", "years_after"], "left")
                 .select("start_year", "years_after", "started", left.alias("surviving"))
                 .withColumn("survival_rate", F.col("surviving") / F.col("started")))


def survival_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each year's new establishments were still open after each year up to 2025."""
    return survival(final_gold(spark, data_dir, ESTABLISHMENTS), 2025)


def municipality_orphans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes of each month's establishments that the municipality snapshot in force does not
    know: that month's, or the latest one before it when the month has none."""
    est, mun = raw_rows(spark, data_dir, ESTABLISHMENTS), raw_rows(spark, data_dir, MUNICIPALITIES)
    dimension = months_of(mun)
    in_force = [(m, max((d for d in dimension if d <= m), default=None)) for m in months_of(est)]
    in_force = F.broadcast(spark.createDataFrame(in_force, "ref_month string, municipality_month string"))
    silver = standardize(est, ESTABLISHMENTS, load_time_of(F.col("ref_month")), carry=("ref_month",))
    known = standardize(mun, MUNICIPALITIES, load_time_of(F.col("ref_month")), carry=("ref_month",))
    known = known.select(F.col("ref_month").alias("municipality_month"), F.col("idMunicipio").alias("__code")).where("__code IS NOT NULL").distinct()
    rows = silver.select("ref_month", "idMunicipio", *ESTABLISHMENTS.keys).join(in_force, "ref_month")
    rows = rows.withColumn("__code", numeric_code(F.col("idMunicipio")))
    unknown = rows.join(broadcast_if_small(known), ["municipality_month", "__code"], "left_anti")
    return (unknown.select("ref_month", "idMunicipio", "municipality_month", *ESTABLISHMENTS.keys).distinct()
                   .groupBy("ref_month", "idMunicipio", "municipality_month").agg(F.count("*").alias("establishments")))


def keyed_gold_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold stored by company number through every monthly merge: each company's part and rows."""
    path = f"{scratch_dir(spark, 'keyed-gold')}/{ESTABLISHMENTS.name}"
    replay_history(spark, raw_rows(spark, data_dir, ESTABLISHMENTS), ESTABLISHMENTS, path, parts=STORED_PARTS)
    part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")
    return (spark.read.parquet(path).select("cnpj_basico", part.alias("storage_part"))
                 .groupBy("cnpj_basico", "storage_part").agg(F.count("*").alias("establishments")))
