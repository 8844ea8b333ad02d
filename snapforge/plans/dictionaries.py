"""Value dictionaries: every distinct raw value, its cleaned form and its
frequency, to review what the cleaning rules do to the real data.

Each dictionary aggregates first (map-side combined, one row per distinct
value per task) and applies the cleaning rule to the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapforge.functions import decode_labels, digits_only, flag, format_cnpj, normalize_text, parse_date, to_long
from snapforge.plans.inputs import raw_rows
from snapforge.registry import (
    BRANCH,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    HEAD_OFFICE_CODE,
    MUNICIPALITIES,
    STATUS_LABELS,
    STATUS_UNKNOWN,
)

DATE_COLUMNS = ("data_situacao_cadastral", "data_inicio_atividade", "data_situacao_especial")
CONTACT_COLUMNS = ("cep", "telefone_1", "telefone_2", "fax")


def value_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, raw_value, row_count) for every column and distinct value,
    NULL included."""
    long = df.unpivot([], list(columns), "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def date_dictionary(raw: DataFrame, fmt: str = "yyyyMMdd") -> DataFrame:
    """Every (date column, raw value) with the date it stands for and its frequency."""
    vc = value_counts(raw, DATE_COLUMNS)
    return vc.select("column_name", "raw_value", parse_date(F.col("raw_value"), fmt).alias("parsed"), "row_count")


def cnpj_dictionary(raw: DataFrame) -> DataFrame:
    """Every distinct raw (basico, ordem, dv) triple with its digits-only parts and display mask."""
    distinct = raw.select(F.col("cnpj_basico").alias("raw_basico"), F.col("cnpj_ordem").alias("raw_ordem"),
                          F.col("cnpj_dv").alias("raw_dv")).distinct()
    b, o, d = (digits_only(F.col(c)) for c in ("raw_basico", "raw_ordem", "raw_dv"))
    return distinct.select("raw_basico", "raw_ordem", "raw_dv", b.alias("cnpj_basico"), o.alias("cnpj_ordem"),
                           d.alias("cnpj_dv"), format_cnpj(b, o, d).alias("cnpj_completo"))


def code_dictionary(raw: DataFrame) -> DataFrame:
    """Every raw status code and head-office flag with its label and frequency."""
    vc = value_counts(raw, ("situacao_cadastral", "identificador_matriz_filial"))
    v = F.col("raw_value")
    label = (F.when(F.col("column_name") == "situacao_cadastral", decode_labels(v, STATUS_LABELS, STATUS_UNKNOWN))
              .otherwise(flag(v, HEAD_OFFICE_CODE, HEAD_OFFICE, BRANCH)))
    return vc.select("column_name", "raw_value", label.alias("label"), "row_count")


def municipality_code_dictionary(raw: DataFrame) -> DataFrame:
    """Every raw municipality code with the integer it reads as (or NULL) and its frequency."""
    vc = raw.groupBy(F.col("idMunicipio").alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return vc.select("raw_value", to_long(F.col("raw_value")).alias("code"), "row_count")


def text_dictionary(raw: DataFrame, column: str = "nome_fantasia") -> DataFrame:
    """Every raw value of a text column with its normalized form and frequency."""
    vc = raw.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return vc.select("raw_value", normalize_text(F.col("raw_value")).alias("normalized"), "row_count")


def contact_dictionary(raw: DataFrame) -> DataFrame:
    """Every non-NULL raw postal code or phone number with its digits-only form and frequency."""
    vc = value_counts(raw, CONTACT_COLUMNS).where(F.col("raw_value").isNotNull())
    return vc.select("column_name", "raw_value", digits_only(F.col("raw_value")).alias("digits"), "row_count")


# ---------------------------------------------------------------------------
# Jobs over a data folder, over every landed row.

def parse_registry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw date values of all landed establishment rows."""
    return date_dictionary(raw_rows(spark, data_dir, ESTABLISHMENTS))


def clean_cnpj_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw company-number triples of all landed establishment rows."""
    return cnpj_dictionary(raw_rows(spark, data_dir, ESTABLISHMENTS))


def decode_status_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw status codes and flags, exposing codes that decode as unknown."""
    return code_dictionary(raw_rows(spark, data_dir, ESTABLISHMENTS))


def cast_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw municipality codes, exposing codes that are not numbers."""
    return municipality_code_dictionary(raw_rows(spark, data_dir, MUNICIPALITIES))


def normalize_registry_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw trade names and their normalized form."""
    return text_dictionary(raw_rows(spark, data_dir, ESTABLISHMENTS))


def clean_contact_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw postal codes and phones, showing which collapse to ''."""
    return contact_dictionary(raw_rows(spark, data_dir, ESTABLISHMENTS))
