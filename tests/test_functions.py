"""Scalar cleaning rules and the row fingerprint, on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from snapforge.functions import (
    decode_labels,
    digits_only,
    flag,
    format_cnpj,
    normalize_text,
    parse_date,
    row_hash,
    to_long,
)
from snapforge.registry import STATUS_LABELS


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_accepts_only_real_eight_digit_dates(spark):
    got = one_column(spark, ["20240229", "20230229", "0", "00000000", "2024-01-01", "2024011", " 20240101", None],
                     parse_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_digits_only_keeps_empty_string_and_null(spark):
    assert one_column(spark, ["01001-000", "S/N", "(11) 3333-4444", None], digits_only) == \
        ["01001000", "", "1133334444", None]


def test_cnpj_mask_has_no_padding_and_null_propagates(spark):
    df = spark.createDataFrame([("12345678", "0001", "95"), ("123", "1", "9"), ("1", None, "2")],
                               "b string, o string, d string")
    got = [r[0] for r in df.select(format_cnpj(F.col("b"), F.col("o"), F.col("d"))).collect()]
    assert got == ["12.345.678/0001-95", "12.3./1-9", None]


def test_status_decoding_compares_untrimmed_codes(spark):
    got = one_column(spark, ["02", "08", "2", " 02", "99", None],
                     lambda c: decode_labels(c, STATUS_LABELS, "DESCONHECIDO"))
    assert got == ["ATIVA", "BAIXADA", "DESCONHECIDO", "DESCONHECIDO", "DESCONHECIDO", "DESCONHECIDO"]


def test_head_office_flag(spark):
    assert one_column(spark, ["1", "2", " 1", None], lambda c: flag(c, "1", "SIM", "NAO")) == \
        ["SIM", "NAO", "NAO", "NAO"]


def test_to_long_reads_signed_digit_runs_only(spark):
    assert one_column(spark, ["0007", " 7 ", "x", "7.5", None, "-3", "99999999999999999999"], to_long) == \
        [7, 7, None, None, None, -3, None]


def test_normalize_is_full_unicode_upper_and_strips_spaces_only(spark):
    got = one_column(spark, ["  são paulo ", "straße", "\tx\u00a0 ", "ab  cd"], normalize_text)
    assert got == ["SÃO PAULO", "STRASSE", "\tX\u00a0", "AB  CD"]
    assert one_column(spark, got, normalize_text) == got


def test_fingerprint_of_a_municipality(spark):
    df = spark.createDataFrame([(7107, "SAO PAULO")], "id long, name string")
    (h,) = df.select(row_hash(["id", "name"])).first()
    assert h == "0eaa4cae1a0087eb9e38996396ad084a66d01d4d89e574dcebedca4f340ad3e4"


def test_fingerprint_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b")], "x string, y string, z string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    assert hashes[0] == hashes[1] != hashes[2]
