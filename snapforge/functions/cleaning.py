"""Column-level cleaning rules for raw registry text.

Every function maps raw string Columns to cleaned Columns with built-in
Spark expressions only, so they stay inside whole-stage code generation.
None of them raises on dirty input: junk becomes NULL, as the monthly
files are full of it and one bad value must never stop a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "^[0-9]{8}$"
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def parse_date(c: Column, fmt: str = "yyyyMMdd") -> Column:
    """Compact date text to a date; anything but eight digits forming a real
    calendar date gives NULL ('0', '2024-01-01', '20230229', '2024011')."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, fmt))


def digits_only(c: Column) -> Column:
    """Keep the characters 0-9 only; NULL stays NULL, 'S/N' becomes ''."""
    return F.regexp_replace(c, "[^0-9]", "")


def format_cnpj(base: Column, order: Column, check: Column) -> Column:
    """Display mask BB.BBB.BBB/OOOO-DD built from cleaned parts, with no
    padding and no check-digit test; NULL when any part is NULL."""
    return F.concat(
        F.substring(base, 1, 2), F.lit("."),
        F.substring(base, 3, 3), F.lit("."),
        F.substring(base, 6, 3), F.lit("/"),
        order, F.lit("-"), check,
    )


def decode_labels(c: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-match code decoding; values are compared untrimmed, and
    anything else, NULL included, gets ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, label) if expr is None
                else expr.when(c == code, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def flag(c: Column, match: str, yes: str, no: str) -> Column:
    """Two-valued flag: exactly ``match`` gives ``yes``; all else, NULL too, ``no``."""
    return F.when(c == match, yes).otherwise(no)


def to_long(c: Column) -> Column:
    """Integer code: surrounding white space ignored, an optionally signed run
    of decimal digits read as a 64-bit integer; anything else NULL."""
    digits = F.regexp_extract(c, INTEGER_PATTERN, 1)
    return F.when(c.rlike(INTEGER_PATTERN), digits.try_cast("long"))


def normalize_text(c: Column) -> Column:
    """Full Unicode upper case, then strip leading and trailing U+0020 only;
    tabs, no-break spaces and accents stay."""
    return F.trim(F.upper(c))
