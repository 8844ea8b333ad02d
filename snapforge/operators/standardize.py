"""Raw rows to Silver rows: typed, cleaned, stamped and fingerprinted.

Standardizing is a pure projection — no shuffle — so it runs at scan speed
and can be fused with whatever reads or writes around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from snapforge.functions import as_timestamp, normalize_text, null_timestamp, parse_date, row_hash
from snapforge.spec import TableSpec


def name_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Apply a positional column list; a width mismatch is an error."""
    names = list(names)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def map_columns(df: DataFrame, selector: Callable[[str, DataType], bool],
                fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column whose (name, type) the selector accepts,
    in one projection; other columns pass through in place."""
    return df.select(*[
        fn(F.col(f.name)).alias(f.name) if selector(f.name, f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])


def with_audit(df: DataFrame, spec: TableSpec, at: datetime | Column | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Append the load time, a NULL update time and the row fingerprint over
    the business columns, in the spec's order; ``carry`` columns follow,
    unhashed."""
    a = spec.audit
    return df.select(
        *[F.col(c) for c in spec.business_columns],
        as_timestamp(at).alias(a.loaded_at),
        null_timestamp().alias(a.updated_at),
        row_hash(spec.business_columns).alias(a.fingerprint),
        *[F.col(c) for c in carry],
    )


def clean(df: DataFrame, spec: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Dates, table rules and derived columns, then text normalization of
    every string column. Rules see the raw values: codes are decoded before
    any trimming, so this must run on raw rows only, and only once."""
    raw = {c: F.col(c) for c in spec.columns}
    dates = set(spec.date_columns())
    cleaned: dict[str, Column] = {}
    for c in spec.columns:
        if c in dates:
            cleaned[c] = parse_date(raw[c], spec.date_format)
        elif c in spec.rules:
            cleaned[c] = spec.rules[c](raw[c])
        else:
            cleaned[c] = raw[c]
    for name, rule in spec.derived:
        cleaned[name] = rule(cleaned)
    typed = df.select(*[cleaned[c].alias(c) for c in spec.business_columns], *carry)
    return map_columns(typed, lambda n, t: n not in carry and isinstance(t, StringType), normalize_text)


def standardize(df: DataFrame, spec: TableSpec, at: datetime | Column | None = None,
                carry: Sequence[str] = ()) -> DataFrame:
    """Raw layout rows to Silver rows: ``clean`` then the audit columns and
    fingerprint. Other input columns are dropped, except ``carry`` columns
    (such as the month), which are appended unchanged and not hashed."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: raw input lacks columns {missing}")
    carry = tuple(carry)
    if isinstance(at, Column):
        df = df.withColumn("__at", at)
        at = F.col("__at")
        return with_audit(clean(df.select(*spec.columns, *carry, "__at"), spec, carry + ("__at",)),
                          spec, at, carry)
    return with_audit(clean(df.select(*spec.columns, *carry), spec, carry), spec, at, carry)
