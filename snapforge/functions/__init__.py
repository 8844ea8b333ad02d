"""Scalar Column functions: cleaning rules, fingerprints and audit stamps."""

from snapforge.functions.cleaning import (
    decode_labels,
    digits_only,
    flag,
    format_cnpj,
    normalize_text,
    parse_date,
    to_long,
)
from snapforge.functions.fingerprint import (
    SEPARATOR,
    as_timestamp,
    null_mask,
    null_timestamp,
    row_hash,
)

__all__ = [
    "SEPARATOR", "as_timestamp", "decode_labels", "digits_only", "flag",
    "format_cnpj", "normalize_text", "null_mask", "null_timestamp",
    "parse_date", "row_hash", "to_long",
]
