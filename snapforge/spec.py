"""Declarative description of one registry table.

A ``TableSpec`` holds everything the jobs need to know about a table: the
file prefix that routes archives to it, the positional column layout, the
business key and the cleaning rules. The operators are table-agnostic and
take a spec; the registry preset lives in ``snapforge.registry``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

ColumnRule = Callable[[Column], Column]
DerivedRule = Callable[[Mapping[str, Column]], Column]

# Change labels stored in the status column: new key, changed row, unchanged row.
STATUS_NEW = "NOVO"
STATUS_CHANGED = "ATUALIZADO"
STATUS_UNCHANGED = "TRATADO_ANTERIORMENTE"


@dataclass(frozen=True)
class AuditColumns:
    """Names of the bookkeeping columns appended after the business columns."""

    loaded_at: str = "sys_datimportacao"
    updated_at: str = "sys_datatualizacao"
    fingerprint: str = "sys_vlrhash"
    status: str = "txtControleAtualizacao"

    @property
    def stamped(self) -> tuple[str, str, str]:
        return (self.loaded_at, self.updated_at, self.fingerprint)


@dataclass(frozen=True)
class TableSpec:
    """One registry table.

    ``rules`` map a raw column to its cleaning expression; ``long_columns``
    are cast to integers instead; ``derived`` adds columns computed from the
    cleaned values (in order, after the layout). Columns whose name starts
    with ``date_prefix`` are parsed as ``yyyyMMdd`` dates. After the rules
    every string column is normalized (upper case, outer spaces removed).
    """

    name: str
    prefix: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    rules: Mapping[str, ColumnRule] = field(default_factory=dict)
    derived: tuple[tuple[str, DerivedRule], ...] = ()
    date_prefix: str = "data"
    date_format: str = "yyyyMMdd"
    audit: AuditColumns = AuditColumns()
    sep: str = ";"
    encoding: str = "ISO-8859-1"
    quote: str = '"'

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def business_columns(self) -> tuple[str, ...]:
        """Layout columns followed by derived ones: the fingerprinted columns."""
        return self.columns + tuple(name for name, _ in self.derived)

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return self.business_columns + self.audit.stamped

    def date_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c.startswith(self.date_prefix))
