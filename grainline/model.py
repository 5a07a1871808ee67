"""Declarative table and dataset specs.

A spec states what the source schemas state: column types, which columns may
be null, the primary key (always the first column), foreign keys, text date
columns with their pattern, documented value sets and the grain of each table.
Loads, checks and the data dictionary are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DATE = "yyyy-MM-dd"
MINUTE = "yyyy-MM-dd HH:mm"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    comment: str = ""


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    grain: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    text_dates: dict[str, str] = field(default_factory=dict)
    domains: dict[str, tuple] = field(default_factory=dict)
    key_assigned: bool = False             # extracts may lack keys; the load gives new ones

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def schema(self) -> T.StructType:
        """The declared schema; required columns are marked not nullable."""
        return T.StructType([
            T.StructField(c.name, c.dtype, c.nullable, {"comment": c.comment})
            for c in self.columns])

    @property
    def extract_schema(self) -> T.StructType:
        """The schema extracts are read and written with: every column may
        hold a null, since Spark enforces no NOT NULL and the load checks
        report such rows instead of failing on the first one."""
        return T.StructType([
            T.StructField(c.name, c.dtype, True, {"comment": c.comment}) for c in self.columns])


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    tables: tuple[TableSpec, ...]          # parents before children
    typed_view: str = ""                   # name of the typed view over the fact table
    typed_table: str = ""

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"{self.name} has no table {name}")

    @property
    def table_names(self) -> list[str]:
        return [t.name for t in self.tables]
