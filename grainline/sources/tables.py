"""Read the extracts of a dataset with their declared schema.

A source folder either holds one ``<table>.parquet`` per table, or one
sub-folder per dataset (``<root>/shop/orders.parquet``). Columns are selected by
name and cast to the declared types, so a missing column or a value that does
not fit fails the read loudly instead of being guessed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.datasets import TABLES, dataset_of
from grainline.model import TableSpec
from grainline.sources import fs


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    nested = f"{root}/{dataset_of(name)}/{name}.parquet"
    if fs.exists(spark, nested):
        return nested
    return f"{root}/{name}.parquet"


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` on the declared columns, in order, with declared types."""
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_table(spark: SparkSession, root: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """One table of the three datasets, typed by its spec. ``root`` is a source folder,
    or holds the tables themselves by name, which then need not be stored first."""
    rows = spark.read.parquet(table_path(spark, root, name)) if isinstance(root, str) else root[name]
    return typed(rows, TABLES[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def create_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Create an empty table with the declared schema at ``path``."""
    df = spark.createDataFrame([], spec.extract_schema)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def insert_rows(spark: SparkSession, spec: TableSpec, rows: list, path: str) -> DataFrame:
    """Append literal rows, given as tuples in column order or as dicts by
    column name (missing names are null), to the table at ``path``."""
    names = spec.column_names
    tuples = [tuple(r.get(n) for n in names) if isinstance(r, dict) else tuple(r) for r in rows]
    spark.createDataFrame(tuples, spec.extract_schema).write.mode("append").parquet(path)
    return typed(spark.read.parquet(path), spec)
