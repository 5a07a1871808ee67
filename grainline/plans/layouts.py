"""Copies of the tables laid out for lookups by their foreign keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grainline.datasets import all_tables
from grainline.operators.layout import input_bytes, lookup_shares, write_tiled
from grainline.session import scratch_path, shared_dir
from grainline.sources.tables import read_table

FILE_BYTES = 256 * 1024 * 1024
# Tables from this size on are worth several files, however small these are.
MANY_ROWS, LEAST_FILES = 10_000, 20

_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_files", T.LongType()),
    T.StructField("read_share", T.DoubleType())])


def cluster_foreign_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write one copy of each table that has foreign keys to ``target``, exactly its rows,
    laid out for lookups by any of them. Returns for each key how many files the copy has
    and which share of them a lookup has to read."""
    shared_dir(spark)
    target, rows = target or scratch_path(spark, "by-foreign-key"), []
    for spec in all_tables():
        keys = [fk.column for fk in spec.foreign_keys]
        if keys:
            table = read_table(spark, source_dir, spec.name)
            n_rows = table.count()
            files = max(math.ceil(input_bytes(table) / FILE_BYTES), LEAST_FILES if n_rows >= MANY_ROWS else 1)
            copy = write_tiled(table, keys, f"{target}/{spec.name}.parquet", files)
            rows += [(spec.name, key, n_rows, *share) for key, share in lookup_shares(copy, keys).items()]
    return spark.createDataFrame(rows, _SCHEMA)
