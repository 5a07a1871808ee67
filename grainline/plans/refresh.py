"""Bring a published dataset up to date by looking only at what changed.

Rows of the published version and of the next extract are matched by their keys,
with a hash in place of their other columns, and only what differs is kept. Then only those rows are checked that a
change can have broken: new and changed rows against all rules, and rows that refer to
a parent that went away. Everything else passed when it was published. The outcome is
that of a full reload: the next version is published whole if all checks pass, and
otherwise the one before stays current.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import DATASETS
from grainline.model import TableSpec
from grainline.operators.integrity import orphan_values, row_faults
from grainline.operators.normalize import content_hashes
from grainline.plans.cleaning import BROADCAST_VALUES
from grainline.session import scratch_path, shared_dir
from grainline.sources import versioned
from grainline.sources.tables import read_table, typed

ADDED, REMOVED, CHANGED, UNCHANGED = CHANGES = ("added", "removed", "changed", "unchanged")

REFRESH_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())] + [T.StructField(f"n_{c}", T.LongType()) for c in CHANGES]
    + [T.StructField("published", T.BooleanType())])


def compare_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key``, its ``change`` and ``n_new``, the rows that hold it in ``new``. Two nulls
    are equal. ``old`` holds each key once. Only keys and hashes are shuffled; one hash is
    enough, as rows are only compared with those of their own key."""
    def hashed(rows: DataFrame, is_new: int) -> DataFrame:
        others = [c for c in old.columns if c != key]
        return rows.select(key, F.lit(is_new).alias("is_new"), content_hashes(others)[0].alias("content"))

    per_key = hashed(old, 0).unionByName(hashed(new, 1)).groupBy(key).agg(
        F.count("*").alias("n"), F.sum("is_new").alias("n_new"),
        F.min("content").alias("first"), F.max("content").alias("last"))
    return per_key.select(key, "n_new", F.when(F.col("n_new") == F.col("n"), ADDED).when(F.col("n_new") == 0, REMOVED)
                          .when(F.col("first") == F.col("last"), UNCHANGED).otherwise(CHANGED).alias("change"))


def _touched(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new and changed ``rows``, stored. Their keys are sent to every task unless there
    are too many, so that ``rows`` stay where they are."""
    keys = changes.where(F.col("change").isin(ADDED, CHANGED)).select(key)
    few = keys.count() <= BROADCAST_VALUES
    return rows.join(F.broadcast(keys) if few else keys, key, "left_semi").checkpoint()


def _passes(spec: TableSpec, new: dict[str, DataFrame], changes: dict[str, DataFrame], n_unchanged: int) -> bool:
    """Whether the next rows of a table keep all rules, given that the published ones do."""
    own = changes[spec.name]
    if not own.where(F.col(spec.key).isNull() | (F.col("n_new") > 1)).isEmpty():
        return False
    rows = _touched(new[spec.name], own, spec.key) if n_unchanged else new[spec.name]
    faults = row_faults(rows, spec).first()
    if faults["n_null_errors"] or faults["n_bad_dates"]:
        return False
    for fk in spec.foreign_keys:
        if not orphan_values(rows, fk.column, new[fk.parent], fk.parent_key).isEmpty():
            return False
        gone = changes[fk.parent].where(F.col("change") == REMOVED).select(F.col(fk.parent_key).alias(fk.column))
        if not gone.isEmpty() and not new[spec.name].select(fk.column).join(gone, fk.column, "left_semi").isEmpty():
            return False
    return True


def refresh_dataset(spark: SparkSession, dataset: str, source_dir: str | Mapping[str, DataFrame],
                    warehouse: str) -> DataFrame:
    """Publish the extracts of ``source_dir`` as the next version of ``dataset`` in
    ``warehouse`` if they pass; return what changed in each table.

    Where nothing changed, the current version stays. Where nothing was published yet,
    every row is new."""
    shared_dir(spark)
    spec = DATASETS[dataset]
    current = versioned.current_version(spark, warehouse, dataset)
    new = {t.name: read_table(spark, source_dir, t.name) for t in spec.tables}
    changes, counts = {}, {}
    for t in spec.tables:
        old = typed(spark.read.parquet(f"{current}/{t.name}"), t) if current else new[t.name].limit(0)
        differs = (F.col("change") != UNCHANGED) | F.col(t.key).isNull() | (F.col("n_new") > 1)
        changes[t.name] = compare_by_key(old, new[t.name], t.key).where(differs).checkpoint()
        # A removed key stands for one row, others for all that hold them.
        found = dict(changes[t.name].where(F.col("change") != UNCHANGED).groupBy("change")
                     .agg(F.sum(F.greatest("n_new", F.lit(1)))).collect())
        counts[t.name] = found | {UNCHANGED: new[t.name].count() - found.get(ADDED, 0) - found.get(CHANGED, 0)}
    passed = all(_passes(t, new, changes, counts[t.name][UNCHANGED]) for t in spec.tables)
    if passed and (current is None or any(set(c) - {UNCHANGED} for c in counts.values())):
        version = versioned.new_version(spark, warehouse, dataset)
        for t in spec.tables:
            versioned.write_table(new[t.name], version, t.name)
        versioned.publish(spark, version, f"{dataset} refreshed")
    return spark.createDataFrame([(t, *(counts[t].get(c, 0) for c in CHANGES), passed) for t in spec.table_names],
                                 REFRESH_SCHEMA)


def refresh_datasets(spark: SparkSession, source_dir: str | Mapping[str, DataFrame],
                     warehouse: str | None = None) -> DataFrame:
    """Refresh all three datasets, each on its own; return what changed in each table."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    rows = [row for dataset in DATASETS for row in refresh_dataset(spark, dataset, source_dir, warehouse).collect()]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
