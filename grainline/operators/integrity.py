"""Integrity checks driven by a table spec.

Spark's Parquet tables enforce no key, foreign key or NOT NULL constraint, so
each check returns a DataFrame of violations. Every check aggregates on the
executors; only summaries of bounded size ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions.dates import is_bad_text_date
from grainline.model import TableSpec
from grainline.operators.skew import hot_keys, skew_join
from grainline.session import shared_dir


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def side_by_side(rows: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row, one column per name.

    Each aggregate becomes a labelled (name, value) row; a union and one
    conditional aggregate put them side by side, with no cross join.
    """
    labelled = union_all([df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast("long").alias("_v"))
                          for name, df in rows.items()])
    return labelled.agg(*[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in rows])


def violating_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(key, n_rows) for null keys and keys held by several rows.

    Only the key column is shuffled, combined map-side.
    """
    key = spec.key
    return (df.groupBy(key).agg(F.count("*").alias("n_rows"))
            .where(F.col(key).isNull() | (F.col("n_rows") > 1)))


def key_versions(df: DataFrame, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """(key_value, n_rows, n_versions) for the violating ``keys`` (key, n_rows).

    Whole rows are grouped only for those keys, spread by all columns, so
    neither repeated rows nor a hot key meet in one task unreduced.
    """
    key = spec.key
    suspects = df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")
    versions = (suspects.unionByName(df.where(F.col(key).isNull()))
                .groupBy(*df.columns).count()
                .groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("n_versions")))
    return keys.join(versions, F.col(key).eqNullSafe(F.col("_k"))).select(
        F.col(key).cast("long").alias("key_value"), "n_rows", "n_versions")


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(key_value, n_rows, n_versions) for null keys and keys held twice."""
    return key_versions(df, spec, violating_keys(df, spec))


def key_violations_of(tables: dict[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """(table_name, key_value, n_rows, n_versions) over many tables.

    The violating keys of all tables are found in one job and checkpointed.
    Only tables that have any get the second, whole-row pass, which joins them
    to their keys; the planner picks the join by their size.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    shared_dir(spark)
    found = union_all([
        violating_keys(df, spec).select(F.lit(name).alias("table_name"),
                                        F.col(spec.key).cast("long").alias("key_value"), "n_rows")
        for name, (df, spec) in tables.items()]).checkpoint()
    affected = {r[0] for r in found.select("table_name").distinct().collect()}
    frames = []
    for name, (df, spec) in tables.items():
        if name in affected:
            keys = found.where(F.col("table_name") == name).select(
                F.col("key_value").cast(df.schema[spec.key].dataType).alias(spec.key), "n_rows")
            frames.append(key_versions(df, spec, keys).select(F.lit(name).alias("table_name"), "*"))
    if not frames:
        return spark.createDataFrame(
            [], "table_name string, key_value bigint, n_rows bigint, n_versions bigint")
    return union_all(frames)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(orphan_value, n_rows): non-null child values absent from the parent.

    Child values are counted before the anti-join, so a value used by a
    third of the rows reaches the join as a single row.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return counts.join(keys, column, "left_anti").select(
        F.col(column).cast("long").alias("orphan_value"), "n_rows")


def orphan_row_count(child: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """One-row DataFrame ``n_orphans``: rows with at least one orphan foreign key.

    Each foreign key's orphan values are found once, with their row counts, and
    checkpointed. When at most one key has orphans, the answer is the sum of
    those counts and no child row is joined. Otherwise a row with two orphan
    keys must count once, so child rows are flagged by a skew-safe join.
    """
    spark = child.sparkSession
    shared_dir(spark)
    present = []
    for fk in spec.foreign_keys:
        values = orphan_values(child, fk.column, parents[fk.parent], fk.parent_key).checkpoint()
        if not values.isEmpty():
            present.append((fk.column, values))
    if not present:
        return spark.range(1).select(F.lit(0).cast("long").alias("n_orphans"))
    if len(present) == 1:
        return present[0][1].agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_orphans"))
    flagged = child.groupBy(*[column for column, _ in present]).agg(F.count("*").alias("_n"))
    flags = []
    for i, (column, values) in enumerate(present):
        marks = values.select(F.col("orphan_value").alias(column), F.lit(True).alias(f"_o{i}"))
        flagged = skew_join(flagged, marks, column, "left", hot=hot_keys(child, column))
        flags.append(F.col(f"_o{i}").isNotNull())
    any_orphan = reduce(lambda a, b: a | b, flags)
    return flagged.agg(F.coalesce(F.sum(F.when(any_orphan, F.col("_n"))), F.lit(0))
                       .cast("long").alias("n_orphans"))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def row_faults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: n_rows, n_null_errors (rows with a null in a required column)
    and n_bad_dates (rows with a non-null text date that does not read)."""
    nulls = any_of([F.col(c).isNull() for c in spec.required])
    bad = any_of([is_bad_text_date(F.col(c), p) for c, p in spec.text_dates.items()])
    return df.agg(F.count("*").alias("n_rows"),
                  F.count_if(nulls).alias("n_null_errors"),
                  F.count_if(bad).alias("n_bad_dates"))


def null_counts(df: DataFrame, columns: list[str], with_rows: bool = False) -> DataFrame:
    """(column_name, n_null[, n_rows]) from a single aggregate over ``df``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    row = df.agg(F.count("*").alias("_rows"), *aggs)
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"),
                       F.col("_rows").alias("n_rows")) for i, c in enumerate(columns)]
    out = row.select(F.inline(F.array(*fields)))
    return out if with_rows else out.drop("n_rows")


def bad_text_dates(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """(bad_value, n_rows) for non-null texts that do not read under ``pattern``."""
    return (df.where(is_bad_text_date(F.col(column), pattern))
            .groupBy(F.col(column).alias("bad_value")).agg(F.count("*").alias("n_rows")))


def out_of_domain(df: DataFrame, column: str, allowed: tuple) -> DataFrame:
    """(value, n_rows) for non-null values outside ``allowed``, compared exactly."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.cast("string").alias("value")).agg(F.count("*").alias("n_rows")))


def repeat_counts(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_distinct_rows, n_repeats (nulls equal to nulls)."""
    per_row = df.groupBy(*df.columns).count()
    return per_row.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_rows"),
                       F.count("*").alias("n_distinct_rows")).withColumn(
        "n_repeats", F.col("n_rows") - F.col("n_distinct_rows"))
