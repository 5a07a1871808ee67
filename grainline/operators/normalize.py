"""Functional dependencies and lossless splits of flat tables.

``dependency_violations`` tests several dependencies ``lhs -> rhs`` in one
pass: every row is unpivoted into one (dependency, lhs, rhs) triple per
dependency, the triples are made distinct (combined map-side, so a hot lhs
value shrinks before its shuffle) and a second aggregate counts right-hand
values per left-hand value. Nulls count as one value; text compares exactly.

``same_multiset`` proves two DataFrames hold the same rows with the same
multiplicities: rows are tagged +1 and -1, summed per distinct row, and any
non-zero sum is a row missing on one side. Rows are told apart by 128 bits of hash,
so that their columns are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    return c.cast("string")


def dependency_violations(df: DataFrame, dependencies: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(dependency, lhs_value, n_values) where lhs determines several rhs values.

    ``dependencies`` lists (label, lhs column, rhs expression as text).
    """
    triples = df.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("dependency"), F.col(lhs).cast("long").alias("lhs_value"),
                 rhs.cast("string").alias("rhs"))
        for label, lhs, rhs in dependencies])))
    return (triples.distinct().groupBy("dependency", "lhs_value")
            .agg(F.count("*").alias("n_values")).where(F.col("n_values") > 1))


def content_hashes(columns: Sequence[str]) -> list[Column]:
    """Two independent hashes of the values of ``columns``, nulls and their places included."""
    content = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(0), *content), F.xxhash64(F.lit(1), *reversed(content))]


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    b = b.select(*[F.col(c).cast(a.schema[c].dataType).alias(c) for c in a.columns])
    first, second = content_hashes(a.columns)
    tagged = reduce(DataFrame.unionByName, [
        rows.select(first.alias("_first"), second.alias("_second"), F.lit(side).alias("_side"))
        for rows, side in ((a, 1), (b, -1))])
    unbalanced = tagged.groupBy("_first", "_second").agg(F.sum("_side").alias("_d")).where(F.col("_d") != 0)
    return unbalanced.limit(1).count() == 0


def rejoined(parts: Sequence[DataFrame]) -> DataFrame:
    """Join tables one after another on all columns they share with those before, null
    matching null."""
    joined = parts[0]
    for part in parts[1:]:
        shared = [c for c in part.columns if c in joined.columns]
        other = part.toDF(*[f"_{c}" if c in shared else c for c in part.columns])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shared])
        joined = joined.join(other, same).drop(*[f"_{c}" for c in shared])
    return joined
