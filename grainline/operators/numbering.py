"""Gap-free row numbers in a total order, computed on every partition.

A window ``row_number()`` without ``partitionBy`` pulls the whole table into
one task. Instead the rows are range-partitioned on the order and sorted
within each partition, then checkpointed to the shared folder so partitions
and their row order are fixed even if executors are lost and tasks rerun.
``monotonically_increasing_id`` then carries (partition, position) for every
row; the per-partition row counts, one small row per partition, give each
partition its starting offset, and a broadcast of those offsets numbers all
rows without moving them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.session import shared_dir

_POSITION_BITS = 33
# Rows per range partition when the partition count follows the row count.
ROWS_PER_PARTITION = 2_000_000


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    ``order`` must be a total order up to rows that are interchangeable;
    rows equal in every ordering column receive consecutive numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = min(ceiling, max(1, -(-df.count() // ROWS_PER_PARTITION)))
    n = partitions
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _POSITION_BITS)
    position = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    counts = sorted(tagged.groupBy(part.alias("_part")).count().collect())
    starts = [0, *accumulate(c["count"] for c in counts)][:-1]
    offsets = spark.createDataFrame(
        [(c["_part"], s) for c, s in zip(counts, starts)],
        T.StructType([T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())]))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.lit(start) + F.col("_offset") + position).cast("long"))
            .drop("_mid", "_part", "_offset"))


def fill_missing_keys(df: DataFrame, key: str, order: Sequence[Column],
                      start_after: int | None = None) -> DataFrame:
    """Give rows whose ``key`` is null the ids after the highest key in use.

    ``start_after`` defaults to the largest non-null key of ``df`` (0 when
    there is none). New ids follow ``order`` with no gaps; rows that had a key
    keep it.
    """
    if start_after is None:
        start_after = df.agg(F.max(key)).first()[0] or 0
    columns = df.columns
    numbered = number_rows(df.where(F.col(key).isNull()).drop(key), order, out=key,
                           start=start_after + 1).select(*columns)
    return df.where(F.col(key).isNotNull()).unionByName(numbered)


def append_with_keys(existing: DataFrame, new: DataFrame, key: str,
                     order: Sequence[Column]) -> DataFrame:
    """``existing`` plus ``new`` rows numbered from ``max(existing.key) + 1``."""
    top = existing.agg(F.max(key)).first()[0] or 0
    columns = existing.columns
    numbered = number_rows(new.drop(key) if key in new.columns else new, order, out=key,
                           start=top + 1).select(*columns)
    return existing.unionByName(numbered)
