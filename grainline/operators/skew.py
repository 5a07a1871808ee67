"""Joins of a large fact to a dimension on a key that may be hot.

One key may hold a large share of the fact (one product on a tenth of all
order lines, one account with a large part of the ledger). A plain shuffle
join sends all of those rows to one task. ``skew_join`` finds the hot keys
with one pass over the key column, spreads the fact rows
of each hot key over as many buckets as it has partitions' worth of rows, by
a deterministic hash of the row, and replicates only that key's dimension
rows once per bucket. Cold keys join unchanged. The result equals the plain
join, for inner and left joins alike.

Bounds: a key is hot when it holds more than one partition's share of the
rows, so there are at most ``partitions`` hot keys, and the buckets of all hot
keys add up to at most twice the partition count. The (key, buckets) table
that is broadcast is therefore never larger than the partition count.
Adaptive execution's skew-join splitting stays on as a second line.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "_salt"
SPLITS = "_splits"
# The sketch misses by a small part of one partition's share of the rows.
_TRACKED_PER_PARTITION = 32


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """{key: buckets} for keys holding more than 1/``partitions`` of the rows.

    ``buckets`` is the key's row count in partitions' worth of rows, rounded
    up. ``partitions`` defaults to the shuffle partition count. One pass with a
    sketch of bounded size finds them, so rows are neither grouped nor shuffled,
    however many keys there are. Its counts may be a little off, which only moves
    the border between hot and cold.
    """
    partitions = partitions or _partitions(df)
    tracked = min(1_000_000, max(1_024, _TRACKED_PER_PARTITION * partitions))
    top = F.call_function("approx_top_k", F.col(key), F.lit(min(partitions, tracked)), F.lit(tracked))
    total, frequent = df.select(key).where(F.col(key).isNotNull()).agg(F.count("*"), top).first()
    share = total / partitions
    return {item: min(partitions, math.ceil(count / share)) for item, count in frequent or [] if count > share}


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
              hot: dict | Iterable | None = None, salts: int | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys spread out.

    Pass ``hot`` computed with ``hot_keys`` on the stored table the fact
    derives from: counting one column of a scan is cheap, while counting a
    derived DataFrame would run its whole plan again. Any value gives the same
    result; it only decides which keys are spread and how far. A plain list
    of keys spreads each over ``salts`` buckets (default: partition count).
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(fact, key)
    if not isinstance(hot, dict):
        hot = {k: salts or _partitions(fact) for k in hot}
    if not hot and how == "inner":
        return fact.join(dim, key, how)
    spark = fact.sparkSession
    key_type = fact.schema[key].dataType
    splits = F.broadcast(spark.createDataFrame(
        [(k, int(n)) for k, n in hot.items()],
        T.StructType([T.StructField(key, key_type), T.StructField(SPLITS, T.LongType())])))
    n = F.col(SPLITS)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = (fact.join(splits, key, "left")
                   .withColumn(SALT, F.when(n.isNotNull(), F.pmod(row_hash, n))
                               # Null keys match nothing, so any bucket will do.
                               .when(F.col(key).isNull(), row_hash).otherwise(F.lit(0)))
                   .drop(SPLITS))
    replicas = F.when(n.isNotNull(), F.sequence(F.lit(0).cast("long"), n - 1))
    salted_dim = (dim.join(splits, key, "left")
                  .withColumn(SALT, F.explode(replicas.otherwise(F.array(F.lit(0).cast("long")))))
                  .drop(SPLITS))
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
