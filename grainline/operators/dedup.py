"""Exact repeated rows counted once.

A plain ``distinct_rows(df)`` combines map-side, so a large group of copies
collapses before the shuffle, and it spreads rows by all their columns, so
no key can concentrate them in one task; an aggregate on a key that follows
combines map-side as well. This is the default everywhere.

``distinct_rows(df, cluster_by=[k])`` hash-partitions on ``k`` first: the
distinct then needs no exchange of its own and a join on ``k`` reuses the
partitioning, but copies travel whole and every row of a key meets in one
task. Use it only where ``k`` is promised unique up to a few copies, such as
an order header's id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.distinct()
