"""Labelled readings: one wide aggregate row turned into (measure, value, reading).

Computing every measure in one aggregate and unpivoting afterwards scans the
input once, where a UNION ALL of one query per measure would scan it per
measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def readings(row: DataFrame, measures: Sequence[tuple[str, str]],
             value_type: T.DataType, notes: dict[str, str] | None = None) -> DataFrame:
    """``measures`` lists (measure name, column of ``row``); ``notes`` adds a
    ``reading`` column explaining each measure."""
    fields = []
    for name, column in measures:
        parts = [F.lit(name).alias("measure"), F.col(column).cast(value_type).alias("value")]
        if notes is not None:
            parts.append(F.lit(notes[name]).alias("reading"))
        fields.append(F.struct(*parts))
    return row.select(F.inline(F.array(*fields)))
