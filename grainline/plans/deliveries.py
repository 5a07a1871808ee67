"""Text deliveries appended to typed tables under strict typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.numbers import is_misfit, strict_value
from grainline.model import TableSpec
from grainline.session import scratch_path
from grainline.sources import deliveries

MISFITS = "misfits"


def append_text(spark: SparkSession, delivery: DataFrame, spec: TableSpec, warehouse: str | None = None) -> DataFrame:
    """Append ``delivery``, the columns of ``spec`` as text, to its typed table in
    ``warehouse``; return the values that do not fit their columns.

    A value fits if, exactly as written, it is one of its column's type. Nulls fit
    everywhere. A row with a misfit goes to the quarantine as delivered, with
    ``misfits``, the names of its bad columns; all others are appended. The table is
    created if there is none. A delivery that is appended again adds nothing and
    gives the same report: the key, typed (null if it is a misfit itself), then
    ``column_name``, ``bad_value`` and ``n_rows``, how many rows hold that value.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    delivery = delivery.select([F.col(c).cast("string").alias(c) for c in spec.column_names])
    deliveries.ensure_table(spark, warehouse, spec)
    name = deliveries.content_name(delivery)
    folder = deliveries.held_delivery(spark, warehouse, spec, name)
    if folder is None:
        misfits = F.array_compact(F.array(*[F.when(is_misfit(F.col(c.name), c.dtype), F.lit(c.name))
                                            for c in spec.columns]))
        judged = delivery.withColumn(MISFITS, misfits)
        fitting = judged.where(F.size(MISFITS) == 0).select(
            [strict_value(F.col(c.name), c.dtype).alias(c.name) for c in spec.columns])
        folder = deliveries.add_delivery(spark, warehouse, spec, name, fitting, judged.where(F.size(MISFITS) > 0))
    aside = spark.read.parquet(f"{folder}/{deliveries.QUARANTINE}")
    values = F.map_from_arrays(F.array(*map(F.lit, spec.column_names)), F.array(*spec.column_names))
    found = aside.select(strict_value(F.col(spec.key), spec.columns[0].dtype).alias(spec.key),
                         values.alias("_values"), F.explode(MISFITS).alias("column_name"))
    return found.groupBy(spec.key, "column_name", F.element_at("_values", F.col("column_name")).alias(
        "bad_value")).agg(F.count("*").alias("n_rows"))
