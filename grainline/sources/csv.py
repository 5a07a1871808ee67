"""Read tables delivered as CSV, reporting every broken record as it came.

The declared columns stand in their order, separated by commas, after one header
line in each file. Text stands in double quotes, with quotes inside it doubled; it
may hold commas and line breaks. Nothing between commas is null, ``""`` is empty text.

Files are read in splits, by line. A line continues the record before it if the
number of quotes up to it is odd, and for that it is enough to count the quotes of
each split. So one large file is as good as many small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions.numbers import is_misfit, strict_value
from grainline.model import TableSpec

BROKEN = "broken_record"
# No text of a delivery can be equal to it, so only missing values read as null.
_MISSING = "\u0000"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` with its place (``file``, ``split``, ``place``) and whether it has an ``odd``
    number of quotes (0 or 1), without the header lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    headers = lines.where("split = 0").groupBy("file").agg(F.min("place").alias("place")).select("place")
    return lines.join(headers, "place", "left_anti").withColumn("odd", quotes % 2)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of each record of the CSV files at ``path`` without its
    closing line feed. A quote that is never closed runs to the end of its file."""
    lines = _lines(spark, path)
    if lines.where("odd = 1").isEmpty():
        return lines.select(F.col("line").alias("record"))
    so_far = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("inside", F.coalesce(F.sum("odd").over(so_far), F.lit(0)) % 2)
    # How many records begin in a split depends on whether a quote is open before it.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"), F.count_if(F.col("inside") == 0).alias("closed"), F.count_if(F.col("inside") == 1).alias("opened"))
    splits = splits.withColumn("open", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("open") == 0, F.col("closed")).otherwise(F.col("opened"))
    splits = splits.select("file", "split", "open", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"))
    lines = lines.join(splits, ["file", "split"]).withColumn("begins", (F.col("inside") + F.col("open")) % 2 == 0)
    whole = F.col("begins") & (F.col("odd") == 0)
    up_to = Window.partitionBy("file", "split").orderBy("place")
    number = F.col("before") + F.count_if("begins").over(up_to)
    pieces = lines.withColumn("number", number).where(~whole).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("split", "place", "line"))).alias("pieces"))
    return lines.where(whole).select(F.col("line").alias("record")).unionAll(
        pieces.select(F.array_join("pieces.line", "\n")))


def parsed(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns of ``spec`` for each ``record``, with their declared types and values
    unchanged. A record with too few or too many fields, or with a value that is not of
    its column's type, gives only its text, as ``broken_record``."""
    names = ", ".join(f"`{c.name}` string" for c in spec.columns)
    fields = F.from_csv("record", F.lit(f"{names}, `{BROKEN}` string"), {
        "quote": '"', "escape": '"', "nullValue": _MISSING, "emptyValue": "", "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BROKEN, "maxCharsPerColumn": "-1", "lineSep": "\n"})
    read = records.select("record", fields.alias("fields"))
    misfits: list[Column] = [is_misfit(F.col(f"fields.{c.name}"), c.dtype) for c in spec.columns]
    broken = reduce(lambda a, b: a | b, misfits, F.col("fields").isNull() | F.col(f"fields.{BROKEN}").isNotNull()
                    | (F.col("record") == ""))
    judged = read.withColumn("broken", F.coalesce(broken, F.lit(False)))
    return judged.select(
        *[F.when(~F.col("broken"), strict_value(F.col(f"fields.{c.name}"), c.dtype)).alias(c.name) for c in spec.columns],
        F.when(F.col("broken"), F.col("record")).alias(BROKEN))


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The table ``spec`` as delivered in the CSV files at ``path``, one row per record."""
    return parsed(read_records(spark, path), spec)
