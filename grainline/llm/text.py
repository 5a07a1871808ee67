"""Text conventions the operators share.

White space is the six ASCII characters U+0009 to U+000D and U+0020, nothing
else; words are the runs between them. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.session import scratch_path

SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{SPACE}]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def single_spaced(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    spaced = F.coalesce(text, F.lit(""))
    for character in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    # Only texts with a longer run need the regular expression.
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(id_column: Column, modulus: int) -> Column:
    """A fixed split of documents: CRC-32 of the id's decimal text, modulo
    ``modulus``. A null id falls into no part (-1)."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % modulus, F.lit(-1))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each string of an Arrow column; null gives b""."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to the session's shared folder and read back, so
    that later steps neither repeat its work nor depend on any executor."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
