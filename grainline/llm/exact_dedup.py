"""Exact duplicates by progressive refinement, in DataFrame functions only.

Texts are equal when they are identical after each run of white space is
replaced by one space. Three keys of rising cost find them: the length, a hash
of the first characters, and the SHA-256 of the whole text. The first two are
narrow and are counted in one shuffle. Only documents that share both with
another go on to the full hash, so most texts are never hashed whole.

Which documents go on is told by a bitmap of fixed size (2,048 rows of 4 KB,
8 MB at any input size) with one bit per (length, prefix) pair held more than
once. It is small enough to send to every executor, so no text crosses the
network. A bit shared by chance only means one more full hash: the groups are
those of the full hash alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.bitmaps import bitmap_of, candidates_marked
from grainline.llm.text import read_table, single_spaced
from grainline.session import shared_dir

PREFIX_CHARS = 256


def _suspects_marked(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with ``_spaced``, ``_length``, ``_prefix`` and ``_suspect``: whether
    another row may have the same text."""
    keyed = (docs.withColumn("_spaced", single_spaced(F.col(text_column)))
             .withColumn("_length", F.length("_spaced"))
             .withColumn("_prefix", F.xxhash64(F.left("_spaced", F.lit(PREFIX_CHARS)))))
    prefix = ["_length", "_prefix"]
    shared = bitmap_of(keyed.groupBy(*prefix).count().where("count > 1"), prefix)
    return candidates_marked(keyed, prefix, shared, "_suspect")


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, with ``keep_id``, ``group_size``
    and ``kept``.

    ``keep_id`` is the smallest id among the rows of equal text, ``group_size``
    their number, and ``kept`` tells whether the row is the one that stays. That
    is one row of each group: the one with the smallest id, or any one of those
    that share it. Null texts equal empty ones. Null ids are never the smallest
    unless the group has no other. Columns of ``docs`` with the three names are
    replaced. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    # A text that shares no prefix is alone; a key of its own spreads such rows evenly.
    alone = F.concat(F.lit("alone "), F.col("_number").cast("string"))
    hashed = (_suspects_marked(docs.drop("keep_id", "group_size", "kept"), text_column)
              .withColumn("_number", F.monotonically_increasing_id())
              .withColumn("_key", F.when(F.col("_suspect"), F.sha2("_spaced", 256)).otherwise(alone))
              .drop(text_column, "_spaced", "_length", "_prefix", "_suspect")
              # Narrow from here on, and read twice; the numbers of the rows are settled here.
              .checkpoint())
    first = F.min(F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "_number"))
    groups = hashed.groupBy("_key").agg(first.alias("_first"), F.count("*").alias("group_size"))
    # Adaptive execution splits the partition of a group that holds a large share of the rows.
    return (hashed.join(groups, "_key")
            .withColumn("keep_id", F.col("_first.id"))
            .withColumn("kept", F.col("_number") == F.col("_first._number"))
            .select(*[c for c in hashed.columns if c not in ("_key", "_number")], "keep_id", "group_size", "kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, the one with the smallest id, with the
    columns of ``docs``. A row without an id stays only if no copy has one.

    Texts that no other row may share stay where they are. Of the others, each
    task passes on one row of a group at most."""
    marked = _suspects_marked(docs.withColumn("_whole", F.struct(*docs.columns)), "text")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text")
    first = (marked.where("_suspect").groupBy(F.sha2("_spaced", 256))
             .agg(F.min_by("_whole", rank).alias("_whole")))
    return marked.where(~F.col("_suspect")).select("_whole").unionByName(first.select("_whole")).select("_whole.*")


def exact_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document of equal text stays."""
    docs = (read_table(spark, source_dir, "documents").select("doc_id", single_spaced(F.col("text")).alias("text"))
            .withColumn("text_sha256", F.sha2("text", 256)))
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# The same report, stated in DuckDB.
EXACT_COPY_REPORT_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY spaced) AS keep_id,
       count(*) OVER (PARTITION BY spaced) AS group_size,
       row_number() OVER (PARTITION BY spaced ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(spaced) AS text_sha256
FROM spaced
"""
