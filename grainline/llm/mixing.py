"""Mix sources to target weights by a low-discrepancy schedule.

The words of each source are laid end to end in a fixed shuffled order and cut
into equal blocks. A schedule of slots follows the golden-ratio sequence: slot
``i`` takes the fractional part of ``i / phi``, and the source whose interval of
cumulative weights holds that point fills the slot. Any stretch of the schedule
is therefore close to the target weights. The slots of a source are ranked, and
the k-th takes its k-th block, starting over when all blocks are used.

Everything is joins, sums and windows over bounded chunks. No source, however
large, is ordered in one task: running totals are taken within chunks and
shifted by the totals of the chunks before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grainline.llm.text import SPACE, WORD_PATTERN, count_words, read_table
from grainline.session import shared_dir

GOLDEN_FRACTION = 0.6180339887498949
BLOCK_WORDS = 4096
# Small sources are cut finer, so that one block more or less stays below 1 %.
MIN_BLOCKS = 256
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# 2^14 chunks of each source's shuffled order; slots are ranked 65,536 at a time.
CHUNK_BITS = 14
SLOTS_PER_CHUNK = 65_536
# Points and intervals of weights meet in equal bins of [0, 1).
WEIGHT_BINS = 1_024


def _source_key(source: Column) -> Column:
    """A key that is never null and sorts like the source, null last."""
    return F.when(source.isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), source))


def _total_before(rows: DataFrame, order: list[str], value: Column,
                  sources: DataFrame | None = None) -> DataFrame:
    """Add ``_before``: the sum of ``value`` over the earlier rows of the same
    source, in order of (``_chunk``, ``order``). The columns of ``sources`` come
    along with the totals of the chunks, so that no join has the source alone as
    its key: one source may hold a large share of the rows."""
    earlier_chunks = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("_source", "_chunk").agg(F.sum(value).alias("_sum"))
              .select("_source", "_chunk", F.coalesce(F.sum("_sum").over(earlier_chunks), F.lit(0)).alias("_shift")))
    if sources is not None:
        shifts = shifts.join(sources, "_source")
    earlier_rows = (Window.partitionBy("_source", "_chunk").orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
            .join(shifts, ["_source", "_chunk"])
            .withColumn("_before", F.col("_within") + F.col("_shift"))
            .drop("_within", "_shift"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words each source should give, to ``sizes``.

    ``sizes`` has one row per source, with ``_source`` and ``source_size``. The
    sources, in order of their key, weigh ``weights`` in turn and share the sum
    of all sizes. No target exceeds ``max_repeats`` times the source's size; what
    is over is shared again by weight among the others. Going through the
    sources by limit per weight finds every capped one in a single pass.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy("_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = (sizes.withColumn("_weight", weight)
                .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("_total", F.sum("source_size").over(everything)))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    limits_before = F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weights_left = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (weighted.withColumn("_level", (F.col("_total") - F.coalesce(limits_before, F.lit(0.0))) / weights_left)
            .withColumn("_capped", F.col("_limit") <= F.col("_level") * F.col("_weight"))
            .withColumn("_level", F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_capped"), F.col("_limit"))
                        .otherwise(F.col("_level") * F.col("_weight")))
            .select(*sizes.columns, "target"))


def _block_turns(spark: SparkSession, sources: DataFrame, max_repeats: int) -> DataFrame:
    """How often each block of each source is taken, and in which slot first.

    A source gets slots in proportion to its target in blocks. A slot past the
    last allowed repeat of its source stays empty."""
    n_slots = round(sources.agg(F.sum("_slots")).first()[0] or 0)
    by_source = Window.orderBy("_source")
    share = F.col("_slots") / F.sum("_slots").over(Window.partitionBy())
    intervals = (sources.where("_slots > 0").withColumn("_share", share)
                 .withColumn("_low", F.coalesce(F.sum("_share").over(
                     by_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                 .withColumn("_high", F.coalesce(F.lead("_low").over(by_source), F.lit(1.0)))
                 .withColumn("_bin", F.explode(F.sequence(
                     F.floor(F.col("_low") * WEIGHT_BINS), F.floor(F.col("_high") * WEIGHT_BINS))))
                 .select("_source", "_blocks", "_low", "_high", "_bin"))
    slots = (spark.range(n_slots).select(
        F.col("id").alias("_slot"), ((F.col("id") + 1) * F.lit(GOLDEN_FRACTION) % 1).alias("_point"))
        .withColumn("_bin", F.floor(F.col("_point") * WEIGHT_BINS)))
    filled = (slots.join(intervals, "_bin")
              .where((F.col("_point") >= F.col("_low")) & (F.col("_point") < F.col("_high")))
              .select("_source", "_blocks", "_slot", F.floor(F.col("_slot") / SLOTS_PER_CHUNK).alias("_chunk")))
    return (_total_before(filled, ["_slot"], F.lit(1))
            .where(F.col("_before") < F.col("_blocks") * max_repeats)
            .groupBy("_source", (F.col("_before") % F.col("_blocks")).alias("_block"))
            .agg(F.count("*").alias("_times"), F.min("_slot").alias("_first")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are not
    read. Returns one row per row of ``docs``: ``doc_id``, ``size`` (its words),
    ``source``, ``source_size``, ``target`` (words wanted of the source),
    ``taken`` (words taken of the document, repeats counted) and ``first_slot``
    (the first slot of the schedule that reads it, null if none does).

    Documents without words take nothing. A null source is a source of its own,
    last in order. Equal input gives equal output, whatever its files. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = (docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
            .withColumn("_source", _source_key(F.col("source")))
            # Read several times below: sizes only, without the texts.
            .checkpoint())
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.greatest(F.col("source_size") / block_words, F.least("source_size", F.lit(MIN_BLOCKS))))
    sources = (source_targets(sizes, weights, max_repeats)
               .withColumn("_blocks", blocks)
               .withColumn("_block_size", F.when(F.col("source_size") > 0, F.col("source_size") / F.col("_blocks")))
               .withColumn("_slots", F.coalesce(F.col("target") / F.col("_block_size"), F.lit(0.0)))
               .checkpoint())
    turns = _block_turns(spark, sources, max_repeats)

    shuffled = (rows.where("size > 0")
                .withColumn("_order", F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 1))
                .withColumn("_chunk", F.shiftright("_order", 63 - CHUNK_BITS)))
    placed = _total_before(shuffled, ["_order", "doc_id"], F.col("size"),
                           sources.select("_source", "source_size", "target", "_blocks", "_block_size"))
    start, end = F.col("_before"), F.col("_before") + F.col("size")
    first = F.floor(start / F.col("_block_size"))
    last = F.greatest(first, F.least(F.ceil(end / F.col("_block_size")), F.col("_blocks")) - 1)
    overlap = F.greatest(F.lit(0.0), F.least(end.cast("double"), (F.col("_block") + 1) * F.col("_block_size"))
                         - F.greatest(start.cast("double"), F.col("_block") * F.col("_block_size")))
    taken = (placed.withColumn("_block", F.explode(F.sequence(first, last)))
             .join(turns, ["_source", "_block"], "left")
             .groupBy("_source", "_before", "doc_id", "source", "size", "source_size", "target")
             .agg(F.round(F.coalesce(F.sum(overlap * F.col("_times")), F.lit(0.0))).cast("long").alias("taken"),
                  F.min("_first").alias("first_slot")))
    columns = ["doc_id", "size", "source", "source_size", "target", "taken", "first_slot"]
    wordless = (rows.where("size = 0").join(sources, "_source")
                .withColumn("taken", F.lit(0).cast("long")).withColumn("first_slot", F.lit(None).cast("long")))
    return taken.select(columns).unionByName(wordless.select(columns))


def _first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"[{SPACE}]*{WORD_PATTERN}"), F.lit(0)),
                                F.lit(1), words), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    One document of a source, that at which its last round ends, is taken in part the
    last time: it is cut after the last word that the mix takes. So every source gives
    its target, even one that is a single long document. Rows that share an id, null
    included, are taken in the same proportion. Documents without words have nothing to
    take, so they are left out."""
    shares = (mix(docs).groupBy(F.col("doc_id").alias("id"))
              .agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("share")).where("share > 0"))
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(shares, F.col("row.doc_id").eqNullSafe(F.col("id"))).select(
        "row", F.floor("share").alias("rounds"), (F.col("share") - F.floor("share")).alias("rest"))
    # Shares are quotients of whole numbers, so a true rest keeps at least half a word.
    rest = F.when(F.col("rest") > 0, F.round(F.col("rest") * count_words(F.col("row.text")))).otherwise(0).cast("int")
    taken = taken.select("row", "rounds", rest.alias("rest"))
    repeats = F.sequence(F.lit(1), F.col("rounds").cast("int") + F.when(F.col("rest") > 0, 1).otherwise(0))
    repeated = taken.where("rounds > 0 OR rest > 0").withColumn("repeat", F.explode(repeats))
    text = F.when(F.col("repeat") > F.col("rounds"), _first_words(F.col("row.text"), F.col("rest"))).otherwise(F.col("row.text"))
    return repeated.select([text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a training mix of all sources."""
    return mix(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot")
