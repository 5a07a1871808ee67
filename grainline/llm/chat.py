"""Render dialogues once from every speaker's side, in DataFrame functions only.

In a dialogue of several parties each one can be the model. For every
participant the whole dialogue is rendered with that speaker as the assistant
and all others as users under their names. The mask marks the characters the
assistant wrote, which are the ones to learn from.

Long dialogues are rendered in parts of 64 turns, so that no task holds one
whole. The parts of a dialogue, in order, are the full text. Parts are cut by the
place of a turn among all turns of its dialogue, not by its number, which may be
missing or shared by any number of turns. No task counts through a dialogue:
turns are counted in small cells, and the cells before each are summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grainline.llm.text import read_table

TURNS_PER_PART = 64
# Turns that share a number are dealt over 2^16 cells by hash.
CELL_BITS = 16
NUMBERS_PER_RANGE = 1_024
# Speakers that set the scene and take no part; they are rendered as they are.
NARRATORS = ("system",)
UNNAMED = "unknown"
END = "<|end|>\n"


def _header(speaker: Column, side: Column, narrators: tuple[str, ...]) -> Column:
    return (F.when(speaker == side, F.lit("<|assistant|>\n"))
            .when(speaker.isin(*narrators), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n"))))


def _placed(said: DataFrame) -> DataFrame:
    """The distinct rows of ``said`` (``conv_id``, ``turn``, ``speaker``, ``said``)
    with ``_place``, their place in the dialogue from 0, in order of ``turn``."""
    cell = F.shiftrightunsigned(F.xxhash64("speaker", "said"), 64 - CELL_BITS)
    cells = (said.groupBy("conv_id", "turn", cell.alias("_cell"))
             .agg(F.array_sort(F.collect_set(F.struct("speaker", "said"))).alias("_rows")))
    sizes = cells.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), F.col("_cell").alias("_own"),
                         F.floor(F.col("turn") / NUMBERS_PER_RANGE).alias("_range"), F.size("_rows").alias("_n"))
    earlier_ranges = Window.partitionBy("_conv").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sizes.groupBy("_conv", "_range").agg(F.sum("_n").alias("_sum"))
              .select(F.col("_conv").alias("_of"), F.col("_range").alias("_at"),
                      F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_shift")))
    earlier_cells = (Window.partitionBy("_conv", "_range").orderBy("_turn", "_own")
                     .rowsBetween(Window.unboundedPreceding, -1))
    before = (sizes.withColumn("_within", F.coalesce(F.sum("_n").over(earlier_cells), F.lit(0)))
              .join(shifts, F.col("_conv").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
              .select("_conv", "_turn", "_own", (F.col("_within") + F.col("_shift")).alias("_before")))
    return (cells.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("turn") == F.col("_turn"))
                       & (F.col("_cell") == F.col("_own")))
            .select("conv_id", "turn", "_before", F.posexplode("_rows").alias("_nth", "_row"))
            .select("conv_id", "turn", "_row.*", (F.col("_before") + F.col("_nth")).alias("_place")))


def perspectives(turns: DataFrame, speaker_column: str = "role", narrators: tuple[str, ...] = NARRATORS,
                 turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue, participant and part.

    ``turns`` needs ``conv_id``, ``turn``, ``text`` and the speaker column.
    Returns ``conv_id``, ``perspective`` (the speaker rendered as assistant),
    ``part`` (from 0), ``n_turns`` (64, fewer in the last part), ``text`` and
    ``mask``: the start and end (exclusive) of each stretch of ``text`` written by
    the assistant, end mark included, counted in characters from 0.

    Turns are ordered by number; turns without a number come last. Within a part,
    those that share a number are ordered by speaker and text; where they do not
    fit into one part, a hash decides which part each is in. Exact repeated rows
    are one turn. All rows without ``conv_id`` are one dialogue. A null
    speaker is called ``unknown``; a null text is an empty turn. A dialogue of
    narrators alone has no participant and gives no row. Other columns are not
    read. An empty table gives an empty result.
    """
    # A missing number sorts last.
    said = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(2 ** 62)).alias("turn"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNNAMED)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("said"))
    sides = (said.where(~F.col("speaker").isin(*narrators))
             .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct())
    parts = (_placed(said).groupBy("conv_id", F.floor(F.col("_place") / turns_per_part).alias("_group"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said"))).alias("_turns")))
    seen = parts.join(sides, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def message(turn: Column) -> Column:
        header = _header(turn["speaker"], F.col("perspective"), narrators)
        return F.struct(F.concat(header, turn["said"], F.lit(END)).alias("full"),
                        F.length(header).alias("skip"), (turn["speaker"] == F.col("perspective")).alias("own"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done: Column, m: Column) -> Column:
        end = done["at"] + F.length(m["full"])
        span = F.struct((done["at"] + m["skip"]).alias("start"), end.alias("end"))
        return F.struct(end.alias("at"),
                        F.when(m["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    rendered = seen.withColumn("_messages", F.transform("_turns", message))
    return rendered.select(
        "conv_id", "perspective", F.col("_group").alias("part"), F.size("_turns").alias("n_turns"),
        F.array_join(F.transform("_messages", lambda m: m["full"]), "").alias("text"),
        F.aggregate("_messages", nothing, extend)["spans"].alias("mask"))


def rendered_dialogues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as training text, from the side of each participant."""
    return perspectives(read_table(spark, source_dir, "conversations"))
