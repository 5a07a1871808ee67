"""Labelled examples for the text classifiers: all there are, free of near copies.

Which documents are examples is found out from their ids and one hash of each text,
so that texts are not shuffled for it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.llm.bitmaps import bitmap_of, candidates_marked
from grainline.llm.text import utf8, written

SKETCH_WORDS = 4


def sketch(text: bytes) -> int:
    """The least hash over all runs of four words: equal for near copies, as a rule."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(min(SKETCH_WORDS, len(words)) or 1)))
    return min((xxhash.xxh64_intdigest(b" ".join(run)) for run in runs), default=0) >> 1


def distinct_examples(described: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``label`` (0.0 or 1.0), ``order`` (a hash to split by) and what else
    ``described`` tells of each document, for all labelled ones.

    ``described`` has ``doc_id`` and the ``sketch`` of the text, and should be narrow.
    Near copies count once, or a text copied often would pass for a pattern. Rows
    of ``labels`` without an id or a label are left out."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label"), F.xxhash64("doc_id").alias("order"))
              .dropDuplicates(["doc_id"]))
    others = [c for c in described.columns if c not in ("doc_id", "sketch")]
    return (described.join(chosen, "doc_id").groupBy("sketch", "label")
            .agg(F.min(F.struct("order", *others)).alias("_first")).select("label", "_first.*"))


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``label``, ``order`` and ``text`` of the ``distinct_examples`` among ``docs``,
    written once to the shared folder and read back.

    Only their texts cross the network, once, and a few that share a bit with one."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), "text")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = pa.array(map(sketch, utf8(batch.column(2))), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sketches], ["doc_id", "mark", "sketch"])

    sketches = texts.mapInArrow(sketched, texts.select("doc_id", "mark").schema.add("sketch", "long"))
    chosen = written(distinct_examples(sketches, labels, label), "chosen-examples")
    likely = candidates_marked(texts.select("mark", "text"), ["mark"], bitmap_of(chosen, ["mark"]), "likely")
    return written(likely.where("likely").join(chosen, "mark").dropDuplicates(["mark"])
                   .select("label", "order", "text"), "examples")
