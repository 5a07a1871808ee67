"""From raw documents to a tokenized training mix.

Each stage takes the documents that the one before kept: toxic documents go,
then exact copies, then near copies; the rest are mixed to the weights of their
sources and encoded to token ids. Every stage's result is written before the
next one reads it. Given a folder, a run goes on after the last stage that an
earlier one finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.llm.byte_bpe import tokenized_documents
from grainline.llm.exact_dedup import drop_exact_copies
from grainline.llm.mixing import mixed_documents
from grainline.llm.simhash import drop_near_copies
from grainline.llm.text import read_table
from grainline.llm.toxicity import drop_toxic
from grainline.session import scratch_path
from grainline.sources import versioned


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return tokenized_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The tokenized mix of the ``documents`` table of ``source_dir``. Stages are
    written to ``folder``, a new one below the session's shared folder by default. One
    that holds finished stages must come from the same documents."""
    docs = read_table(spark, source_dir, "documents")
    folder = folder or scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        label = f"{number}-{name.replace(' ', '-')}"
        done = versioned.current_version(spark, folder, label)
        if done is None:
            done = versioned.new_version(spark, folder, label)
            versioned.write_table(stage(spark, docs, source_dir), done, "documents")
            versioned.publish(spark, done, name)
        docs = spark.read.parquet(f"{done}/documents")
    return docs
