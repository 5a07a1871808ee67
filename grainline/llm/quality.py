"""Text quality by Bradley-Terry ranking of pairs of documents.

Each document has a latent score, a weighted sum of features of its text. The
chance that one is preferred to another is the logistic function of the
difference of their scores. The weights are learned from pairs of a good and a
bad document by logistic loss on the differences of their features. A quantile
of the scores of the examples, the one that parts good from bad best, then
becomes the threshold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grainline.llm.examples import distinct_examples, sketch
from grainline.llm.text import id_remainder, read_table, utf8, written
from grainline.operators.numbering import number_rows

# The score at the quantile threshold.
THRESHOLD = 0.7
PAIRS_PER_EXAMPLE = 4
PENALTY = 1e-3
FEATURES = ["symbols", "marks", "digits", "capitals", "shouting", "bars", "odd_ends", "bare_marks", "echoes",
            "repeated_words", "top_word", "repeated_lines", "word_length", "no_stops", "short"]
# Scores summed together; one row per block carries the running total onwards.
SCORES_PER_BLOCK = 1_000_000
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
_USUAL_ENDS = frozenset(b".,;:)\"'!?")


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES``. Most are square roots of shares, which lets a
    few bad lines in a long text count."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n_words, n = max(len(words), 1), max(len(text), 1)
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    odd_ends = sum(1 for w in words if w[-1] < 128 and not chr(w[-1]).isalnum() and w[-1] not in _USUAL_ENDS)
    frequent = Counter(words)
    shares = [
        counts[_SYMBOLS].sum() / n, counts[[33, 63]].sum() / n_words, counts[48:58].sum() / n,
        capitals / max(capitals + small, 1), sum(1 for w in words if len(w) > 1 and w.isupper()) / n_words,
        counts[124] / n_words, odd_ends / n_words, sum(1 for w in words if not w.strip(b"|#$%&*-_=+~.!?")) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words, 1 - len(frequent) / n_words,
        max(frequent.values(), default=0) / n_words, 1 - len(set(lines)) / max(len(lines), 1),
    ]
    stops = counts[46] / n_words
    return [*(math.sqrt(share) for share in shares), min(n / n_words, 40) / 10,
            float(stops < 0.01), 1 / math.sqrt(n_words)]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, the sketch and the features of every document."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(utf8(batch.column(1)))
            rows = np.array([text_features(text) for text in texts]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(sketch, texts), pa.int64()), *map(pa.array, rows.T.copy())],
                ["doc_id", "sketch", *FEATURES])

    schema = docs.select("doc_id").schema.add("sketch", "long")
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.select("doc_id", "text").mapInArrow(described, schema)


def _preferences(examples: DataFrame) -> DataFrame:
    """Differences of features between good and bad documents. Each example of
    the larger class meets ``PAIRS_PER_EXAMPLE`` of the other. Every second pair
    is turned round, so that both outcomes occur."""
    good, bad = (number_rows(examples.where(F.col("label") == label), [F.col("order")], out="_at", start=0)
                 for label in (1, 0))
    n_good, n_bad = good.count(), bad.count()
    pairs = examples.sparkSession.range(max(n_good, n_bad) * PAIRS_PER_EXAMPLE if min(n_good, n_bad) else 0)
    turn = F.floor(F.col("id") / max(n_good, n_bad, 1))
    met = (pairs.select((F.col("id") % max(n_good, 1)).alias("_good"), ((F.col("id") + turn) % max(n_bad, 1)).alias("_bad"),
                        (F.col("id") % 2 * 2 - 1).alias("_sign"))
           .join(good.select(F.col("_at").alias("_good"), *[F.col(f).alias(f"g_{f}") for f in FEATURES]), "_good")
           .join(bad.select(F.col("_at").alias("_bad"), *[F.col(f).alias(f"b_{f}") for f in FEATURES]), "_bad"))
    return met.select((F.col("_sign") > 0).cast("double").alias("preferred"),
                      *[((F.col(f"g_{f}") - F.col(f"b_{f}")) * F.col("_sign")).alias(f) for f in FEATURES])


def _latent(weights: dict[str, float]) -> Column:
    return sum((F.col(name) * F.lit(weight) for name, weight in weights.items()), F.lit(0.0))


def best_cut(scores: DataFrame) -> float:
    """The value that parts good from bad (``latent`` and ``label``) with most examples
    on their own side. Of equally good cuts, the middle one; equal scores are not parted."""
    each = number_rows(scores.groupBy("latent").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")),
                       [F.col("latent")], out="_at", start=0).withColumn("_block", F.floor(F.col("_at") / SCORES_PER_BLOCK))
    gain = F.col("bad") - F.col("good")
    blocks = each.groupBy("_block").agg(F.sum(gain).alias("_own")).select(
        "_block", (F.sum("_own").over(Window.orderBy("_block")) - F.col("_own")).alias("_before"))
    # Each cut lies above a score; "right" is how many more it places well than one below all scores.
    cuts = each.join(F.broadcast(blocks), "_block").select("latent", (
        F.col("_before") + F.sum(gain).over(Window.partitionBy("_block").orderBy("_at"))).alias("right")).checkpoint()
    lowest, most = cuts.agg(F.min("latent"), F.max("right")).first()
    best = cuts.where(F.col("right") == max(most, 0))
    below_all = int(most <= 0)
    middle = (best.count() + below_all) // 2 - below_all
    if middle < 0:
        return lowest
    under = number_rows(best, [F.col("latent")], out="_at", start=0).where(F.col("_at") == middle).first()["latent"]
    over = cuts.where(F.col("latent") > under).agg(F.min("latent")).first()[0]
    return under if over is None else (under + over) / 2


def rank_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; 0.7 is the threshold) of every document.

    ``labels`` holds the labels to learn from (``doc_id`` and a column of 0 and
    1); all are used. The text is the only input of a score: equal
    texts score alike, and null texts as empty ones. Without labels of both kinds
    nothing can be compared, and every document scores 1 unless all labels are 0.
    """
    rows = written(with_features(docs), "quality-features")
    examples = written(distinct_examples(rows, labels, label), "quality-examples")
    n, classes, mean = examples.agg(F.count("*"), F.count_distinct("label"), F.avg("label")).first()
    if classes < 2:
        return rows.select("doc_id", F.lit(0.0 if n and mean == 0 else 1.0).alias("score"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_difference")
    learner = LogisticRegression(featuresCol="_difference", labelCol="preferred", fitIntercept=False, regParam=PENALTY)
    model = learner.fit(assembler.transform(_preferences(examples)))
    latent = _latent(dict(zip(FEATURES, map(float, model.coefficients))))
    cut = best_cut(examples.select(latent.alias("latent"), "label"))
    return rows.select("doc_id", (1 / (1 + F.exp(cut - latent - math.log(THRESHOLD / (1 - THRESHOLD))))).alias("score"))


HELD_OUT = {"modulus": 4, "remainder": 2}


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep.
    Labels of ``held_out`` documents are never learned from."""
    held_out = id_remainder(F.col("doc_id"), HELD_OUT["modulus"]) == HELD_OUT["remainder"]
    scores = rank_quality(read_table(spark, source_dir, "documents"),
                          read_table(spark, source_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
