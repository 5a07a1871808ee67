"""Toxicity of texts by gradient-boosted trees over dense features.

The features are the density of abusive words, how close they stand to the
second person, the shares of capitals and punctuation, and signs of disguised
words. The lexicon is learned from the labelled examples: word beginnings, so
that inflected forms count, that are far more common in toxic documents. A few
general terms of abuse are always in it. Isotonic regression on examples that
the trees have not seen turns their margins into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.examples import labelled_examples
from grainline.llm.text import id_remainder, read_table, utf8, written

THRESHOLD = 0.5
TREES = 12
DEPTH = 4
SEED = 7
# General terms of abuse in English, French, German and Spanish.
ABUSE = ("asshole", "bastard", "bitch", "connard", "dumbass", "estupido", "gilipollas", "hurensohn", "idiot",
         "imbecile", "moron", "salope", "scum", "stupid", "wichser")
SECOND_PERSON = frozenset(b"you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine "
                          b"ihr euch usted ustedes ti tus vosotros".split())
NEAR_WORDS = 5
# Word beginnings of these lengths can enter the lexicon, at most LEXICON_SIZE of them.
STEM_CHARS = (4, 5, 6)
LEXICON_SIZE = 300
MIN_SHARE = 0.01
MIN_DOCUMENTS = 3
MIN_LOG_ODDS = 2.0
FEATURES = ["abusive_words", "abuse_density", "abusive_stems", "strongest", "near_second_person", "second_person",
            "capitals", "shouting", "exclamations", "punctuation", "disguised"]
_EDGES = b".,;:!?\"'()[]*"


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_CHARS if len(word) >= n]


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic examples, with their log-odds."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for label, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = {word.strip(_EDGES).decode() for word in set(text.lower().split())}
                for stem in {stem for word in words for stem in _stems(word)}:
                    seen.setdefault(stem, [0, 0])[int(label)] += 1
            clean, toxic = zip(*seen.values()) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
                ["stem", "clean", "toxic"])

    n_toxic, n = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    odds = (F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n - n_toxic + 1)))
    learned = (examples.select("label", "text").mapInArrow(counted, "stem string, clean long, toxic long")
               .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SHARE * n_toxic))
               .withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
               .orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "stem").limit(LEXICON_SIZE).collect())
    general = {stem: MIN_LOG_ODDS for word in ABUSE for stem in _stems(word)[-1:]}
    return general | {row["stem"]: row["odds"] for row in learned}


def text_features(text: bytes, abuse) -> list[float]:
    """The values of ``FEATURES``. ``abuse`` gives the log-odds of a word, or 0."""
    words = text.split()
    lower = [word.strip(_EDGES) for word in text.lower().split()]
    n = max(len(words), 1)
    marked = [(at, strength) for at, strength in enumerate(map(abuse, lower)) if strength]
    addressed = sum(1 for at, _ in marked
                    if not SECOND_PERSON.isdisjoint(lower[max(at - NEAR_WORDS, 0):at + NEAR_WORDS + 1]))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(int(counts[65:91].sum() + counts[97:123].sum()), 1)
    disguised = sum(1 for word in lower if not word.isalpha() and word.isascii() and word[:1].isalpha()
                    and word[-1:].isalpha())
    return [math.log1p(len(marked)), len(marked) / n, math.log1p(len({lower[at] for at, _ in marked})),
            max((strength for _, strength in marked), default=0.0), addressed / n,
            sum(map(SECOND_PERSON.__contains__, lower)) / n, counts[65:91].sum() / letters,
            sum(1 for word in words if len(word) > 1 and word.isupper()) / n, counts[33] / n,
            counts[[33, 34, 39, 44, 46, 58, 59, 63]].sum() / n, disguised / n]


def with_features(docs: DataFrame, kept: list[str], lexicon: dict[str, float]) -> DataFrame:
    """The columns ``kept`` of ``docs`` and the features of ``text``."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=200_000)
        def abuse(word: bytes) -> float:
            return max((lexicon.get(stem, 0.0) for stem in _stems(word.decode())), default=0.0)

        for batch in batches:
            rows = np.array([text_features(text, abuse) for text in utf8(batch.column(len(kept)))], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, rows.reshape(-1, len(FEATURES)).T.copy())], [*kept, *FEATURES])

    schema = docs.select(*kept).schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.select(*kept, "text").mapInArrow(described, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", kept: str = "doc_id") -> DataFrame:
    """The column ``kept`` and ``score``, the probability that it is toxic, of every
    document.

    ``labels`` holds the labels to learn from (``doc_id`` and a column of 0 and
    1); all are used. The text is the only input of a score: equal
    texts score alike, and null texts as empty ones. Without labels of both kinds
    nothing can be learned, and every document gets the share of toxic labels
    (0 without any).
    """
    texts = labelled_examples(docs, labels, label)
    lexicon = learn_lexicon(texts)
    examples = written(with_features(texts, ["label", "order"], lexicon), "toxicity-examples")
    # Two thirds grow the trees, one third calibrates them.
    grows = F.pmod("order", F.lit(3)) > 0
    share, fewest = examples.agg(
        F.avg("label"), F.least(*[F.count_distinct(F.when(part, F.col("label"))) for part in (grows, ~grows)])).first()
    rows = with_features(docs, [kept], lexicon)
    if fewest < 2:
        return rows.select(kept, F.lit(float(share or 0)).alias("score"))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    model = trees.fit(assembler.transform(examples.where(grows))).setRawPredictionCol("_margins")

    def with_margin(described: DataFrame) -> DataFrame:
        return model.transform(assembler.transform(described)).withColumn("_margin", vector_to_array("_margins")[1])

    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="score").fit(
        with_margin(examples.where(~grows)).select("_margin", "label"))
    return calibration.transform(with_margin(rows).select(kept, "_margin")).select(kept, "score")


HELD_OUT = {"modulus": 5, "remainder": 0}


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic.
    Labels of ``held_out`` documents are never learned from."""
    held_out = id_remainder(F.col("doc_id"), HELD_OUT["modulus"]) == HELD_OUT["remainder"]
    scores = score_toxicity(read_table(spark, source_dir, "documents"),
                            read_table(spark, source_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not count as toxic. Each is judged by its own
    text, whether or not others share its id."""
    scored = score_toxicity(docs.withColumn("_whole", F.struct(*docs.columns)), labels, kept="_whole")
    return scored.where(F.col("score") < THRESHOLD).select("_whole.*")
