"""What the text classifiers learn from, and where quality is cut."""

import random

import pytest

from grainline.llm.examples import labelled_examples
from grainline.llm.quality import best_cut, rank_quality
from grainline.llm.text import written


def _shuffles_text(plan: str) -> int:
    """How many shuffles of ``plan`` carry texts."""
    lines = plan.splitlines()
    # What runs in Python names the texts that it takes, not what it gives.
    return sum("Exchange hashpartitioning" in line and "text#" in below and "MapInArrow" not in below
               for line, below in zip(lines, lines[1:]))


def test_every_labelled_text_is_an_example(spark):
    n = 20_500
    docs = spark.range(n).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    labels = spark.range(n).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert labelled_examples(docs, labels, "quality").count() == n


@pytest.mark.parametrize("seed", range(3))
def test_the_cut_places_most_scores_well(spark, seed, monkeypatch):
    monkeypatch.setattr("grainline.llm.quality.SCORES_PER_BLOCK", 5)
    draw = random.Random(seed)
    scores = [(draw.randint(0, 30) / 4, float(draw.random() < 0.5)) for _ in range(60)]
    values = sorted({score for score, _ in scores})
    cuts = [values[0] - 1, *((a + b) / 2 for a, b in zip(values, values[1:])), values[-1] + 1]
    right = [sum((score > cut) == bool(label) for score, label in scores) for cut in cuts]
    best = [cut for cut, n in zip(cuts, right) if n == max(right)]
    middle = min(max(best[len(best) // 2], values[0]), values[-1])
    assert best_cut(spark.createDataFrame(scores, "latent double, label double")) == middle


def test_near_copies_and_repeated_rows_are_one_example(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d"), (2, "A b  c d"), (3, "a b c d"), (4, None), (5, "e"), (5, "e"), (5, "f"), (6, "g"), (None, "h")],
        "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (6, None), (None, 1)], "doc_id long, toxic int")
    found = sorted((r.label, r.text.lower().split()) for r in labelled_examples(docs, labels, "toxic").collect())
    assert found == [(0.0, []), (0.0, [*"abcd"]), (1.0, [*"abcd"]), (1.0, ["e"]), (1.0, ["f"])]


def test_texts_are_not_shuffled_to_choose_examples(spark, monkeypatch):
    plans = []

    def noted(table, name):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return written(table, name)

    for module in ("examples", "quality"):
        monkeypatch.setattr(f"grainline.llm.{module}.written", noted)
    monkeypatch.setattr("grainline.llm.quality.best_cut", lambda scores: 0.0)
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    labels = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS quality")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rank_quality(docs, labels).count() == 40
        assert sum(map(_shuffles_text, plans)) == 0
        plans.clear()
        assert labelled_examples(docs, labels, "quality").count() == 40
        assert sum(map(_shuffles_text, plans)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
