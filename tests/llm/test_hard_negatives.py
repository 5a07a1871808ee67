"""Hard negatives against scores of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from grainline.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, row string, anchor int"


def expected(rows, every):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector, *_ in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for a, (anchor, own, vector) in enumerate(usable):
        if anchor % every:
            continue
        scores = [sum(x * y for x, y in zip(vector, other)) for _, _, other in usable]
        ranked = sorted((k for k in range(len(usable)) if k != a), key=lambda k: (-scores[k], usable[k][0]))
        for p in [k for k in ranked if usable[k][1] == own][:5]:
            hard = [k for k in ranked if usable[k][1] != own and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(anchor, usable[p][0], rank, usable[k][0], scores[p], scores[k])
                      for rank, k in enumerate(hard[:3], 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def vectors(count, width, seed=1):
    draw = np.random.default_rng(seed)
    return [(i, int(draw.integers(3)), [float(x) for x in draw.standard_normal(width).astype(np.float32)], "x", 1)
            for i in range(count)]


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    # Small blocks, so that results of several meet.
    monkeypatch.setattr(mining, "_ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(mining, "_ANCHORS_PER_BLOCK", 7)
    rows = vectors(400, 70)
    assert mined(spark, rows, 20) == expected(rows, 20) != []


def test_odd_rows(spark):
    rows = vectors(60, 5) + [
        (None, 1, [1.0] * 5, None, None), (70, None, [1.0] * 5, None, None), (71, 1, None, None, None),
        (72, 1, [1.0, None], None, None), (73, 1, [float("nan")] * 5, None, None), (74, 1, [float("inf")] * 5, None, None),
        (80, 1, [], None, None), (90, 1, [2.0, 2.0], None, None), (100, 2, [0.0] * 5, None, None)]
    rows += rows[:20]  # repeated rows, so ties
    assert mined(spark, rows, 10) == expected(rows, 10) != []


def test_no_vectors(spark):
    assert mined(spark, [], 10) == []


def test_codes_and_rest_make_up_the_vector():
    values = np.floor(256 * np.random.default_rng(2).standard_normal((200, 64)))
    bits, alignments, rest = mining.encoded(values)
    signs = np.unpackbits(bits.view(np.uint8), axis=2).reshape(200, -1, 64) * 2.0 - 1
    left = values @ mining.rotation(64) - (signs * alignments[:, :, None]).sum(axis=1)
    assert np.allclose(np.linalg.norm(left, axis=1), rest) and rest.sum() < 0.2 * np.linalg.norm(values, axis=1).sum()
