"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

from grainline.llm.spelling import near_words, spelling_variants, variant_groups, words_of


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter, longer = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter))
    return shorter[same + (len(a) == len(b)):] == longer[same + 1:]


def expected(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def vocabulary_of(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def test_groups_equal_a_plain_comparison(spark):
    draw = random.Random(5)
    # Few letters make many near words, repeated letters and shared halves.
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))): draw.randint(3, 60) for _ in range(1500)}
    counts |= {"a" * n: 3 * 2 ** (n - 5) for n in range(5, 14)} | {"𝒳bcde": 3, "𝒳bcdf": 6, "bcde𝒳": 3}
    assert set(map(tuple, variant_groups(vocabulary_of(spark, counts)).collect())) == expected(counts)


def test_a_bucket_that_holds_most_words_is_sliced(spark):
    draw = random.Random(6)
    counts = {"abc" + "".join(draw.choice("xyz") for _ in range(3)): draw.randint(3, 60) for _ in range(200)}
    found = {row.word: row.n_near for row in near_words(vocabulary_of(spark, counts)).collect()}
    assert found == {w: n for w in counts if (n := sum(one_edit(w, x) for x in counts))}


def test_texts(spark):
    texts = ["Straße straße STRAßE, Straßen", "straßen straßen", None, "", "ab cde", "Élève élève élève", "élèves " * 3]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)] + [(0, texts[0], "n")],
                                 "doc_id long, text string, n string")
    words = words_of(docs)
    counts = Counter(row.word for row in words.collect())
    assert counts == {"straße": 6, "straßen": 4, "Élève": 1, "élève": 2, "élèves": 3}
    frequent = {w: n for w, n in counts.items() if n >= 3}
    assert set(map(tuple, spelling_variants(words).collect())) == expected(frequent)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, word string")).count() == 0
