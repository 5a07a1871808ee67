"""Near copies against brute force, on fingerprints and on texts."""

import random

import pytest
import xxhash

from grainline.llm.components import components
from grainline.llm.simhash import _signed, near_groups, near_links, simhash


def brute_components(values):
    roots = {v: v for v in values}

    def root(v):
        while roots[v] != v:
            v = roots[v]
        return v

    for a in values:
        for b in values:
            if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 3:
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    return {v: root(v) for v in values}


@pytest.mark.parametrize("compared_at_once", [1_024, 3])
def test_links_connect_exactly_what_brute_force_connects(spark, compared_at_once):
    rng = random.Random(5)
    values = {0, _signed(2 ** 64 - 1)}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values.add(_signed(centre))
        for distance in (1, 2, 3, 3, 3, 4, 5, 6):
            values.add(_signed(centre ^ sum(1 << bit for bit in rng.sample(range(64), distance))))
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict(map(tuple, components(near_links(distinct, compared_at_once)).collect()))
    assert {v: found.get(v, v) for v in values} == brute_components(sorted(values))


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = dict(map(tuple, components(edges).collect()))
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " ", "One", "one two", "Été ÉTÉ abc Xyz été", "a b c d e f g a b c a b c"])
def test_fingerprint_is_the_majority_of_the_shingles(text):
    assert simhash(text.encode()) == plain_simhash(text)


def test_odd_rows(spark):
    rows = [(4, None, 1), (2, "", 1), (None, "one two three four", 1), (9, "ONE two  three four", 1),
            (9, "ONE two  three four", 1), (7, "something else entirely here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted(((r.doc_id or 0), r.fingerprint, r.component_id) for r in near_groups(docs).collect())
    same = got[0][1]
    assert [(i, c) for i, _, c in got] == [(0, 9), (2, 2), (4, 2), (7, 7), (9, 9), (9, 9)]
    assert got[1][1] == "0" * 16 and got[4][1] == same
    assert near_groups(docs.limit(0)).count() == 0
