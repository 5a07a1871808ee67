"""Splits that follow from dependencies, on names and on made-up rows."""

import random
from itertools import chain, combinations

import pytest

from grainline.functions.dependencies import closure, dependency, join_order, minimal_cover, third_normal_form


def test_what_follows_through_another_determinant_moves_to_its_table():
    parts = third_normal_form("abcdef", [dependency("a", "b"), dependency("a", ["c", "d"]), dependency("c", "d"),
                                         dependency(["a", "e"], ["b", "f"])])
    assert [(p.key, p.others) for p in parts] == [(("a",), ("b", "c")), (("a", "e"), ("f",)), (("c",), ("d",))]
    assert [(p.key, p.others) for p in third_normal_form("ab", [])] == [(("a", "b"), ())]
    with pytest.raises(ValueError, match="x"):
        third_normal_form("ab", [dependency("a", "x")])


def test_random_dependencies_keep_their_meaning():
    draw, columns = random.Random(4), "abcdef"
    for _ in range(300):
        given = [dependency(draw.sample(columns, draw.randint(1, 2)), draw.sample(columns, draw.randint(1, 3)))
                 for _ in range(draw.randint(0, 5))]
        cover = minimal_cover(given, columns)
        for some in chain.from_iterable(combinations(columns, n) for n in range(4)):
            assert closure(some, given) == closure(some, cover)
        parts = third_normal_form(columns, given)
        assert {c for p in parts for c in p.columns} == set(columns)
        assert len(join_order(parts)) == len(parts)
        assert any(closure(p.columns, given) == set(columns) for p in parts)
