"""Reasoning on functional dependencies: which columns follow from which, and the
tables in third normal form that follow from that.

A dependency is a pair of column sets, the determinant and what it determines.
Everything here works on names alone; no data are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

Dependency = tuple[frozenset[str], frozenset[str]]


class Part(NamedTuple):
    """One table of a split: its key and its other columns."""

    key: tuple[str, ...]
    others: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.others


def dependency(determinant: str | Iterable[str], determined: str | Iterable[str]) -> Dependency:
    def as_set(columns: str | Iterable[str]) -> frozenset[str]:
        return frozenset([columns] if isinstance(columns, str) else columns)
    return as_set(determinant), as_set(determined)


def closure(columns: Iterable[str], dependencies: Iterable[Dependency]) -> set[str]:
    """All columns that follow from ``columns``."""
    known, waiting = set(columns), list(dependencies)
    while True:
        usable, waiting = ([d for d in waiting if (d[0] <= known) == wanted] for wanted in (True, False))
        if not usable:
            return known
        known.update(*(determined for _, determined in usable))


def minimal_cover(dependencies: Iterable[Dependency], order: Sequence[str]) -> list[Dependency]:
    """Dependencies on single columns that imply the given ones, with nothing to
    spare: no determinant can lose a column and none can be left out."""
    place = order.index
    single = {(determinant, frozenset([column])) for determinant, determined in dependencies
              for column in determined - determinant}
    reduced = set()
    for determinant, determined in single:
        for column in sorted(determinant, key=place, reverse=True):
            if determined <= closure(determinant - {column}, single):
                determinant = determinant - {column}
        reduced.add((determinant, determined))
    # Longer determinants go first, so that what follows from less stays where it is.
    kept = sorted(reduced, key=lambda d: (-len(d[0]), sorted(map(place, d[0])), place(*d[1])))
    for candidate in list(kept):
        rest = [d for d in kept if d != candidate]
        if candidate[1] <= closure(candidate[0], rest):
            kept = rest
    return kept


def third_normal_form(columns: Sequence[str], dependencies: Iterable[Dependency]) -> list[Part]:
    """The tables that hold ``columns`` without repeating what a determinant decides.

    Each determinant is the key of a table with the columns that depend on it directly.
    The last table links them: its key are the columns that nothing determines, with as
    many others as are needed for everything to follow from it, unless another table
    holds them all. Names stay in the order of ``columns``."""
    dependencies = list(dependencies)
    unknown = set().union(*(a | b for a, b in dependencies)) - set(columns)
    if unknown:
        raise ValueError(f"not in the table: {', '.join(sorted(unknown))}")
    cover = minimal_cover(dependencies, list(columns))

    def ordered(names: Iterable[str]) -> tuple[str, ...]:
        return tuple(c for c in columns if c in set(names))

    decided: dict[tuple[str, ...], set[str]] = {}
    for determinant, determined in cover:
        decided.setdefault(ordered(determinant), set()).update(determined)
    parts = [Part(key, ordered(others)) for key, others in decided.items()]
    link = set(columns) - set().union(*(b for _, b in cover))
    for column in columns:
        if column not in closure(link, cover):
            link.add(column)
    if not any(link <= set(p.columns) for p in parts):
        parts.append(Part(ordered(link), ()))
    return sorted(parts, key=lambda p: [columns.index(c) for c in p.columns])


def join_order(parts: Iterable[Part]) -> list[Part]:
    """The tables of a split in an order in which each one's key is known from those
    before it, starting with the table that links all others."""
    parts = list(parts)
    for first in parts:
        order, waiting = [first], [p for p in parts if p != first]
        while waiting:
            known = {c for part in order for c in part.columns}
            reached = next((p for p in waiting if set(p.key) <= known), None)
            if reached is None:
                break
            order.append(reached)
            waiting.remove(reached)
        else:
            return order
    raise ValueError("no table leads to all others")
