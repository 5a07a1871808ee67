"""Fingerprints of improbable features, to tell how much text two documents share.

Every window of 64 bytes is ranked by how rare its entropy is in the corpus.
Among any 64 neighbouring windows the rarest gets a vote, and the windows with
many votes are the features of the text: they are chosen by their content alone,
so a passage gives the same ones wherever it stands. The features go into a
chain of Bloom filters of 2,048 bits with 160 features each. Two texts are alike
as far as the bits of their filters overlap beyond chance. A passage may start
anywhere in a filter, so what one filter shares with several is added up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.text import utf8

WINDOW = 64
NEIGHBOURS = 64
MIN_VOTES = 16
ENTROPY_BINS = 1_001
# Windows below this entropy (of 1,000) are runs of a few characters that many texts share.
LEAST_ENTROPY = 100
FILTER_BITS = 2_048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# How often two texts with nothing in common may seem to share a passage.
FALSE_FINDS = 0.01
_SCALE = 1 << 20
_MIX = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) & (2 ** 64 - 1) for i in range(8)], np.uint64)


def window_entropies(text: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``text`` (bytes), from 0 to 1,000.

    Sliding by one byte changes two counts only, so the entropies are running
    sums of integer steps; equal windows get equal values wherever they stand."""
    width = min(WINDOW, len(text))
    if width < 2:
        return np.zeros(min(len(text), 1), np.int64)
    # How often each byte occurs among the width - 1 after it, and before it.
    after, before = np.zeros(len(text), np.uint8), np.zeros(len(text), np.uint8)
    for gap in range(1, width):
        same = (text[:-gap] == text[gap:]).view(np.uint8)
        after[:-gap] += same
        before[gap:] += same
    counts = np.arange(1, width + 1)
    weighted = np.concatenate([[0.0], counts * np.log2(counts)])
    step = np.rint(np.diff(weighted) * _SCALE).astype(np.int64)
    first = sum(int(step[:n].sum()) for n in np.bincount(text[:width]) if n)
    changes = step[before[width:]] - step[after[:len(text) - width]]
    repeated = first + np.concatenate([[0], np.cumsum(changes)])
    bits = np.log2(width)
    return np.clip(1000 * (1 - repeated / (_SCALE * width * bits)), 0, 1000).astype(np.int64)


def _least_of_neighbours(keys: np.ndarray) -> np.ndarray:
    """The least of each run of ``NEIGHBOURS`` keys, or of all if they are fewer."""
    width = min(NEIGHBOURS, len(keys))
    covered = 1
    while 2 * covered <= width:
        keys = np.minimum(keys[:-covered], keys[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def features(text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the features of ``text``, in order, each once. A text too short
    for any window to get enough votes keeps the one with the most."""
    entropies = window_entropies(text)
    positions = np.arange(len(entropies))
    votes = np.bincount(_least_of_neighbours(ranks[entropies] << 40 | positions) & (1 << 40) - 1)
    chosen = np.flatnonzero(votes >= min(MIN_VOTES, votes.max()))
    width = min(WINDOW, len(text))
    windows = np.zeros((len(chosen), WINDOW), np.uint8)
    windows[:, :width] = np.lib.stride_tricks.sliding_window_view(text, width)[chosen]
    with np.errstate(over="ignore"):
        words = windows.view(np.uint64)
        hashes = ((words ^ (words >> np.uint64(29))) * _MIX).sum(axis=1, dtype=np.uint64)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[1]
        hashes ^= hashes >> np.uint64(29)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def fingerprint(text: bytes, ranks: np.ndarray) -> str:
    """The chained filters in base64; empty for an empty text."""
    if not text:
        return ""
    hashes = features(np.frombuffer(text, np.uint8), ranks)
    filters = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), np.uint8)
    link = np.arange(len(hashes)) // FEATURES_PER_FILTER
    for turn in range(BITS_PER_FEATURE):
        filters[link, hashes >> np.uint64(11 * turn) & np.uint64(FILTER_BITS - 1)] = 1
    return base64.b64encode(np.packbits(filters)).decode()


def likeness(one: str | None, other: str | None) -> float:
    """From 0 (no more in common than chance) to 1 (the shorter is contained in
    the other): the share of the shorter text's features that the other has.

    Every feature is in one filter of a chain only, so the features that a filter
    shares with each filter of the other chain add up. Only overlaps too large for
    chance count, and those next to them, where a passage goes on. By Bernstein's
    bound that takes about a tenth of a filter's features between short texts, and
    more the more pairs of filters there are. Two empty texts are alike, an empty
    and another not."""
    if not one or not other or one == other:
        return float((one or "") == (other or ""))
    short, long = sorted((np.unpackbits(np.frombuffer(base64.b64decode(f), np.uint8))
                          .reshape(-1, FILTER_BITS).astype(np.float32) for f in (one, other)), key=np.sum)
    own, theirs = short.sum(axis=1)[:, None], long.sum(axis=1)[None, :]
    both = short @ long.T
    chance = own * theirs / FILTER_BITS
    variance = chance * (1 - own / FILTER_BITS) * (1 - theirs / FILTER_BITS)
    odds = np.log(both.size / FALSE_FINDS)
    found = both - chance > odds / 3 + np.sqrt((odds / 3) ** 2 + 2 * odds * variance)
    counted = found.copy()
    counted[:, 1:] |= found[:, :-1]
    counted[:, :-1] |= found[:, 1:]
    # The bits of shared features, when all others overlap by chance.
    bits = np.clip((both - chance) * FILTER_BITS / np.maximum(FILTER_BITS + both - own - theirs, 1), 0, own)
    # Features set fewer new bits the fuller a filter is.
    shared = np.where(counted, -np.log1p(-bits / FILTER_BITS), 0).sum(axis=1)
    whole = -np.log1p(-own[:, 0] / FILTER_BITS)
    return float(np.minimum(shared, whole).sum() / whole.sum())


def entropy_ranks(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Rank of each entropy from 0 to 1,000, rarest first, over all windows of
    all texts. Only this table of fixed size reaches the Spark driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ENTROPY_BINS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                totals += np.bincount(window_entropies(np.frombuffer(text, np.uint8)), minlength=ENTROPY_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENTROPY_BINS)), pa.array(totals)], ["entropy", "n"])

    counts = (docs.select(text_column).mapInArrow(counted, "entropy long, n long")
              .groupBy("entropy").agg(F.sum("n").alias("n")).collect())
    windows = {row["entropy"]: row["n"] for row in counts}
    order = sorted(range(ENTROPY_BINS), key=lambda e: (e < LEAST_ENTROPY, windows.get(e, 0), e))
    ranks = [0] * ENTROPY_BINS
    for rank, entropy in enumerate(order):
        ranks[entropy] = rank
    return ranks


def with_fingerprints(rows: DataFrame, ranks: Sequence[int], columns: dict[str, str]) -> DataFrame:
    """``rows`` with the text columns named in ``columns`` replaced by fingerprint
    columns of the names given. Null texts are empty."""
    kept = [name for name in rows.columns if name not in columns and name not in columns.values()]
    table = np.array(ranks, np.int64)
    names = [*kept, *columns.values()]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text often stands in several rows or columns of a batch.
            known: dict[bytes, str] = {}

            def once(text: bytes) -> str:
                digest = xxhash.xxh3_128_digest(text)
                if digest not in known:
                    known[digest] = fingerprint(text, table)
                return known[digest]

            made = [pa.array(map(once, utf8(column)), pa.string()) for column in batch.columns[len(kept):]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names)

    schema = T.StructType([*[rows.schema[name] for name in kept],
                           *[T.StructField(name, T.StringType()) for name in columns.values()]])
    return rows.select(*kept, *columns).mapInArrow(hashed, schema)


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with, for each new column of ``pairs``, the likeness of two
    fingerprint columns."""
    rows = rows.drop(*pairs)
    names = [*rows.columns, *pairs]
    places = [(rows.columns.index(a), rows.columns.index(b)) for a, b in pairs.values()]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(map(likeness, batch.column(a).to_pylist(), batch.column(b).to_pylist()), pa.float64())
                    for a, b in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    return rows.mapInArrow(compared, T.StructType(
        [*rows.schema.fields, *[T.StructField(name, T.DoubleType()) for name in pairs]]))
