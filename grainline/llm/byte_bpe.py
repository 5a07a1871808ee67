"""Byte-level BPE encoding by replaying all merges over many words at once.

A text is split into pieces by a pattern, and each piece is encoded by itself.
Pieces repeat, so each task encodes the distinct new pieces of a stretch of
documents together: an inverted index lists, for every token that two
neighbours can form, the positions where they stand. Merges are applied in
rank order, each at all of its positions, and only the pairs next to a merge
are looked up anew. The tokens equal those of encoding each piece alone.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.text import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose pieces are encoded together, and the most pieces
# whose tokens a task remembers before it starts afresh. Both only bound memory.
STRETCH_CHARS = 1_000_000
REMEMBERED_PIECES = 300_000
# From this many positions on, a merge is applied to all of them at once.
MANY_POSITIONS = 48
_END = -1
_MERGED = -2
_NONE = -1


class MergeReplay:
    """Encodes pieces with the ranks of a vocabulary; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_ids = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[key] for key in self.keys.tolist()], np.int64)

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The tokens of each distinct piece, as packed 32-bit integers."""
        known, rest = {}, []
        for piece in pieces:
            if piece in self.ranks:
                known[piece] = array("i", [self.ranks[piece]]).tobytes()
            else:
                rest.append(piece)
        # One long row of tokens, with a mark before, between and after the pieces.
        marks = np.cumsum([0, *(len(piece) + 1 for piece in rest)])
        tokens = np.zeros(marks[-1] + 1, np.int64)
        tokens[marks] = _END
        tokens[tokens != _END] = self.bytes_ids[np.frombuffer(b"".join(rest), np.uint8)]
        self._merge(tokens)
        left = tokens[tokens != _MERGED].astype(np.int32)
        packed, marks = left.tobytes(), (4 * np.flatnonzero(left == _END)).tolist()
        known.update((piece, packed[start + 4:end]) for piece, start, end in zip(rest, marks, marks[1:]))
        return known

    def _formed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair can form, or ``_NONE``."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.made[at], _NONE)

    def _merge(self, tokens: np.ndarray) -> None:
        """Apply all merges in place. A merged token stands at its first byte.

        A merge with many positions is applied to all of them at once, one with
        few in a loop; both work on the same memory."""
        before, after = np.arange(-1, len(tokens) - 1), np.arange(1, len(tokens) + 1)
        # The token that each position and the one after it can form.
        forms = np.append(self._formed(tokens[:-1], tokens[1:]), _NONE)
        index = defaultdict(list)
        waiting = []

        def enter(positions: Iterable[int], ranks: Iterable[int]) -> None:
            for at, rank in zip(positions, ranks):
                if rank != _NONE:
                    if rank not in index:
                        heapq.heappush(waiting, rank)
                    index[rank].append(at)

        enter(range(len(forms)), forms.tolist())
        one_by_one = tuple(map(memoryview, (tokens, before, after, forms)))
        while waiting:
            rank = heapq.heappop(waiting)
            places = index.pop(rank)
            if len(places) < MANY_POSITIONS:
                enter(*self._merge_few(rank, sorted(places), *one_by_one))
                continue
            at = np.sort(places)
            at = at[forms[at] == rank]
            gone = after[at]
            if (gone[:-1] == at[1:]).any():  # as in "aaa", where one merge takes the other's token
                enter(*self._merge_few(rank, at.tolist(), *one_by_one))
                continue
            following = after[gone]
            tokens[at], tokens[gone], forms[gone] = rank, _MERGED, _NONE
            after[at], before[following] = following, at
            touched = np.unique(np.concatenate([before[at], at]))
            forms[touched] = new = self._formed(tokens[touched], tokens[after[touched]])
            enter(touched.tolist(), new.tolist())

    def _merge_few(self, rank: int, places: list[int], tokens: memoryview, before: memoryview,
                   after: memoryview, forms: memoryview) -> tuple[list[int], list[int]]:
        """Merge at ``places`` in order; returns positions and the tokens they can form now."""
        pairs, positions, new = self.pairs, [], []
        for at in places:
            if forms[at] != rank:
                continue
            gone = after[at]
            following, previous = after[gone], before[at]
            tokens[at], tokens[gone], forms[gone] = rank, _MERGED, _NONE
            after[at], before[following] = following, at
            forms[previous] = left = pairs.get(tokens[previous] << 32 | rank, _NONE)
            forms[at] = right = pairs.get(rank << 32 | tokens[following], _NONE)
            positions += previous, at
            new += left, right
        return positions, new


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _replay(vocabulary: bytes) -> MergeReplay:
    """Built once in each Python worker."""
    return MergeReplay(parse_ranks(vocabulary))


@lru_cache(maxsize=2)
def _remembered(vocabulary: bytes, pattern: str) -> dict[str, bytes]:
    """Pieces already encoded in this Python worker, also by earlier tasks, with
    their ids as packed 32-bit integers."""
    return {}


def _stretches(texts: Iterator[str]) -> Iterator[list[str]]:
    stretch, chars = [], 0
    for text in texts:
        stretch.append(text)
        chars += len(text)
        if chars >= STRETCH_CHARS:
            yield stretch
            stretch, chars = [], 0
    if stretch:
        yield stretch


def encode_texts(texts: Iterable[str], vocabulary: bytes, known: dict[str, bytes],
                 pattern: str = SPLIT_PATTERN) -> list[np.ndarray]:
    """The tokens of each text. ``known`` remembers pieces between calls."""
    split = regex.compile(pattern).findall
    pieces = [split(text) for text in texts]
    new = {p.encode(): p for p in set(chain.from_iterable(pieces)).difference(known)}
    known.update((new[piece], ids) for piece, ids in _replay(vocabulary).encode(new).items())
    return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in pieces]


Batches = Iterator[pa.RecordBatch]


def _encoding(vocabulary: bytes, at: int, out: str, pattern: str) -> Callable[[Batches], Batches]:
    """Adds the ids of the texts in column ``at`` to each batch, as ``out``."""
    def encoded(batches: Batches) -> Batches:
        known = _remembered(vocabulary, pattern)
        # Millions of small lists without cycles: looking for any takes longer than the merges.
        gc.disable()
        for batch in batches:
            row = 0
            for texts in _stretches(v.as_py() or "" for v in batch.column(at)):
                own = encode_texts(texts, vocabulary, known, pattern)
                offsets = np.cumsum([0, *map(len, own)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate(own))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, len(texts)).columns, ids], [*batch.schema.names, out])
                row += len(texts)
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
        gc.enable()

    return encoded


def _decoding(vocabulary: bytes, at: int, out: str) -> Callable[[Batches], Batches]:
    """Adds the bytes of the ids in column ``at`` to each batch, as ``out``."""
    def decoded(batches: Batches) -> Batches:
        ranks = parse_ranks(vocabulary)
        token = sorted(ranks, key=ranks.__getitem__).__getitem__
        for batch in batches:
            values = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                      for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())],
                                             [*batch.schema.names, out])

    return decoded


def _with(rows: DataFrame, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*rows.schema.fields, *[T.StructField(*field) for field in fields]])


def encode(docs: DataFrame, vocabulary: bytes, text_column: str = "text",
           out: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of each text in ``out``, replacing a column of
    that name. Special tokens are never produced: their strings are ordinary
    text. Null and empty texts have no tokens."""
    docs = docs.drop(out)
    return docs.mapInArrow(_encoding(vocabulary, docs.columns.index(text_column), out, pattern),
                           _with(docs, (out, T.ArrayType(T.IntegerType()))))


def decode(encoded: DataFrame, vocabulary: bytes, ids_column: str = "token_ids",
           out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the ids stand for in ``out``. They are
    UTF-8 when the ids encode a whole text. Null ids give no bytes."""
    encoded = encoded.drop(out)
    return encoded.mapInArrow(_decoding(vocabulary, encoded.columns.index(ids_column), out),
                              _with(encoded, (out, T.BinaryType())))


def round_trip(docs: DataFrame, vocabulary: bytes, text_column: str = "text",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` as from ``encode`` and ``decoded`` as from
    ``decode``, both made in one pass: half as many Python workers are needed, and
    the ids cross over to them only once."""
    docs = docs.drop("token_ids", "decoded")
    encoded = _encoding(vocabulary, docs.columns.index(text_column), "token_ids", pattern)
    decoded = _decoding(vocabulary, len(docs.columns), "decoded")
    return docs.mapInArrow(lambda batches: decoded(encoded(batches)),
                           _with(docs, ("token_ids", T.ArrayType(T.IntegerType())), ("decoded", T.BinaryType())))


def _default_vocabulary(folder: str | None) -> bytes:
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def tokenized_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, each round trip verified:
    ``decodes`` is true where the ids give back the very bytes of the text."""
    vocabulary = _default_vocabulary(tokenizer_dir)
    return (round_trip(docs, vocabulary)
            .withColumn("n_tokens", F.size("token_ids").cast("long"))
            .withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"))
            .drop("decoded"))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes
    decoded from them, to compare runs and vocabularies without the ids."""
    vocabulary = _default_vocabulary(tokenizer_dir)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return round_trip(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
