"""Log-probability of texts under a backoff model of one to three words.

The model is a weighted automaton. Its states are the pairs of words and the
single words seen in training, and one empty state. An arc leads from a state to
every word seen after it. A failure arc with a weight leads from a pair to its
last word, and from a word to the empty state, which has an arc for every word
and one for all unseen words. A text is read once from left to right: a word
without an arc takes failure arcs until there is one, and the weights of all arcs
taken add up to the score.

The automaton of a large corpus fits no single machine. A text only ever takes
arcs for the word sequences it holds, so documents are dealt into blocks and each
block reads with the slice of the automaton for its own sequences. To get it, the
block asks for the counts of its distinct sequences, and sends along how often
they occur in its training documents. Sequences are dealt into ranges by their
hash: each range adds up what all blocks have sent, and answers in the order asked.

A block sends to at most ``FAN`` places, so that what is sent grows with the
input and not with blocks times ranges. Where there are more ranges than that,
relays stand between: each takes the requests of ``FAN`` blocks for ``FAN`` ranges,
adds them up, asks those ranges, and hands the answers on.

Probabilities: a word seen ``c`` times in ``N`` has ``(1 - u) * c / N``, where
``u``, the share of unseen words, follows from the words seen once (Good-Turing).
After a word or pair ``h``, counts are smoothed towards those of its shorter end
``g`` by a Dirichlet prior of ``m`` words: ``(c(h, w) + m * p(w | g)) / (c(h) + m)``.
All of them add up to one over the known words and one unseen word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import id_remainder, read_table, utf8
from grainline.session import shared_dir

# Words that the shorter context counts for, after one word and after two.
PRIORS = (1000.0, 10.0)
# Bytes of text read in one block, and of which one range has the counts.
PART_BYTES = 8_000_000
# Places that a block or relay sends to, and blocks that a relay serves.
FAN = 4096
# Ends every text, and stands before its first word.
END = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
# A hash has 24 bits that choose its range and 40 that tell it from others there.
_RANGE_BITS, _OWN_BITS = np.uint64(24), np.uint64(40)

_REQUEST = "place long, asker long, keys binary, counts binary, n int"
_ANSWER = "asker long, place long, totals binary, n int, all_tokens long, known_words long, single_words long"


class _Hashes(dict):
    """Word to 64-bit hash, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _zstd(plain: bytes) -> bytes:
    return pa.compress(plain, codec="zstd", asbytes=True)


def _pack(counts: np.ndarray) -> bytes:
    """Compressed counts after their width in bytes, the least that holds them all."""
    if not len(counts):
        return b""
    least = counts.astype(np.min_scalar_type(int(counts.max())))
    return bytes([least.itemsize]) + _zstd(least.tobytes())


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.int64)
    width = packed[0]
    return np.frombuffer(pa.decompress(packed[1:], width * n, codec="zstd", asbytes=True), f"u{width}").astype(np.int64)


def _pack_keys(keys: np.ndarray, start: np.uint64) -> bytes:
    """Sorted keys from ``start`` on as the steps between them. Their leading bytes
    stand together, as these are mostly zero."""
    return _zstd(np.diff(keys, prepend=start).view(np.uint8).reshape(-1, 8).T.tobytes()) if len(keys) else b""


def _unpack_keys(packed: bytes, n: int) -> np.ndarray:
    """The keys, counted from the start they were packed with."""
    if not n:
        return np.zeros(0, np.uint64)
    steps = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _followed(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each sequence ``before`` with a word after it."""
    with np.errstate(over="ignore"):
        mixed = ((before * _MIX) ^ (words + (before >> np.uint64(29)))) * _MIX
        return mixed ^ (mixed >> np.uint64(32))


class _Block:
    """The words of a block of documents, and the sequences that end at each, as
    keys of a range's number and 40 bits of the hash."""

    def __init__(self, texts: pa.ChunkedArray, ranges: int):
        hashes, tokens = _Hashes(), []
        for chunk in texts.chunks:
            for text in utf8(chunk):
                words = text.lower().split()
                own = np.empty(len(words) + 1, np.uint64)
                own[:-1] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                own[-1] = END
                tokens.append(own)
        self.lengths = np.array([len(own) for own in tokens], np.int64)
        words = np.concatenate(tokens)
        # An end stands before the first word of a text, and something else before
        # that. Nothing reaches into the text before, as the texts of a block come in
        # another order each time.
        before = np.roll(words, 1)
        pairs = _followed(before, words)
        triples = _followed(np.where(before == END, ~before, np.roll(pairs, 1)), words)
        # The last bit tells single words from longer sequences.
        one = np.uint64(1)
        keys = np.concatenate([words | one, pairs & ~one, triples & ~one])
        chosen = (keys >> _OWN_BITS) * np.uint64(ranges) >> _RANGE_BITS
        keys &= (one << _OWN_BITS) - one
        keys |= chosen << _OWN_BITS
        self.keys, self.at = np.unique(keys, return_inverse=True)


def _requests(asker: int, keys: np.ndarray, counts: np.ndarray, places: list[int], chosen: range) -> pa.Table:
    """One row for each of ``places``, whose keys start with the ``chosen`` ranges."""
    firsts = np.array(chosen, np.uint64) << _OWN_BITS
    starts = np.searchsorted(keys, firsts).tolist()
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    return pa.table([places, [asker] * len(places), [_pack_keys(keys[a:b], first) for (a, b), first in zip(spans, firsts)],
                     [_pack(counts[a:b]) for a, b in spans], [b - a for a, b in spans]], schema=_schema(_REQUEST))


def _schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _asked_by_blocks(ranges: int, relayed: bool, batches: int):
    def ask(table: pa.Table) -> pa.Table:
        block, number = _Block(table["text"], ranges), table["block"][0].as_py()
        trained = np.repeat(table["train"].to_numpy().astype(np.float64), block.lengths)
        counts = np.bincount(block.at, np.tile(trained, 3), len(block.keys))
        chosen = range(0, ranges, FAN if relayed else 1)
        places = [r // FAN * batches + number // FAN for r in chosen] if relayed else list(chosen)
        return _requests(number, block.keys, counts, places, chosen)
    return ask


def _added_up(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys asked for, their totals, and the place of every key asked."""
    sizes = requests["n"].to_pylist()
    asked = [_unpack_keys(*x) for x in zip(requests["keys"].to_pylist(), sizes)]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    sent = [_unpack(*x) for x in zip(requests["counts"].to_pylist(), sizes)]
    return keys, np.bincount(at, np.concatenate(sent), len(keys)).astype(np.int64), at


def _replies(requests: pa.Table, totals: np.ndarray, statistics: list[int]) -> pa.Table:
    """Each request's share of ``totals``, which has one value for every key asked."""
    sizes = requests["n"].to_pylist()
    return pa.table([requests["asker"], requests["place"],
                     [_pack(totals[end - n:end]) for n, end in zip(sizes, np.cumsum(sizes))], requests["n"],
                     *([value] * len(sizes) for value in statistics)], schema=_schema(_ANSWER))


def _answered(requests: pa.Table) -> pa.Table:
    keys, totals, at = _added_up(requests)
    words = totals[keys & np.uint64(1) == 1]
    return _replies(requests, totals[at], [int(words.sum()), int((words > 0).sum()), int((words == 1).sum())])


def _asked_by_relays(ranges: int, batches: int):
    def ask(requests: pa.Table) -> pa.Table:
        relay = requests["place"][0].as_py()
        keys, totals, _ = _added_up(requests)
        first = relay // batches * FAN
        places = range(first, min(first + FAN, ranges))
        # The keys count from the relay's first range.
        return _requests(relay, keys, totals, list(places), range(len(places)))
    return ask


def _received(answers: pa.Table) -> tuple[np.ndarray, list[int]]:
    """The totals of all keys in their order, and the statistics of all ranges."""
    answers = answers.sort_by("place")
    totals = [_unpack(*x) for x in zip(answers["totals"].to_pylist(), answers["n"].to_pylist())]
    return np.concatenate(totals), [sum(answers[s].to_pylist()) for s in ("all_tokens", "known_words", "single_words")]


def _handed_on(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals, statistics = _received(answers)
    return _replies(requests, totals[_added_up(requests)[2]], statistics)


def sequence_totals(dealt: DataFrame, blocks: int, ranges: int) -> tuple[list[DataFrame], DataFrame]:
    """What blocks and relays ask for, and the answers to each block."""
    relayed, batches = ranges > FAN, math.ceil(blocks / FAN)
    requests = dealt.groupBy("block").applyInArrow(_asked_by_blocks(ranges, relayed, batches), _REQUEST)
    if not relayed:
        return [requests], requests.groupBy("place").applyInArrow(_answered, _ANSWER)
    requests = requests.repartition("place")
    relays = requests.groupBy("place").applyInArrow(_asked_by_relays(ranges, batches), _REQUEST)
    answers = relays.groupBy("place").applyInArrow(_answered, _ANSWER)
    return [requests, relays], requests.groupBy("place").cogroup(answers.groupBy("asker")).applyInArrow(_handed_on, _ANSWER)


def read_text(arcs: list[tuple[float, float, float]], failures: list[tuple[float, float]], states: list[int]) -> float:
    """Read one text through the automaton and add up the weights it takes.

    A state is told by its number of words. For each word read there are the
    weights of its arcs from the state of no, one and two words (0: no such arc),
    those of the failure arcs of the latter two, and the state it leads to.
    """
    total, state = 0.0, 1
    for arc, failure, reached in zip(arcs, failures, states):
        while state and not arc[state]:
            state -= 1
            total += failure[state]
        total += arc[state]
        state = reached
    return total


def _scored(priors: tuple[float, float], ranges: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs["text"], ranges)
        totals, (tokens, known, single) = _received(answers)
        words, pairs, triples = totals[block.at].reshape(3, -1)

        unseen = (single + 1) / (tokens + 2)
        share = np.where(words > 0, (1 - unseen) * words / max(tokens, 1), unseen)
        arcs, failures = [np.log10(share)], []
        for seen, context, prior in ((pairs, np.roll(words, 1), priors[0]), (triples, np.roll(pairs, 1), priors[1])):
            share = (seen + prior * share) / (context + prior)
            arcs.append(np.where(seen > 0, np.log10(share), 0.0))
            failures.append(np.log10(prior / (context + prior)))
        states = np.where(pairs > 0, 2, np.where(words > 0, 1, 0))
        base = np.log10((words + 1) / (tokens + known + 1))

        rows = []
        for end, n in zip(np.cumsum(block.lengths), block.lengths):
            own = slice(end - n, end)
            rows.append((int(n), int((words[own] > 0).sum()), tokens, float(base[own].sum()),
                         read_text(zip(*(a[own].tolist() for a in arcs)), zip(*(f[own].tolist() for f in failures)),
                                   states[own].tolist())))
        n_tokens, n_known, train_tokens, bases, scores = zip(*rows)
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array(train_tokens, pa.int64()),
                         "base_score": bases, "score": scores})
    return score


def deal(docs: DataFrame, training: Column) -> tuple[DataFrame, int]:
    """``docs`` dealt into blocks of about ``PART_BYTES``, and their number. Beyond
    134 TB, which is as far as one layer of relays reaches, blocks get larger."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = min(math.ceil(size / PART_BYTES) or 1, FAN * FAN)
    # The text takes part, so that rows without an id are spread too.
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block"), blocks


def score_texts(docs: DataFrame, training: Column, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a model of the rows
    for which ``training`` is true.

    Returns ``doc_id``; ``n_tokens``, the words and one end; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the log10 probability with
    add-one counts of single words; and ``score``, that of the model. Words are
    split at white space, with A-Z in lower case. Null and empty texts are one
    end. Repeated rows count and are scored each. Without training rows every
    word is unseen. An empty table gives an empty result. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    # Requests and scoring start from the same exchange.
    dealt, blocks = deal(docs, training)
    _, answers = sequence_totals(dealt, blocks, ranges=blocks)
    return dealt.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        _scored(priors, ranges=blocks), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


HELD_OUT = {"modulus": 7, "remainder": 2}


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them.
    ``held_out`` marks those the model has not seen."""
    held_out = id_remainder(F.col("doc_id"), HELD_OUT["modulus"]) == HELD_OUT["remainder"]
    docs = read_table(spark, source_dir, "documents")
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
