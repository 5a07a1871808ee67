"""Group the spelling variants of a vocabulary.

Two words are near when one inserted, deleted or replaced character turns one into
the other. Near words share either the first half of the shorter one or its other
part, counted from the end. So each word goes to a few buckets, one for each half,
and near words meet in one. Words are turned round where the shared part is the
end, so that the words of a bucket always begin alike.

A bucket is scanned as a sorted list. The edit matrix between a word and a list
entry has one row for each character of the entry, and only the three cells next to
its diagonal matter. Neighbours in the list share rows as far as they share a
prefix (their LCP), so each row is computed once for the whole range of entries
with that prefix. As soon as a prefix is more than one edit away, its range is
skipped. All words of a bucket go through the list together, as arrays.

A bucket with a large share of all words is cut into slices, and each pair of
slices is scanned on its own. Only counts and the most frequent near word leave a
task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import read_table, written
from grainline.operators.skew import hot_keys
from grainline.session import shared_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word is a variant of a near word that is this many times as frequent.
DOMINANCE = 2

_WORDS_PER_TASK = 100_000
_SCANNED_AT_ONCE = 20_000
_NO_LETTER = 0x110000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(word: Column) -> Column:
    """A-Z as a-z. Only words that have capitals are translated."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _LOWER))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of rows ``n`` for the distinct words of ``words`` with
    at least ``least_length`` characters and ``least_count`` rows."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _bucketed(words: DataFrame) -> DataFrame:
    """``words`` once for each bucket: ``size`` is the length of the shorter of two near
    words, ``turned`` tells which half they share, ``shared`` is how many characters."""
    length = F.length("word")
    keys = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        keys.append(F.struct(size.alias("size"), F.lit(False).alias("turned"), half.alias("shared")))
        keys.append(F.struct(size.alias("size"), F.lit(True).alias("turned"), (size - half).alias("shared")))
    rows = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")
    rows = rows.withColumn("entry", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
    return rows.withColumn("bucket", F.concat_ws(
        ":", "size", "turned", F.substring("entry", F.lit(1), F.col("shared"))))


def _sliced(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` with ``task`` and ``bucket``; ``searched`` marks entries of the list,
    ``searching`` the words looked up in it."""
    # At most ``tasks`` buckets hold more than their share of the rows.
    hot = hot_keys(rows, "bucket", partitions=tasks)
    slices = rows.sparkSession.createDataFrame(list(hot.items()), "bucket string, slices long")
    n, own = F.col("slices"), F.pmod(F.xxhash64("word"), F.col("slices"))
    others = F.sequence(F.lit(0).cast("long"), n - 1)

    def cell(searching, searched, place: Column) -> Column:
        return F.struct(F.lit(searching).alias("searching"), F.lit(searched).alias("searched"), place.alias("cell"))

    cells = F.when(n.isNull(), F.array(cell(True, True, F.lit(0).cast("long")))).otherwise(F.concat(
        F.transform(others, lambda i: F.struct(F.lit(True).alias("searching"), (i == own).alias("searched"),
                                               (own * n + i).alias("cell"))),
        F.transform(F.filter(others, lambda i: i != own), lambda i: cell(False, True, i * n + own))))
    dealt = rows.join(F.broadcast(slices), "bucket", "left").withColumn("cell", F.explode(cells))
    bucket = F.concat_ws(":", "bucket", "cell.cell")
    return dealt.select("word", "n", "entry", "size", "turned", "shared", "cell.searching", "cell.searched",
                        bucket.alias("bucket"), F.pmod(F.xxhash64(bucket), F.lit(tasks)).alias("task"))


class _Letters:
    """Strings as one array of code points."""

    def __init__(self, strings: list[str]):
        self.length = np.fromiter(map(len, strings), np.int64, len(strings))
        self.start = np.cumsum(self.length) - self.length
        self.all = np.frombuffer("".join(strings).encode("utf-32-le") + b"\0\0\0\0", np.uint32)

    def at(self, string: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letter of each string at ``place``; past its end a letter that no string has."""
        inside = place < self.length[string]
        return np.where(inside, self.all[np.where(inside, self.start[string] + place, 0)], _NO_LETTER)


def _shared_prefixes(letters: _Letters, bucket: np.ndarray) -> np.ndarray:
    """The LCP of each entry with the one before; -1 where a bucket begins."""
    n = len(bucket)
    lcp = np.zeros(n, np.int64)
    lcp[0] = -1
    alive = np.arange(1, n)
    differs = bucket[alive] != bucket[alive - 1]
    lcp[alive[differs]] = -1
    alive, depth = alive[~differs], 0
    while len(alive):
        same = letters.at(alive, depth) == letters.at(alive - 1, depth)
        # Equal entries end together; they are compared no further.
        alive = alive[same & (depth < letters.length[alive])]
        depth += 1
        lcp[alive] = depth
    return lcp


def one_edit_pairs(entries: list[str], bucket: np.ndarray, shared: np.ndarray, searching: np.ndarray,
                   searched: np.ndarray, at_once: int = _SCANNED_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (searching, searched) of places in ``entries`` that are exactly one edit
    apart, within each bucket. ``entries`` are sorted within their buckets, and those of
    a bucket begin with the same ``shared`` characters."""
    letters = _Letters(entries)
    list_places = np.flatnonzero(searched)
    if not len(list_places):
        return
    listed = _Letters([entries[i] for i in list_places])
    list_bucket = bucket[list_places]
    lcp = _shared_prefixes(listed, list_bucket)
    ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ranges_at(depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each entry the number of its range with ``depth`` shared characters; the ranges' borders."""
        if depth not in ranges:
            opens = lcp < depth
            ranges[depth] = np.cumsum(opens) - 1, np.append(np.flatnonzero(opens), len(lcp))
        return ranges[depth]

    lookers = np.flatnonzero(searching)
    low, high = (np.searchsorted(list_bucket, bucket[lookers], side) for side in ("left", "right"))
    lookers, low, high = (x[low < high] for x in (lookers, low, high))
    for first in range(0, len(lookers), at_once):
        part = slice(first, first + at_once)
        waiting = [lookers[part], low[part], high[part]]
        word = lo = hi = np.empty(0, np.int64)
        rows = np.empty((3, 0), np.int8)  # the cells below, on and above the diagonal
        depth = int(shared[waiting[0]].min())
        while len(word) or len(waiting[0]):
            # A bucket starts where its shared characters end: no edit so far.
            begins = shared[waiting[0]] == depth
            word, lo, hi = (np.concatenate([a, b[begins]]) for a, b in zip((word, lo, hi), waiting))
            rows = np.concatenate([rows, np.repeat(np.array([[1], [0], [1]], np.int8), begins.sum(), axis=1)], axis=1)
            waiting = [x[~begins] for x in waiting]
            # The entry that ends here comes first in its range.
            ended = listed.length[lo] == depth
            beyond = letters.length[word] - depth + 1
            hit = np.flatnonzero(ended & (beyond >= 0) & (beyond <= 2))
            hit = hit[rows[beyond[hit], hit] == 1]
            if len(hit):
                yield word[hit], list_places[lo[hit]]
            lo = lo + ended
            going = np.flatnonzero(lo < hi)
            number, border = ranges_at(depth + 1)
            child = number[lo[going]]
            count = number[hi[going] - 1] - child + 1
            parent = np.repeat(going, count)
            child = np.repeat(child, count) + np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count)
            word, rows, lo, hi = word[parent], rows[:, parent], border[child], border[child + 1]
            # One more row of the matrix, for the next character of the range.
            letter = listed.at(lo, depth)
            below = np.minimum(rows[0] + (letters.at(word, depth - 1) != letter if depth else 1), rows[1] + 1)
            on = np.minimum(np.minimum(rows[1] + (letters.at(word, depth) != letter), rows[2] + 1), below + 1)
            above = np.minimum(rows[2] + (letters.at(word, depth + 1) != letter), on + 1)
            depth += 1
            rest = letters.length[word] - depth
            near = ((below <= 1) & (rest >= -1)) | ((on <= 1) & (rest >= 0)) | ((above <= 1) & (rest >= 1))
            word, lo, hi, rows = word[near], lo[near], hi[near], np.stack([below, on, above])[:, near].astype(np.int8)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _scanned(rows: pa.Table) -> pa.Table:
    """``n_near`` and the most frequent near word for words that have any in this task."""
    rows = rows.sort_by([("bucket", "ascending"), ("entry", "ascending")])
    entry, words = rows["entry"].to_pylist(), rows["word"].to_pylist()
    bucket = rows["bucket"].combine_chunks().dictionary_encode().indices.to_numpy()
    size, shared, n = (rows[c].to_numpy().astype(np.int64) for c in ("size", "shared", "n"))
    turned = rows["turned"].to_numpy()
    length = np.fromiter(map(len, words), np.int64, len(words))
    found = []
    for a, b in one_edit_pairs(entry, bucket, shared, rows["searching"].to_numpy(), rows["searched"].to_numpy()):
        # Each pair counts in one bucket: of the shorter word's size, and of the ends only if the beginnings differ.
        counts = np.minimum(length[a], length[b]) == size[a]
        for i in np.flatnonzero(counts & turned[a]):
            half = size[a[i]] // 2
            counts[i] = words[a[i]][:half] != words[b[i]][:half]
        found.append(np.stack([a[counts], b[counts]]))
    if not found:
        return _FOUND.empty_table()
    a, b = np.concatenate(found, axis=1)
    by_word: dict[str, tuple[int, int, str]] = {}
    for word, near_n, near in zip((words[i] for i in a), n[b].tolist(), (words[i] for i in b)):
        count, best_n, best = by_word.get(word, (0, 0, ""))
        if near_n > best_n or near_n == best_n and near < best:
            best_n, best = near_n, near
        by_word[word] = count + 1, best_n, best
    return pa.table([list(by_word), *map(list, zip(*by_word.values()))] if by_word else [[]] * 4, schema=_FOUND)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words are near it), and the most frequent of them
    with its count: ``near`` and ``near_n``; of equals the first in code-point order.
    Words without a near one are absent. ``words`` has ``word``, each once, and ``n``."""
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _bucketed(words)
    tasks = max(partitions, -(-rows.count() // _WORDS_PER_TASK))
    found = _sliced(rows, tasks).groupBy("task").applyInArrow(
        _scanned, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def variant_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every row of ``words`` (``word``, each once, and ``n``) with its form and root.

    A word's ``form`` is its most frequent near word, if that is at least
    ``dominance`` times (2 or more) as frequent, else null; ``form_n`` is its count and
    ``n_near`` the number of near words, 0 if there are none. ``root`` is the last form
    reached from the word, itself if it has none. An empty table gives an empty one."""
    shared_dir(words.sparkSession)
    judged = words.join(near_words(words), "word", "left")
    kept = F.col("near_n") >= dominance * F.col("n")
    judged = written(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(kept, F.col("near")).alias("form"),
                                   F.when(kept, F.col("near_n")).alias("form_n")), "spelling-forms")
    # Counts double at least from form to form, so chains are short. Each round doubles the reach.
    steps = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            break
    return judged.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word``, one row for each run of letters of every text, A-Z as a-z.
    Null and empty texts have none; repeated rows count each time. Runs shorter than any
    word of the vocabulary are left out."""
    runs = docs.select(F.col(id_column).alias("doc_id"),
                       F.explode(F.regexp_extract_all(F.col(text_column), F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= LEAST_LENGTH).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The spelling variants (``variant_groups``) among the frequent ones of ``words``
    (``word``, one row for each occurrence, such as ``words_of`` gives)."""
    return variant_groups(written(vocabulary(words), "vocabulary"))
