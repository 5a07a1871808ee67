"""Mine hard negatives: for an anchor and a row of its label, the rows of other labels
that score nearly as high, but not too high to be mislabelled.

Scores are inner products of integer vectors, and results are exact. Most rows are
ruled out by codes. A vector is rotated, so that its length spreads evenly over its
components, and their signs are its first one-bit code. The alignment of code and
vector, the length of one along the other, is stored with it. What the code leaves
over gets a code of its own, and so on; the length of the last rest is stored too.

The inner product of two codes follows from the number of bits in which they differ,
that of two coded vectors from those of their codes. By the Cauchy-Schwarz inequality
the rests can change it by no more than the product of lengths, which gives an
interval that holds the true score for certain. Only rows whose interval reaches into
the wanted range are scored.

Anchors and rows are cut into blocks, and each pair of blocks is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.text import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Share of the positive's score, in percent, that a negative's may have.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Rows with a larger component take no part, so that scores fit 64 bits.
LARGEST = 2 ** 20

_CODES = 5
_ROTATION_SEED = 11
_ANCHORS_PER_BLOCK = 1_024
_ROWS_PER_BLOCK = 16_384
# Covers the rounding of 32-bit sums, relative to the product of lengths.
_SLACK = 1e-4


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(_ROTATION_SEED).standard_normal((width, width)))[0]


def encoded(vectors: np.ndarray, codes: int = _CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits (rows x codes x width / 64), alignments (rows x codes, for codes of 1 and -1)
    and the length of what is left over. The width is a multiple of 64."""
    rest = vectors @ rotation(vectors.shape[1])
    bits, alignments = [], []
    for _ in range(codes):
        positive = rest >= 0
        alignment = np.abs(rest).mean(axis=1)
        bits.append(np.packbits(positive, axis=1).view(np.uint64))
        alignments.append(alignment)
        rest = rest - np.where(positive, 1, -1) * alignment[:, None]
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def _with_codes(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with integer components (32 bits each) and codes in place of ``vector``."""
    schema = rows.drop("vector").schema.add("components", "binary").add("bits", "binary").add(
        "alignments", "binary").add("rest", "float").add("length", "float")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, width))
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            places = np.arange(len(column.flatten())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            values[np.repeat(np.arange(len(sizes)), sizes), places] = column.flatten().to_numpy()
            values = np.floor(SCALE * values)
            bits, alignments, rest = encoded(values)
            packed = [[row.tobytes() for row in part] for part in (
                values.astype(np.int32), bits, alignments.astype(np.float32))]
            kept = [batch.column(name) for name in batch.schema.names if name != "vector"]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(part, pa.binary()) for part in packed), pa.array(rest.astype(np.float32)),
                 pa.array(np.linalg.norm(values, axis=1).astype(np.float32))], schema.names)

    return rows.mapInArrow(coded, schema)


class _Block:
    """Coded rows of one block as arrays."""

    def __init__(self, table: pa.Table):
        def unpacked(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(table), -1)

        self.row, self.id, self.label, self.rest, self.length = (
            table[name].to_numpy() for name in ("row", "vec_id", "label", "rest", "length"))
        self.components = unpacked("components", np.int32).astype(np.int64)
        self.alignments = unpacked("alignments", np.float32)
        words = self.components.shape[1] // 64
        # One row for each code and 64 bits, so that each is read in one go.
        self.bits = np.ascontiguousarray(unpacked("bits", np.uint64).reshape(len(table), -1, words).transpose(1, 2, 0))
        self.by_code = np.ascontiguousarray(self.alignments.T)

    def interval(self, anchors: _Block, i: int, among: slice) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the scores of anchor ``i`` and the rows ``among``."""
        width = self.components.shape[1]
        bits, codes = self.bits[:, :, among], anchors.bits[:, :, i]
        middle = np.zeros(bits.shape[2], np.float32)
        for row_code in range(len(bits)):
            along = np.zeros_like(middle)
            for code, alignment in zip(codes, anchors.alignments[i]):
                differing = np.bitwise_count(bits[row_code] ^ code[:, None])
                along += alignment * (differing[0] if len(differing) == 1 else differing.sum(axis=0, dtype=np.int32))
            middle += self.by_code[row_code, among] * (width * anchors.alignments[i].sum() - 2 * along)
        length, rest = self.length[among], self.rest[among]
        # A coded vector is no longer than the vector and its rest together.
        error = anchors.rest[i] * (length + rest) + anchors.length[i] * rest + _SLACK * anchors.length[i] * length + 1e-3
        return middle - error, middle + error

    def scores(self, anchors: _Block, i: int, rows: np.ndarray) -> np.ndarray:
        return self.components[rows] @ anchors.components[i]


def _by_label(table: pa.Table) -> tuple[_Block, dict[int, slice]]:
    """The block with its rows sorted by label, and where each label's rows are."""
    block = _Block(table.sort_by("label"))
    labels, starts = np.unique(block.label, return_index=True)
    return block, {label: slice(a, b) for label, a, b in zip(labels.tolist(), starts, [*starts[1:], len(block.label)])}


def _best(block: _Block, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores; of equals the smaller id goes first."""
    return np.lexsort((block.id[rows], -scores))[:count]


def _positives(count: int):
    def found(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        made = []
        if len(anchor_table) and len(row_table):
            anchors = _Block(anchor_table)
            block, labels = _by_label(row_table)
            for i, label in enumerate(anchors.label.tolist()):
                if label not in labels:
                    continue
                low, high = block.interval(anchors, i, labels[label])
                rows = np.arange(labels[label].start, labels[label].stop)
                other = block.row[rows] != anchors.row[i]
                low, high, rows = low[other], high[other], rows[other]
                if len(rows) > count:
                    rows = rows[high >= np.partition(low, -count)[-count]]
                scores = block.scores(anchors, i, rows)
                for k in _best(block, rows, scores, count):
                    made.append((anchors.row[i], scores[k], block.id[rows[k]], block.row[rows[k]]))
        return _table(made, ["row", "positive_score", "positive_id", "positive_row"])
    return found


def _negatives(count: int, least: int, most: int):
    def found(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        made = []
        if len(anchor_table) and len(row_table):
            anchors = _Block(anchor_table)
            block, labels = _by_label(row_table)
            for i, wanted in enumerate(anchor_table["positive_scores"].to_pylist()):
                # A range of scores ends below its start if the positive's is negative.
                wanted = [score for score in wanted if score >= 0]
                if not wanted:
                    continue
                low, high = block.interval(anchors, i, slice(None))
                own = labels.get(anchors.label[i].item(), slice(0, 0))
                high[own] = -np.inf
                reach = np.flatnonzero((high >= min(wanted) * least / 100) & (low <= max(wanted) * most / 100))
                low, high = low[reach], high[reach]
                needed = np.zeros(len(reach), bool)
                for score in wanted:
                    start, end = score * least / 100, score * most / 100
                    certain = low[(low >= start) & (high <= end)]
                    if len(certain) >= count:
                        start = np.partition(certain, -count)[-count]
                    needed |= (high >= start) & (low <= end)
                rows = reach[needed]
                scores = block.scores(anchors, i, rows)
                for score in wanted:
                    inside = np.flatnonzero((least * score <= 100 * scores) & (100 * scores <= most * score))
                    for k in inside[_best(block, rows[inside], scores[inside], count)]:
                        made.append((anchors.row[i], score, scores[k], block.id[rows[k]]))
        return _table(made, ["row", "positive_score", "negative_score", "negative_id"])
    return found


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(np.array(column, np.int64)) for column in columns], names)


def _against_all(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, compare, schema: str) -> DataFrame:
    """``compare`` every block of ``anchors`` with every block of ``rows``."""
    anchor_blocks, row_blocks = -(-n_anchors // _ANCHORS_PER_BLOCK), -(-n_rows // _ROWS_PER_BLOCK)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Row numbers run on within a partition, so their remainders fill blocks evenly.
        return table.withColumn(own, F.pmod("row", F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    # Both sides may come from the same table; new names make their columns apart.
    left = left.toDF(*left.columns)
    keys = ["anchor_block", "row_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, schema)


def _first(count: int, *order: str) -> Column:
    """The first ``count`` structs of a group by the first column, falling, and then the others."""
    key = F.struct((-F.col(order[0])).alias("order"), *order[1:], order[0])
    return F.slice(F.array_sort(F.collect_list(key)), 1, count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``)
    that are anchors.

    A component counts as ``floor(256 * component)``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Each gets the
    ``negatives`` highest-scoring rows of other labels whose scores are between
    ``least_percent`` and ``most_percent`` of its own; fewer or none if there are no
    more. Of equal scores the smaller id goes first.

    Rows without an id, label or vector, or with a component that is null, not finite or
    beyond 2^20, take no part. A shorter vector counts as filled up with zeros. Repeated
    rows are rows of their own: copies of an anchor are its positives, and each has its
    own results. An empty table gives an empty one; other columns are not read."""
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("vector"),
                             F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
              .where(~unusable))
    widest, n_rows, n_anchors = usable.agg(F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    width = max(64, -(-(widest or 0) // 64) * 64)
    rows = written(_with_codes(usable, width).withColumn("row", F.monotonically_increasing_id()), "coded-vectors")
    anchors = rows.where("anchor")
    sizes = max(1, n_anchors), max(1, n_rows)

    found = _against_all(anchors, rows, *sizes, _positives(positives),
                         "row long, positive_score long, positive_id long, positive_row long")
    best = written(found.groupBy("row").agg(_first(positives, "positive_score", "positive_id", "positive_row").alias(
        "best")), "positives")
    wanted = anchors.join(best.select("row", F.array_distinct("best.positive_score").alias("positive_scores")), "row")
    found = _against_all(wanted, rows, *sizes, _negatives(negatives, least_percent, most_percent),
                         "row long, positive_score long, negative_score long, negative_id long")
    hard = found.groupBy("row", "positive_score").agg(_first(negatives, "negative_score", "negative_id").alias("hard"))
    named = anchors.select("row", F.col("vec_id").alias("anchor_id"))
    return (best.join(named, "row").select("row", "anchor_id", F.inline("best")).join(hard, ["row", "positive_score"])
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("hard").alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id",
                    "positive_score", "negative.negative_score"))
