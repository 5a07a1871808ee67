"""Near duplicates by SimHash, with links found by meeting in the middle.

A fingerprint has 64 bits: each is the majority vote of that bit over the
hashes of the text's word shingles. Two texts are linked when their
fingerprints differ in at most 3 bits.

To find such pairs, every distinct fingerprint emits all variants within half
the radius, which is one flipped bit. Two fingerprints at distance 2 then share
a variant. The third bit is met by leaving out one quarter of the fingerprint,
each quarter in turn: in at least one of the four, no more than two of the
differing bits remain. That makes 196 variants, of 48 bits each.

Fingerprints are shuffled by variant, and those that meet in one are verified.
Up to 1,024 of them are compared with each other in one go, and only one link
per fingerprint comes out, to the smallest it is connected with. Where more
meet, comparing would grow with the square of the group. The fingerprints found
there emit their whole ball instead: all variants with up to two flipped bits of
all 64. Any two that meet in such a variant, one of them at distance 1 at most,
are within 3 bits for certain, so a star around one member links them all. Both
ways are exact, and neither lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grainline.llm.components import components
from grainline.llm.text import read_table, unused_name, utf8, written
from grainline.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Up to this many fingerprints in one variant are compared with each other.
COMPARED_AT_ONCE = 1_024
_QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
_VOTES_AT_ONCE = 65_536


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer. A-Z count as a-z.
    A text with fewer words is one shingle; one without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    runs = zip(*(words[i:] for i in range(width)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs),
                         dtype=np.uint64, count=len(words) - width + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[start:start + _VOTES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string"))
    return _with_fingerprints(rows)


def _with_fingerprints(rows: DataFrame) -> DataFrame:
    """``rows`` with ``fingerprint`` in place of the last column, a text."""
    schema = rows.select(rows.columns[:-1]).schema.add("fingerprint", "long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text) for text in utf8(batch.columns[-1])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values.view(np.int64))], schema.names)

    return rows.mapInArrow(hashed, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _constants(values: list[int]) -> Column:
    """The values as one constant array."""
    return F.split(F.lit(",".join(str(_signed(v)) for v in values)), ",").cast("array<long>")


# For each quarter left out: the fingerprint itself and each single flipped bit outside it.
_HALF_RADIUS = [[0, *(1 << bit for bit in range(64) if not quarter >> bit & 1)] for quarter in _QUARTERS]
_BITS = [1 << bit for bit in range(64)]
# Flips of no bit, of one bit (places 1 to 64) and of two.
_FULL_BALL = [0, *_BITS, *(a | b for a, b in combinations(_BITS, 2))]


def _flipped(value: Column, flips: list[int]) -> Column:
    return F.transform(_constants(flips), lambda flip: value.bitwiseXOR(flip))


def _half_radius_variants() -> Column:
    rests = [F.col("fingerprint").bitwiseAND(F.lit(_signed(~quarter & (2 ** 64 - 1)))) for quarter in _QUARTERS]
    return F.concat(*map(_flipped, rests, _HALF_RADIUS))


def verified_roots(members: np.ndarray) -> np.ndarray:
    """For each fingerprint (int64), the smallest it is connected with by links
    between members."""
    near = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64)) <= MAX_BITS
    roots = members
    while True:
        lower = np.where(near, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == roots).all():
            return roots
        roots = lower


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch.column(0):
            members = group.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(verified_roots(members)), group.values], ["a", "b"])


def near_links(distinct: DataFrame, compared_at_once: int = COMPARED_AT_ONCE) -> DataFrame:
    """Pairs (``a``, ``b``) of fingerprints that connect all within 3 bits of each
    other, and no others. ``distinct`` holds each value of ``fingerprint`` once."""
    # Each row grows to 196. Adaptive execution would first gather the narrow rows in few tasks.
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = written(distinct.repartition(partitions, "fingerprint").select("fingerprint", F.explode(_half_radius_variants()).alias("variant"))
                  .withColumn("n", F.count("*").over(Window.partitionBy("variant")))
                  .where("n > 1"), "met-variants")
    groups = (met.where(F.col("n") <= compared_at_once).groupBy("variant")
              .agg(F.array_sort(F.collect_set("fingerprint")).alias("members")).select("members").distinct())
    verified = groups.mapInArrow(_compared, "a long, b long")
    crowded = met.where(F.col("n") > compared_at_once).select("fingerprint").distinct()
    ball = (crowded.select("fingerprint", F.posexplode(_constants(_FULL_BALL)).alias("place", "flip"))
            .select("fingerprint", "place", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")))
    centre = F.min(F.when(F.col("place") <= len(_BITS), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    stars = ball.withColumn("a", centre).select("a", F.col("fingerprint").alias("b"))
    return verified.unionByName(stars).where("a <> b").distinct()


def _components_of(hashed: DataFrame) -> DataFrame:
    """``fingerprint``, the ``component`` it belongs to and ``first_id``, the smallest
    id that has it, for each distinct fingerprint of ``hashed``."""
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = components(near_links(distinct.select("fingerprint")))
    return (distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    ``component_id`` is the smallest id that can be reached over links, the row's
    own included. Null texts are empty; texts without words share fingerprint
    zero and link like any other. Repeated rows and equal texts share a
    fingerprint and so a component. Null ids get a component but never name one,
    unless it has no other id. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    hashed = fingerprints(docs, id_column, text_column).checkpoint()
    rooted = _components_of(hashed)
    names = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (hashed.join(rooted.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component, the one with the smallest id, with the columns of
    ``docs``. A row without an id stays only if no other of its component has one.

    The rows are numbered and written first: ids may be missing or repeated, and
    a number given anew at each reading could name another row."""
    number = unused_name(docs, "_number")
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    hashed = _with_fingerprints(rows.select(number, F.col("doc_id").cast("long").alias("doc_id"),
                                            F.col("text").cast("string"))).checkpoint()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)
    firsts = hashed.groupBy("fingerprint").agg(F.min(rank).alias("_first"))
    kept = (firsts.join(_components_of(hashed), "fingerprint").groupBy("component")
            .agg(F.min("_first").alias("_first")).select(F.col("_first").getField(number).alias(number)))
    dropped = hashed.select(number).join(kept, number, "left_anti")
    return rows.join(dropped, number, "left_anti").select(docs.columns)


def near_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_groups(read_table(spark, source_dir, "documents"))
