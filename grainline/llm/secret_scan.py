"""Find credentials in texts, by their form and by how random they look.

Three kinds have a fixed form: a value assigned to a telling name (``assign``),
a cloud access key (``access``) and a long hexadecimal run (``hex``). Other
credentials only look random. For them, runs of the characters of a class are
candidates, and a window slides over each: the counts of the characters in it are
kept up to date by the one that enters and the one that leaves, and so is their
Shannon entropy. A candidate with a window at or above the threshold of its class
is reported whole, unless an allow-list knows it as harmless, such as a path made
of words, or it overlaps a credential found already.

Everything is a Spark expression on the row's own text, so no row leaves its task.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARACTERS = 12
# A shorter run holds no match of either, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one class and the entropy, in bits a character, at which a
    window of ``window`` characters counts as random. The characters lie between
    ``+`` and ``z`` in ASCII."""

    kind: str
    characters: str
    window: int
    threshold: float


CLASSES = (
    CharacterClass("upper_hex", "0-9A-F", 20, 3.0),
    CharacterClass("base64", "A-Za-z0-9+/_=-", 20, 3.7),
)

# Candidates that are no secrets, however mixed their characters are.
ALLOWED = (
    r"^[^0-9]*$",  # words and identifiers
    r"^[0-9]*$",  # numbers
    r"^/*([A-Za-z]+|[0-9]{1,8})([-_/=+]+([A-Za-z]+|[0-9]{1,8}))*[-_/=+]*$",  # paths, slugs and dates
    r"(?i)example|placeholder|0123456|1234567|abcdefg|(.)\1{5}",  # values from manuals
)

_FIRST, _SLOTS = ord("+"), ord("z") - ord("+") + 1
_BLOCK = 500


def running_totals(values: Column) -> Column:
    """The sums of an array's first one, two, three, ... elements. Sums are made
    within blocks first, so that long arrays take no quadratic time."""
    def appended(array: Column, zero: Column) -> Column:
        return F.aggregate(array, zero, lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)))

    zero = F.array(F.lit(0).cast("long"))
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))).otherwise(
        F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: appended(F.slice(values, start, F.lit(_BLOCK)), zero))
    offsets = F.transform(F.array(blocks), lambda made: F.zip_with(
        made, appended(F.transform(made, lambda sums: F.element_at(sums, -1)), zero),
        lambda sums, offset: F.transform(F.slice(sums, F.lit(2), F.size(sums) - 1), lambda total: total + offset)))
    # The last offset has no block.
    return F.flatten(F.filter(offsets[0], lambda sums: sums.isNotNull()))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap, as an array of
    ``start``, ``end`` and ``found``. No match may be empty."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda match, gap: (F.length(match) + F.length(gap)).cast("long"))
    spans = F.zip_with(found, running_totals(steps), lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("found")))
    return F.when(text.rlike(pattern), spans).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def is_random(candidate: Column, window: int, threshold: float) -> Column:
    """Whether any ``window`` neighbouring characters of ``candidate`` have an
    entropy of ``threshold`` bits or more. Shorter candidates have no window."""
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    weight = lambda n: F.element_at(weights, n + 1)
    slot = lambda place: F.ascii(F.substring(candidate, place, F.lit(1))) - (_FIRST - 1)

    def slid(state: Column, place: Column) -> Column:
        enters, leaves = slot(place), F.when(place > window, slot(place - window)).otherwise(F.lit(0))
        more = F.element_at(state["counts"], enters)
        fewer = F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        total = state["total"] + F.when(enters == leaves, F.lit(0.0)).otherwise(
            weight(more + 1) - weight(more)
            + F.when(leaves > 0, weight(F.greatest(fewer - 1, F.lit(0))) - weight(fewer)).otherwise(F.lit(0.0)))
        counts = F.transform(state["counts"], lambda n, i: n + F.when(i + 1 == enters, 1).otherwise(0)
                             - F.when(i + 1 == leaves, 1).otherwise(0))
        least = F.when(place >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    # The entropy is log2(window) - total / window. A little slack covers rounding.
    most = window * (log2(window) - threshold) + 1e-9
    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), start, slid, lambda state: state["least"] <= most)


def _labelled(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(order).alias("rank"), span["end"].alias("end"),
        F.lit(kind).alias("kind"), span["found"].alias("found")))


def _suspicious(text: Column, of: CharacterClass, allowed: tuple[str, ...]) -> Column:
    """The random-looking candidates of one class that no allowed pattern knows."""
    def suspicious(span: Column) -> Column:
        known = F.lit(False)
        for pattern in allowed:
            known = known | span["found"].rlike(pattern)
        return F.when(known, F.lit(False)).otherwise(is_random(span["found"], of.window, of.threshold))

    return F.filter(matches(text, f"[{of.characters}]{{{of.window},}}"), suspicious)


def find_secrets(docs: DataFrame, text_column: str = "text", classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``rank``, ``end``, ``kind`` and
    ``found``, by start and then kind (``KINDS``, then the classes in their order).

    Null and empty texts have none. Every row is judged on its own: repeated rows
    get equal results, an empty table gives an empty one. A column named
    ``secrets`` is replaced; all others stay, whatever their names."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN), lambda span: F.length(
        F.regexp_extract(span["found"], ASSIGN, 2)) >= ASSIGNED_CHARACTERS)
    certain = F.concat(_labelled(assigned, 0, "assign"), _labelled(matches(text, ACCESS), 1, "access"),
                       _labelled(matches(text, HEX), 2, "hex"))
    random = [_labelled(_suspicious(text, of, allowed), order, of.kind) for order, of in enumerate(classes, len(KINDS))]

    def added(found: Column) -> Column:
        """Drop spans of a class that overlap one of an earlier kind."""
        return F.filter(found, lambda span: (span["rank"] < len(KINDS)) | ~F.exists(found, lambda other: (
            (other["rank"] < span["rank"]) & (other["start"] < span["end"]) & (span["start"] < other["end"]))))

    whole = F.transform(F.array(F.concat(certain, *random)), added)[0]
    return docs.withColumn("secrets", F.array_sort(whole))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of credentials in every document, without the credentials."""
    found = find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    certain = F.filter("secrets", lambda span: span["rank"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
