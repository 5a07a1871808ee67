"""Keep or block pages by their URL, with DataFrame functions and Spark ML only.

Rules decide first. The URLs they decide are then the labelled examples from
which gradient-boosted trees learn to judge all others, by lexical features:
length, depth, digit ratio, character entropy, parameter counts and how the
host's suffixes are spread over the examples.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.text import ascii_lower
from grainline.llm.text import read_table, written

# A rule is a host followed by the start of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
# At most this many labelled URLs are learned from, chosen by a hash of the URL.
MAX_EXAMPLES = 20_000
TREES = 10
DEPTH = 4
SEED = 7
SUFFIX_PRIOR = 5.0
_ENTROPY_OF = "abcdefghijklmnopqrstuvwxyz0123456789-._~/%"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null URL or one without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null. A
    rule fits its host and every subdomain, where the path starts as it says."""
    matches = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        matches.append(F.when(same & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits; all outside the usual ones
    of a URL count as one."""
    length = F.length(text).cast("double")
    counts = [length - F.length(F.translate(text, c, "")) for c in _ENTROPY_OF]
    counts.append(F.length(F.translate(text, _ENTROPY_OF, "")).cast("double"))
    terms = [F.when(n > 0, -n / length * F.log2(n / length)).otherwise(0.0) for n in counts]
    return sum(terms[1:], terms[0])


def lexical_features(url: Column) -> dict[str, Column]:
    host, path, lower = F.col("host"), F.col("path"), ascii_lower(url)
    length = F.length(url).cast("double")
    return {
        "url_length": length,
        "host_length": F.length(host).cast("double"),
        "host_depth": _count(host, r"\."),
        "path_depth": _count(path, "/"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(length, F.lit(1.0)),
        "path_digits": _count(path, "[0-9]"),
        "hyphens": _count(host, "-"),
        "entropy": _entropy(lower),
        "parameters": _count(url, r"[?&][^=&#]+="),
        "fragment": F.contains(url, F.lit("#")).cast("double"),
        "secure": F.startswith(lower, F.lit("https")).cast("double"),
    }


def _suffix(parts: int) -> Column:
    return F.substring_index(F.col("host"), ".", -parts)


def _with_suffix_rates(rows: DataFrame, examples: DataFrame, prior: float) -> DataFrame:
    """Add the share of blocked examples under the host's last label and under
    its last two, drawn towards ``prior`` where examples are few. The tables
    joined have a row per suffix of the examples, so at most ``MAX_EXAMPLES``."""
    for parts in (1, 2):
        seen = examples.groupBy(_suffix(parts).alias("_suffix")).agg(
            F.sum("label").alias("_blocked"), F.count("*").alias("_n"))
        blocked = F.coalesce("_blocked", F.lit(0.0)) + SUFFIX_PRIOR * prior
        rows = (rows.withColumn("_suffix", _suffix(parts)).join(F.broadcast(seen), "_suffix", "left")
                .withColumn(f"suffix_{parts}_blocked", blocked / (F.coalesce("_n", F.lit(0)) + SUFFIX_PRIOR))
                .drop("_suffix", "_blocked", "_n"))
    return rows


def judge(pages: DataFrame, rules: Mapping[str, str] = RULES, id_column: str = "page_id",
          url_column: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score`` of every row.

    ``rule`` is the longest rule that fits, and decides the verdict. Without one
    (null) the trees do: ``block`` from a score of 0.5 on. Null URLs and those
    without ``://`` have an empty host and path, fit no rule and are scored like
    any other. Where the rules decide no URL, or all alike, there is nothing to
    learn: the score is then the share of blocked examples (0 without any).
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    judged = (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
              .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("rule", matching_rule(rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    features = lexical_features(url)

    # Each URL once: a page crawled many times would crowd out the others.
    examples = written(
        judged.where(F.col("rule").isNotNull()).select("url", "host", "path", "rule").distinct()
        .select("host", (verdicts[F.col("rule")] == "block").cast("double").alias("label"),
                F.xxhash64("url").alias("_order"), *[c.alias(n) for n, c in features.items()])
        .orderBy("_order", "host").limit(MAX_EXAMPLES), "url-examples")
    prior, classes = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count_distinct("label")).first()
    if classes < 2:
        scored = judged.withColumn("block_score", F.lit(float(prior)))
    else:
        names = [*features, "suffix_1_blocked", "suffix_2_blocked"]
        assembler = VectorAssembler(inputCols=names, outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
        model = trees.fit(assembler.transform(_with_suffix_rates(examples, examples, prior)))
        described = _with_suffix_rates(judged.withColumns(features), examples, prior)
        scored = (model.setProbabilityCol("_probability").transform(assembler.transform(described))
                  .withColumn("block_score", vector_to_array("_probability")[1]))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(verdicts[F.col("rule")], learned).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page of the crawl may be used, judged by its URL alone."""
    return judge(read_table(spark, source_dir, "pages"))
