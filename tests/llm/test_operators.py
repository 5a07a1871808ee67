"""Each operator against brute force, an exact round trip or held-out accuracy.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from grainline.llm import byte_bpe, chat, digests, exact_dedup, mixing, ngram_scoring, quality, toxicity, url_filter
from tests.compare import assert_same_rows
from tests.conftest import duck

SCHEMA = "doc_id long, text string, source string, kept int, size int"
ODD = [(3, None, "a", 1, 1), (1, "", None, 1, 1), (7, "one  two\n three", "b", 1, 1), (5, "one two three", "a", 1, 1),
       (5, "one two three", "a", 1, 1), (None, "Été x " * 400, None, 1, 1), (9, "x" * 30_000, "b", 1, 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


def test_exact_groups(spark, odd, sf001):
    rows = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(odd).collect())
    assert rows == Counter([(3, 1, 2, False), (1, 1, 2, True), (7, 5, 3, False), (5, 5, 3, True), (5, 5, 3, False),
                            (None, None, 1, True), (9, 9, 1, True)])
    want = duck(sf001).sql(exact_dedup.EXACT_COPY_REPORT_SQL).fetchall()
    assert_same_rows(exact_dedup.exact_copy_report(spark, sf001).collect(), want, "exact copies")
    assert exact_dedup.exact_groups(odd.limit(0)).count() == 0


def test_tokens_equal_those_of_each_text_alone(spark, odd):
    vocabulary = byte_bpe._default_vocabulary(None)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.parse_ranks(vocabulary))
    rng = random.Random(3)
    noise = ["".join(rng.choices("ab é'st 12\n<|>😀", k=60)) for _ in range(100)] + ["<|endoftext|>"]
    docs = odd.unionByName(spark.createDataFrame([(i, t, None, 0, 0) for i, t in enumerate(noise)], SCHEMA))
    for row in byte_bpe.tokenized_documents(docs).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "") and row.decodes
    for row in byte_bpe.decode(byte_bpe.encode(odd, vocabulary), vocabulary).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "") and row.decoded.decode() == (row.text or "")


def test_merges_at_many_positions_equal_those_at_few(monkeypatch):
    ranks = byte_bpe.parse_ranks(byte_bpe._default_vocabulary(None))
    rng = random.Random(4)
    pieces = {"".join(rng.choices(letters, k=rng.randint(1, 40))).encode()
              for letters in ("a", "ab", "the rain", "é-=") for _ in range(100)}
    replay = byte_bpe.MergeReplay(ranks)
    want = replay.encode(pieces)
    for many in (1, 10**9):
        monkeypatch.setattr(byte_bpe, "MANY_POSITIONS", many)
        assert replay.encode(pieces) == want
    assert replay.encode([]) == {}


def test_mix_comes_near_its_targets(spark, odd):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 300), rng.choice(["a", "a", "a", "b", "c", None]))
                                  for i in range(600)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    assert len(rows) == 600 and all(r.taken <= 3 * r.size for r in rows)
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.mix(odd).count() == len(ODD) and mixing.mix(odd.limit(0)).count() == 0


def scores_by_dictionaries(texts, trained):
    """Each text's score and base score by the formulas alone, without an automaton."""
    split = [["</s>", *(t or "").lower().split(), "</s>"] for t in texts]
    words, pairs, triples = Counter(), Counter(), Counter()
    for own in split[:trained]:
        words.update(own[1:])
        pairs.update(zip(own, own[1:]))
        triples.update(zip(own, own[1:], own[2:]))
    n = sum(words.values())
    unseen = (sum(c == 1 for c in words.values()) + 1) / (n + 2)
    after_word, after_pair = ngram_scoring.PRIORS
    for own in split:
        score = base = 0.0
        for i, word in enumerate(own[1:], 1):
            share = (1 - unseen) * words[word] / n if words[word] else unseen
            share = (pairs[own[i - 1], word] + after_word * share) / (words[own[i - 1]] + after_word)
            if i > 1:
                pair = own[i - 2], own[i - 1]
                share = (triples[*pair, word] + after_pair * share) / (pairs[pair] + after_pair)
            score += math.log10(share)
            base += math.log10((words[word] + 1) / (n + len(words) + 1))
        yield len(own) - 1, n, pytest.approx(score), pytest.approx(base)


@pytest.mark.parametrize(("part_bytes", "fan"), [(10**6, 4096), (150, 4096), (150, 4)])
def test_scores_equal_those_of_a_model_in_dictionaries(spark, monkeypatch, part_bytes, fan):
    """In one block, in many, and with relays between blocks and ranges."""
    monkeypatch.setattr(ngram_scoring, "PART_BYTES", part_bytes)
    monkeypatch.setattr(ngram_scoring, "FAN", fan)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["The", "a", "b", "c", "d\n", f"w{i}"], k=rng.randint(0, 12))) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3], None])), "doc_id long, text string")
    want = dict(enumerate(scores_by_dictionaries([*texts, texts[3], None], trained=40)))
    rows = ngram_scoring.score_texts(docs, F.col("doc_id") < 40).collect()
    assert {r.doc_id: (r.n_tokens, r.train_tokens, r.score, r.base_score) for r in rows} == want
    assert ngram_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_sequences_of_a_block_do_not_depend_on_the_order_of_its_texts():
    texts = ["a b c", "", "d", "b c d e", None]
    blocks = [ngram_scoring._Block(pa.chunked_array([pa.array(own, pa.string())]), 3) for own in (texts, texts[::-1])]
    assert blocks[0].keys.tolist() == blocks[1].keys.tolist()


def test_no_block_sends_to_more_places_than_allowed(spark, monkeypatch):
    """However many ranges there are, so that what is sent grows with the input only."""
    monkeypatch.setattr(ngram_scoring, "PART_BYTES", 100)
    monkeypatch.setattr(ngram_scoring, "FAN", 8)
    for documents in (30, 160, 320):
        docs = spark.range(documents).select(F.lit(None).alias("doc_id"), F.format_string("w%019d", "id").alias("text"))
        dealt, blocks = ngram_scoring.deal(docs, F.lit(True))
        assert blocks == documents / 5
        requests, _ = ngram_scoring.sequence_totals(dealt, blocks, blocks)
        for sent in requests:
            assert sent.groupBy("asker").count().agg(F.max("count")).first()[0] <= 8
        assert sum(r.count() for r in requests) <= 2 * 8 * blocks
        # Rows without an id are spread over the blocks as well.
        assert dealt.groupBy("block").count().agg(F.max("count")).first()[0] < 20


def test_fingerprints_follow_the_shared_text(spark, sf001):
    ranks = digests.entropy_ranks(spark.createDataFrame([(t,) for _, t, *_ in ODD], "text string"))
    rng = random.Random(4)
    one, other = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(900)).encode() for _ in range(2))
    table = digests.np.array(ranks)
    whole, much, little, none = (digests.fingerprint(one[:n] + other[n:], table) for n in (6300, 4200, 2100, 0))
    alike = [digests.likeness(whole, x) for x in (whole, much, little, none)]
    assert alike[0] == 1 and alike == sorted(alike, reverse=True) and alike[1] > 0.4 and alike[3] == 0
    assert alike[1:3] == pytest.approx([2 / 3, 1 / 3], abs=0.1)
    assert digests.likeness("", "") == 1 and digests.likeness("", whole) == 0
    for text in (b"a", b"ab", b"a" * 500):
        assert digests.likeness(digests.fingerprint(text, table), digests.fingerprint(text, table)) == 1


def test_likeness_does_not_depend_on_where_a_passage_stands(spark):
    rng = random.Random(9)
    one, other = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(6_000)).encode() for _ in range(2))
    table = digests.np.array(digests.entropy_ranks(spark.createDataFrame([(one.decode(),)], "text string")))

    def alike(a, b):
        return digests.likeness(digests.fingerprint(a, table), digests.fingerprint(b, table))

    assert len(digests.features(digests.np.frombuffer(one, digests.np.uint8), table)) > 4 * digests.FEATURES_PER_FILTER
    for shift in range(500, 8_000, 500):
        assert alike(one, other[:shift] + one) > 0.95
        assert alike(one[shift:shift + 5_000], one) > 0.9
        assert alike(one[shift:shift + 5_000], other) == 0
        # A passage that fills a fifth of the text.
        assert alike(other[:20_000] + one[shift:shift + 5_000], one) == pytest.approx(0.2, abs=0.07)


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_window_entropies_equal_those_of_each_window():
    text = bytes(random.Random(6).choices(b"aaaabcdef gh", k=400))
    got = digests.window_entropies(digests.np.frombuffer(text, digests.np.uint8))
    assert all(abs(e - 1000 * entropy(text[i:i + 64]) / 6) <= 1.01 for i, e in enumerate(got))


@pytest.mark.parametrize("job, label, least", [
    (quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held_out = job(spark, sf001).where("held_out").join(labels, "doc_id")
    right, n = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 50 and right >= least


def test_classifiers_without_labels(odd):
    labels = odd.sparkSession.createDataFrame([(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.rank_quality(odd, labels).collect()} == {1.0}
    assert {r.score for r in toxicity.score_toxicity(odd, labels).collect()} == {0.0}


def test_dialogue_from_each_side(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Rules"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"),
                                   (2, None, None, None), (3, 0, "system", "Alone")],
                                  "conv_id long, turn int, role string, text string")
    rows = {(r.conv_id, r.perspective): r for r in chat.perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    bob = rows[1, "bob"]
    assert bob.text == "<|system|>\nRules<|end|>\n<|user name=ann|>\nHi<|end|>\n<|assistant|>\nYo<|end|>\n"
    assert [bob.text[m.start:m.end] for m in bob.mask] == ["Yo<|end|>\n"]


def test_no_part_of_a_dialogue_is_longer_than_64_turns(spark):
    rows = [(conv, turn, "ann" if i % 2 else "bob", f"<{conv}:{turn}:{i}>")
            for conv, numbers in ((None, (0, 1, None)), (1, (None,)), (2, (5, 2_000, 90_000))) for turn in numbers
            for i in range(100)]
    turns = spark.createDataFrame(rows * 2, "conv_id long, turn int, role string, text string").repartition(5)
    got = chat.perspectives(turns).where("perspective = 'ann'").orderBy("part").collect()
    for conv, n in ((None, 300), (1, 100), (2, 300)):
        parts = [r for r in got if r.conv_id == conv]
        assert [r.part for r in parts] == list(range(-(-n // 64)))
        assert [r.n_turns for r in parts] == [64] * (n // 64) + [n % 64]
        said = re.findall("<[^|<>]+:[^|<>]+:[^|<>]+>", "".join(r.text for r in parts))
        assert sorted(said) == sorted(text for c, _, _, text in rows if c == conv)
        numbers = [float("inf") if s.split(":")[1] == "None" else int(s.split(":")[1]) for s in said]
        assert numbers == sorted(numbers)


def test_rules_and_urls(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/1?x", "https://example.org/en/12#top", "http://x.org", "http://x.org/",
            "http://notorg/", "ftp://shop.com/fr/a", "ftp://shop.com/de/a", "http://shop.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        None, None, "example.org/es/", "example.org/en/1", None, "org/", None, "com/fr/", "com/de/", None]
    assert (got[2].host, got[2].path, got[2].verdict) == ("a.example.org", "/es/1", "block")
    assert got[0].host == got[1].path == "" and all(r.verdict in ("allow", "block") for r in got.values())
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_repeated_urls_do_not_fill_the_examples(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_EXAMPLES", 8)
    urls = [f"http://{name}/{i}" for i in range(4) for name in ("x.org", "shop.com/fr")] + ["http://shop.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    first = pages.where("url NOT LIKE '%.net%'").orderBy(F.xxhash64("url")).limit(1)
    often = pages.unionByName(first.withColumn("url", F.explode(F.array_repeat("url", 20))))
    once, more = ({r.page_id: r.block_score for r in url_filter.judge(p).collect()} for p in (pages, often))
    assert once == more
