"""The training mix from raw documents to tokens. All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grainline.llm import mixing, toxicity
from grainline.llm.exact_dedup import drop_exact_copies
from grainline.llm.simhash import drop_near_copies
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string"


def test_documents_without_words_are_no_part_of_the_mix(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " \n", None), (None, None, "b"),
                                  (4, "one two three", "a"), (5, "four five", "b")], SCHEMA)
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} == {4, 5}
    assert mixing.mixed_documents(docs.where("doc_id < 4")).count() == 0


def test_every_source_gives_its_target_though_one_document_is_all_it_has(spark):
    sizes = {"a": 20_000, "b": 30_000, "c": 10_000, None: 12_000}
    docs = spark.createDataFrame([(i, " ".join(f"{source}\t{n}" for n in range(size // 2)) + " ", source, 7)
                                  for i, (source, size) in enumerate(sizes.items())], f"{SCHEMA}, _repeats int")
    targets = {r.source: r.target for r in mixing.mix(docs).collect()}
    rows = mixing.mixed_documents(docs).collect()
    for source, size in sizes.items():
        own = [r.text for r in rows if r.source == source]
        assert sum(len(text.split()) for text in own) == pytest.approx(targets[source], rel=0.01)
        whole = next(r.text for r in docs.collect() if r.source == source)
        assert all(whole.startswith(text) for text in own) and sum(text != whole for text in own) <= 1
    assert {r._repeats for r in rows} == {7}


def test_a_run_goes_on_after_the_last_finished_stage(spark, tmp_path, monkeypatch):
    calls = []

    def stage(name, fails=False):
        def of(spark, docs, source_dir):
            calls.append(name)
            if fails:
                raise RuntimeError(name)
            return docs.withColumn(name, F.lit(1))
        return name, of

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data_dir("odd"), str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    assert corpus_pipeline.run(spark, data_dir("odd"), str(tmp_path)).columns[-2:] == ["first", "second"]
    assert calls == ["first", "second", "second"]


def test_run_on_odd_rows(spark):
    rows = corpus_pipeline.run(spark, data_dir("odd")).select("text", "n_tokens", "decodes").collect()
    assert rows and all(r.text.strip() and r.n_tokens and r.decodes for r in rows)


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_one_row_of_each_group_stays(spark, drop_copies):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(5)]
    rows = [(1, texts[0], "a"), (2, texts[0], "b"), (2, texts[1], "a"), (None, texts[1], "a"),
            (None, texts[2], None), (None, texts[2], None), (4, texts[3], "a"), (5, None, "a"), (5, "", "a")]
    # Loaded twice, so every row has a copy with the same id.
    docs = spark.createDataFrame(rows * 2 + [(4, texts[4], "a")], SCHEMA).repartition(3)
    got = drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "", r.source) for r in got.collect()), key=str) == sorted(
        [(1, texts[0], "a"), (2, texts[1], "a"), (None, texts[2], None), (4, texts[3], "a"), (4, texts[4], "a"),
         (5, "", "a")], key=str)
    assert drop_copies(docs.limit(0)).count() == 0


def test_toxic_rows_go_by_their_own_text(spark, monkeypatch):
    def scores(docs, labels, kept):
        return docs.select(kept, F.contains("text", F.lit("rude")).cast("double").alias("score"))

    monkeypatch.setattr(toxicity, "score_toxicity", scores)
    docs = spark.createDataFrame([(1, "rude", "a"), (1, "kind", "a"), (None, "rude", "b"), (None, "kind", "b")], SCHEMA)
    assert sorted(map(tuple, toxicity.drop_toxic(docs, None).collect()), key=str) == [(1, "kind", "a"), (None, "kind", "b")]
