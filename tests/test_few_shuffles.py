"""Rows of large tables are compared and marked without shuffling them whole."""

import re

import pytest

from grainline.datasets import TABLES
from grainline.operators.normalize import content_hashes, same_multiset
from grainline.plans import cleaning


def test_multisets_differ_by_places_of_nulls_and_by_repeats(spark):
    rows = [(None, "a"), ("a", None), ("b", "c"), ("b", "c")]
    a = spark.createDataFrame(rows, "x string, y string")
    assert a.select(*content_hashes(a.columns)).distinct().count() == 3
    assert same_multiset(a, a.repartition(3))
    for others in (rows[:3], [*rows[:3], rows[0]], [rows[1], rows[1], *rows[2:]]):
        assert not same_multiset(a, spark.createDataFrame(others, a.schema))


@pytest.mark.parametrize("most", [0, 10])
def test_rows_stay_in_place_where_few_values_are_faulty(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(cleaning, "BROADCAST_VALUES", most)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, v string")
    faulty = spark.createDataFrame([(2, True), (9, True)], "k long, lost boolean")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = cleaning._marked(rows, faulty, "k", str(tmp_path / "faulty"))
        plan = marked._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, marked.select("v", "lost").collect())) == [("a", None), ("b", True), ("c", True), ("d", None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("SortMergeJoin" in plan) == (most == 0)


def test_rows_alone_with_their_key_are_not_shuffled_to_find_repeats(spark, tmp_path):
    spec = TABLES["merchants"]
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "b", "x"), (3, "c", "x"), (3, "d", "x"), (None, "e", "x"), (None, "e", "x"), (4, None, "x")]
    judged = cleaning._own_faults(spark.createDataFrame(rows, spec.extract_schema), spec, str(tmp_path / "faults"))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(merchant_id#\d+L?, merchant_name", plan)
    assert sorted(map(tuple, judged.select("merchant_id", "merchant_name", "fault").collect()), key=str) == [
        (1, "a", None), (2, "b", None), (3, "c", "key"), (3, "d", "key"), (4, None, "null"), (None, "e", "key")]
