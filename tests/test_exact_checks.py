"""Checks and patterns compare exactly; hot null keys are spread."""

import pytest
from pyspark.sql import functions as F

from grainline.functions.text import like, like_ascii_ci
from grainline.operators.skew import skew_join
from grainline.plans import bank, checks


def test_a_total_off_by_less_than_a_cent_fails(spark):
    with pytest.raises(checks.CheckFailed):
        checks.compare_totals(spark, {"net": "10.00"}, {"net": "10.004"}, "bank")
    assert checks.compare_totals(spark, {"net": "10.00"}, {"net": "10"}, "bank").first()["passed"]


def test_unknown_names_are_refused(spark, tiny):
    with pytest.raises(ValueError, match="order_item"):
        checks.check_row_counts(spark, tiny, {"order_item": 5})
    with pytest.raises(ValueError, match="nett"):
        checks.compare_totals(spark, {"net": "1"}, {"nett": "1"}, "bank")


def test_a_backslash_matches_itself(spark):
    cities = spark.createDataFrame([("a\\b",), ("A\\b",), ("ab",), ("a%b",)], "city string")
    assert [r[0] for r in cities.where(like("city", "a\\b")).collect()] == ["a\\b"]
    assert cities.where(like_ascii_ci("city", "a\\B")).count() == 2


def test_null_keys_do_not_meet_in_one_partition(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    fact = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 97).alias("k"))
    dim = spark.range(97).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = skew_join(fact, dim, "k", "left", hot={})
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 8000 and max(sizes) < 2000


def test_signed_amounts_read_three_columns(spark, tiny):
    plan = bank.signed_amounts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    schema = plan.partition("ReadSchema: struct<")[2].partition(">")[0]
    assert {part.split(":")[0] for part in schema.split(",") if ":" in part} == {"transaction_id", "amount", "status"}
