"""Strict text-date readers, ASCII folding and money rounding, in Spark and in
the DuckDB fragments of the SQL statements beside the jobs."""

import datetime as dt
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from grainline.functions.dates import strict_date, strict_minute, weekday_sunday0
from grainline.functions.money import rounded_money_sum
from grainline.functions.text import ascii_lower, like_ascii_ci
from grainline.plans.sqltext import ascii_lower_sql, date_sql, minute_sql

DATES = [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-13-01", None),
    ("2024-1-01", None), (" 2024-01-01", None), ("2024-01-01 ", None), ("2024-01-01\n", None),
    ("20240101", None), ("01/02/2024", None), ("2024/01/02", None), ("", None), ("2024-04-31", None),
]
MINUTES = [
    ("2024-02-29 23:59", dt.datetime(2024, 2, 29, 23, 59)), ("2024-03-31 02:30", dt.datetime(2024, 3, 31, 2, 30)),
    ("2024-01-01 24:00", None), ("2024-01-01 12:60", None), ("2024-01-01T10:00", None),
    ("2024-01-01 10:00:00", None), ("2024-01-01 9:00", None), ("2024-01-01", None),
    ("05/03/2024 09h30", None), ("2023-02-29 10:00", None), (" 2024-01-01 10:00", None),
]


@pytest.mark.parametrize("reader,sql,cases", [(strict_date, date_sql, DATES), (strict_minute, minute_sql, MINUTES)],
                         ids=["date", "minute"])
def test_strict_readers_agree_with_duckdb(spark, reader, sql, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases] + [(None,)], "t string")
    got = dict((r["t"], r["v"]) for r in df.select("t", reader("t").alias("v")).collect())
    for text, want in cases:
        assert got[text] == want, text
    assert got[None] is None
    con = duckdb.connect()
    for text, want in cases:
        value = con.sql(f"SELECT {sql('x')} FROM (SELECT ? AS x)", params=[text]).fetchall()[0][0]
        assert value == want, text


def test_reading_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-03-10 02:30",)], "t string").select(strict_minute("t").alias("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["v"] == dt.datetime(2024, 3, 10, 2, 30)


def test_weekday_numbers_sunday_zero(spark):
    df = spark.createDataFrame([("2024-06-02 10:00",), ("2024-06-08 10:00",)], "t string")
    assert [r[0] for r in df.select(weekday_sunday0(strict_minute("t"))).collect()] == [0, 6]


def test_ascii_folding_leaves_accents(spark):
    df = spark.createDataFrame([("ÉVRANE Valmont",)], "c string")
    assert df.select(ascii_lower("c")).first()[0] == "Évrane valmont"
    assert duckdb.sql(f"SELECT {ascii_lower_sql(repr('ÉVRANE Valmont'))}").fetchall()[0][0] == "Évrane valmont"
    hits = df.where(like_ascii_ci(F.col("c"), "ÉVRANE VAL%")).count()
    assert hits == 1 and df.where(like_ascii_ci(F.col("c"), "évrane%")).count() == 0


def test_money_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.125"),), (D("-0.125"),)], "x decimal(10,3)")
    assert df.where("x > 0").agg(rounded_money_sum(F.col("x"))).first()[0] == D("0.13")
    assert df.where("x < 0").agg(rounded_money_sum(F.col("x"))).first()[0] == D("-0.13")
    assert df.where("x > 1").agg(rounded_money_sum(F.col("x"))).first()[0] is None
