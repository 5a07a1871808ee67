from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import TABLES
from grainline.functions.numbers import strict_number
from grainline.plans.deliveries import append_text
from grainline.sources import deliveries, versioned

LINES = TABLES["order_items"]
TEXT = "order_item_id string, order_id string, product_id string, quantity string, unit_price string"

# Made-up lines; each number that is misspelt stands for one way to get it wrong.
DELIVERY = [
    ("1", "10", "7", "2", "9.90"), ("1", "10", "7", "2", "9.90"),
    ("2", "10", "7", "-1", None),
    ("3", "10", "A7", "2.5", "9,90"), ("3", "10", "A7", "2.5", "9,90"),
    ("4x", "10", "7", " 2", "9.905"),
    ("5", None, "7", "3000000000", "123456789.00"),
]


def test_misfits_are_set_aside_and_the_rest_is_appended_once(spark, tmp_path):
    delivery = spark.createDataFrame(DELIVERY, TEXT)
    expected = {(3, "product_id", "A7", 2), (3, "quantity", "2.5", 2), (3, "unit_price", "9,90", 2),
                (None, "order_item_id", "4x", 1), (None, "quantity", " 2", 1), (None, "unit_price", "9.905", 1),
                (5, "quantity", "3000000000", 1), (5, "unit_price", "123456789.00", 1)}
    warehouse = str(tmp_path)
    for part in (delivery, delivery.orderBy(F.desc("order_item_id")).repartition(3)):  # the same rows again
        assert set(map(tuple, append_text(spark, part, LINES, warehouse).collect())) == expected
        table = deliveries.read_deliveries(spark, warehouse, LINES)
        assert dict(table.dtypes) == {c.name: c.dtype.simpleString() for c in LINES.columns}
        assert sorted(map(tuple, table.collect()), key=str) == [
            (1, 10, 7, 2, D("9.90")), (1, 10, 7, 2, D("9.90")), (2, 10, 7, -1, None)]
        assert deliveries.read_deliveries(spark, warehouse, LINES, deliveries.QUARANTINE).count() == 4
    more = spark.createDataFrame([("6", "10", "7", "1", "1")], TEXT)
    assert append_text(spark, more, LINES, warehouse).count() == 0
    assert deliveries.read_deliveries(spark, warehouse, LINES).count() == 4


def test_a_stopped_delivery_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    warehouse = str(tmp_path)
    delivery = spark.createDataFrame(DELIVERY, TEXT)
    deliveries.ensure_table(spark, warehouse, LINES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versioned, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            append_text(spark, delivery, LINES, warehouse)
    assert deliveries.read_deliveries(spark, warehouse, LINES).count() == 0
    append_text(spark, delivery, LINES, warehouse)
    assert deliveries.read_deliveries(spark, warehouse, LINES).count() == 3


def test_an_empty_delivery_creates_the_table(spark, tmp_path):
    assert append_text(spark, spark.createDataFrame([], TEXT), LINES, str(tmp_path)).count() == 0
    assert deliveries.read_deliveries(spark, str(tmp_path), LINES).columns == LINES.column_names


def test_contents_that_only_move_a_null_differ(spark):
    a, b = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert deliveries.content_name(a) != deliveries.content_name(b)


@pytest.mark.parametrize("text, dtype, value", [
    ("12", T.LongType(), 12), ("-0", T.IntegerType(), 0), ("+1", T.IntegerType(), None), ("1\n", T.IntegerType(), None),
    ("1e3", T.IntegerType(), None), ("٣", T.IntegerType(), None), ("", T.LongType(), None),
    ("9223372036854775808", T.LongType(), None), ("007.50", T.DecimalType(10, 2), D("7.50")),
    ("7.500", T.DecimalType(10, 2), None), (".5", T.DecimalType(10, 2), None), ("99999999.99", T.DecimalType(10, 2), D("99999999.99")),
    ("100000000", T.DecimalType(10, 2), None), ("5", T.DecimalType(5, 0), D(5))])
def test_numbers_are_read_as_written(spark, text, dtype, value):
    row = spark.createDataFrame([(text,)], "t string").select(strict_number(F.col("t"), dtype).alias("v")).first()
    assert row.v == value
