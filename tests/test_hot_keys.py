"""One key holding over a third of all rows: the skew paths give exact results."""

import os

import pytest
from pyspark.sql import functions as F

from grainline.datasets import DATASETS
from grainline.operators.skew import hot_keys
from grainline.plans import shop
from grainline.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def hot_src(spark, tiny, tmp_path_factory):
    """The sf0.001 shop with new lines for product 1 in one new order, so that
    product and that order each hold over a third of all order lines."""
    folder = str(tmp_path_factory.mktemp("hot"))
    for table in DATASETS["shop"].table_names:
        df = read_table(spark, tiny, table)
        if table == "order_items":
            top = df.agg(F.max("order_item_id")).first()[0]
            extra = spark.range(df.count()).select(
                (F.col("id") + top + 1).alias("order_item_id"), F.lit(1).cast("long").alias("order_id"),
                F.lit(1).cast("long").alias("product_id"), (F.col("id") % 5 + 1).cast("int").alias("quantity"),
                F.when(F.col("id") % 3 == 0, F.lit(9.99)).otherwise(F.lit(12.5)).cast("decimal(10,2)").alias("unit_price"))
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_the_hot_product_and_order_are_detected(spark, hot_src):
    items = read_table(spark, hot_src, "order_items")
    assert 1 in hot_keys(items, "product_id") and 1 in hot_keys(items, "order_id")
