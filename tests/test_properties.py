"""Laws that tie the jobs together, on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from grainline.plans import bank, loading, shop
from grainline.sources import versioned
from grainline.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_order_and_customer_grains_sum_to_the_same_revenue(spark, folder):
    orders = total(shop.order_totals(spark, folder), "order_total")
    customers = total(shop.customer_revenue(spark, folder), "revenue")
    statuses = total(shop.revenue_by_status(spark, folder), "revenue")
    channels = total(shop.monthly_revenue_by_channel(spark, folder), "revenue")
    assert orders == customers == statuses == channels
    known = shop.order_line_amounts(spark, folder).join(
        read_table(spark, folder, "shop_orders").select("order_id").distinct(), "order_id")
    assert total(known, "line_amount") == orders
    everything = shop.total_revenue(spark, folder).first()["total_revenue"]
    assert everything == total(shop.order_line_amounts(spark, folder), "line_amount")


def test_signed_laws_hold_per_account_and_overall(spark, folder):
    per = bank.signed_amounts_by_account(spark, folder)
    bad = per.where((F.coalesce("credits", F.lit(0)) + F.coalesce("debits", F.lit(0)) != F.col("net"))
                    | (F.coalesce("credits", F.lit(0)) - F.coalesce("debits", F.lit(0)) != F.col("volume")))
    assert bad.count() == 0
    overall = {r["measure"]: r["value"] for r in bank.signed_amounts(spark, folder).collect()}
    assert overall["net"] == total(per, "net") and overall["volume"] == total(per, "volume")
    by_status = bank.signed_amounts_by_status(spark, folder)
    assert total(by_status.where("status = 'completed'"), "net") == overall["net"]


def test_anti_join_equals_outer_join_with_null_probe(spark, folder):
    products = read_table(spark, folder, "products")
    items = read_table(spark, folder, "order_items")
    probe = (products.join(items.select(F.col("product_id"), F.lit(1).alias("hit")), "product_id", "left")
             .where(F.col("hit").isNull()).select("product_id").distinct())
    anti = shop.products_never_ordered(spark, folder).select("product_id")
    assert sorted(probe.collect()) == sorted(anti.collect())
    without = {r[0] for r in shop.customers_without_orders(spark, folder).collect()}
    with_orders = {r[0] for r in shop.customers_with_orders(spark, folder).collect()}
    known = {r[0] for r in read_table(spark, folder, "customers").select("customer_id").distinct().collect()}
    assert without.isdisjoint(with_orders) and without | with_orders == known


def test_fanout_audit_matches_joins(spark, folder):
    got = {r["measure"]: r["value"] for r in shop.shop_fanout_audit(spark, folder).collect()}
    orders, items = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items")
    joined = orders.join(items, "order_id")
    assert got["parent_rows"] == orders.count()
    assert got["joined_rows"] == joined.count()
    assert got["distinct_joined_parents"] == joined.select("order_id").distinct().count()


def test_reloading_twice_changes_nothing(spark, tmp_path):
    from tests.test_loading import write_bank
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    write_bank(spark, src)
    first = sorted(loading.reload_bank_dataset(spark, src, wh).collect())
    v1 = versioned.current_version(spark, wh, "bank")
    second = sorted(loading.reload_bank_dataset(spark, src, wh).collect())
    v2 = versioned.current_version(spark, wh, "bank")
    assert first == second and v1 != v2
    for table in ("accounts", "merchants", "bank_transactions"):
        a = spark.read.parquet(f"{v1}/{table}").collect()
        b = spark.read.parquet(f"{v2}/{table}").collect()
        assert sorted(a) == sorted(b)


def test_null_in_required_column_blocks_the_load(spark, tmp_path):
    from decimal import Decimal
    from tests.test_loading import TRANSACTIONS, write_bank
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    write_bank(spark, src, TRANSACTIONS + [(7, 1, None, Decimal("1.00"), "credit", "2024-01-07", None)])
    report = {r["table_name"]: r for r in loading.reload_bank_dataset(spark, src, wh).collect()}
    assert report["bank_transactions"]["n_null_errors"] == 1
    assert not report["accounts"]["published"]
    assert versioned.current_version(spark, wh, "bank") is None
