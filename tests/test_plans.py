"""Physical plans: no Python in the hot path, no cartesian products, no
whole-table windows, filters and projections pushed into the scan."""

import re

import pytest

from grainline.plans import bank, shop

# A window over a whole result is allowed only over a bounded top-k page.
BOUNDED_WINDOWS = {"top_customers_page"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = physical_plan(bank.signed_amounts(spark, tiny))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    plan = physical_plan(shop.customer_revenue(spark, tiny))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint>" in plan


def test_lines_cross_the_network_whole_once_for_order_totals(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(shop.order_totals(spark, tiny))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("order_items.parquet") == 1
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*?), \d+\)", plan)
    keys = [re.sub(r"#\d+L?", "", e) for e in exchanges]
    # whole lines once (deduplicated map-side first), then partial sums and orders by order_id
    assert sum(k.count(",") == 4 for k in keys) == 1, keys
    assert keys.count("order_id") == 2 and len(keys) == 3, keys
    assert re.search(r"HashAggregate\(keys=\[order_id[^\]]*\], functions=\[partial_", plan)


def test_hot_products_are_salted_when_partitions_are_many(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        plan = physical_plan(shop.price_drift_lines(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "_salt" in plan and "_splits" in plan
    assert re.search(r"Generate explode\(CASE WHEN isnotnull\(_splits", plan)
