"""Gap-free numbering, key assignment, skew-safe joins and clustered layout."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from grainline.operators.numbering import number_rows
from grainline.operators.skew import hot_keys, skew_join
from grainline.plans import loading
from grainline.sources.tables import read_table


def test_number_rows_matches_window(spark, tiny):
    items = read_table(spark, tiny, "order_items")
    order = [F.col("product_id").asc(), F.col("order_item_id").asc(), F.col("quantity").asc()]
    got = number_rows(items.distinct(), order, partitions=5).select("order_item_id", "product_id",
                                                                    "quantity", "row_number")
    want = items.distinct().withColumn("row_number", F.row_number().over(Window.orderBy(*order))).select(
        "order_item_id", "product_id", "quantity", "row_number")
    assert sorted(got.collect()) == sorted(want.collect())


def test_assign_event_ids(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "appointment_events")
    top = events.agg(F.max("event_id")).first()[0]
    n_missing = events.where("event_id IS NULL").count()
    assert n_missing > 0
    out = loading.assign_event_ids(spark, sf001, str(tmp_path))
    assert out.count() == events.count()
    assert out.where("event_id IS NULL").count() == 0
    new = out.where(F.col("event_id") > top)
    ids = sorted(r[0] for r in new.select("event_id").collect())
    assert ids == list(range(top + 1, top + 1 + n_missing))
    ranked = new.orderBy("event_id").collect()
    keys = [(r["event_time"], r["appointment_id"], r["event_type"], r["actor"] or "") for r in ranked]
    nulls_first = [(r["event_time"], r["appointment_id"], r["event_type"], r["actor"] is not None, r["actor"] or "")
                   for r in ranked]
    assert nulls_first == sorted(nulls_first), keys[:3]
    again = loading.assign_event_ids(spark, sf001, str(tmp_path))
    assert sorted(again.collect()) == sorted(out.collect())


def test_assign_event_ids_ignores_partitioning(spark, sf001, tmp_path, monkeypatch):
    from grainline.operators import numbering
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 9)
    a = loading.assign_event_ids(spark, sf001, str(tmp_path / "a"))
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 10_000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = loading.assign_event_ids(spark, sf001, str(tmp_path / "b"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b.collect())


def test_append_with_keys_continues_after_the_highest_key(spark, tiny):
    from grainline.operators.numbering import append_with_keys
    existing = read_table(spark, tiny, "categories")
    top = existing.agg(F.max("category_id")).first()[0]
    # Two made-up categories arriving without ids.
    new = spark.createDataFrame([("Zeta", None), ("Alpha", 1)], "category_name string, parent_category_id bigint")
    out = append_with_keys(existing, new, "category_id", [F.col("category_name").asc()])
    added = {r["category_name"]: r["category_id"] for r in out.where(F.col("category_id") > top).collect()}
    assert added == {"Alpha": top + 1, "Zeta": top + 2}
    assert out.count() == existing.count() + 2


def test_skew_join_equals_plain_join(spark, sf001):
    items = read_table(spark, sf001, "order_items").distinct()
    products = read_table(spark, sf001, "products").select("product_id", "product_name")
    hot = hot_keys(items, "product_id", partitions=20)
    assert hot[1] >= 2 and sum(hot.values()) <= 2 * 20
    for how in ("inner", "left"):
        plain = sorted(items.join(products, "product_id", how).collect())
        for spread in (hot, list(hot)):
            salted = skew_join(items, products, "product_id", how, hot=spread, salts=7)
            assert sorted(salted.select(*items.join(products, "product_id", how).columns).collect()) == plain


def test_cluster_order_items_by_order(spark, sf001, tmp_path):
    target = str(tmp_path / "clustered")
    out = loading.cluster_order_items_by_order(spark, sf001, target)
    items = read_table(spark, sf001, "order_items")
    assert sorted(out.collect()) == sorted(items.collect())
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(files) > 1
    seen = {}
    for f in files:
        ids = pq.read_table(os.path.join(target, f), columns=["order_id"]).column("order_id").to_pylist()
        assert ids == sorted(ids)
        for i in set(ids):
            assert seen.setdefault(i, f) == f


def test_rerun_after_a_stop_assigns_the_same_ids(spark, sf001, tmp_path):
    from grainline.sources import versioned
    fresh = loading.assign_event_ids(spark, sf001, str(tmp_path / "fresh"))
    stopped = tmp_path / "stopped"
    # A run stopped before publishing leaves a version folder with part of a table and no marker.
    half = versioned.new_version(spark, str(stopped), "appointment_events")
    read_table(spark, sf001, "appointment_events").limit(10).write.parquet(f"{half}/appointment_events")
    assert versioned.current_version(spark, str(stopped), "appointment_events") is None
    rerun = loading.assign_event_ids(spark, sf001, str(stopped))
    assert versioned.current_version(spark, str(stopped), "appointment_events") != half
    assert sorted(rerun.collect()) == sorted(fresh.collect())
