"""Shop jobs on a hand-made fixture, against values worked out by hand."""

from decimal import Decimal as D

import pytest

from grainline.datasets import DATASETS
from grainline.operators import integrity
from grainline.plans import shop
from grainline.sources.tables import read_table
from tests.fixtures import SHOP, write_tables


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), SHOP)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_order_totals(spark, src):
    got = rows(shop.order_totals(spark, src), "order_id", "customer_id", "n_lines", "order_total")
    # order 10: 2*5 + 1*35 + 1*1; order 11: 3*4.5 + 4*4.5; order 12: null price; order 13: 0 - 3
    assert got == [(10, 1, 3, D("46.00")), (11, 2, 2, D("31.50")), (12, 1, 1, None),
                   (13, 9, 2, D("-3.00"))]


def test_customer_revenue_and_all(spark, src):
    assert rows(shop.customer_revenue(spark, src), "customer_id", "revenue") == [
        (1, D("46.00")), (2, D("31.50")), (9, D("-3.00"))]
    assert rows(shop.customer_revenue_all(spark, src), "customer_id", "revenue") == [
        (1, D("46.00")), (2, D("31.50")), (3, None)]
    filled = shop.customer_revenue_all(spark, src, fill=0)
    assert rows(filled, "customer_id", "revenue")[-1] == (3, D("0.00"))


def test_total_revenue_sums_every_distinct_line(spark, src):
    r = shop.total_revenue(spark, src).first()
    assert (r["n_lines"], r["total_revenue"]) == (9, D("79.50"))


def test_fanout_audit_counts_every_row(spark, src):
    got = {r["measure"]: r["value"] for r in shop.shop_fanout_audit(spark, src).collect()}
    # order 10 appears twice and has 4 line rows: 8 pairs; 11: 2; 12: 1; 13: 2
    assert got == {"parent_rows": 6, "joined_rows": 13, "distinct_joined_parents": 4}


def test_anti_and_semi_joins_partition_customers(spark, src):
    without = {r[0] for r in shop.customers_without_orders(spark, src).collect()}
    with_orders = {r[0] for r in shop.customers_with_orders(spark, src).collect()}
    assert without == {3} and with_orders == {1, 2}
    assert {r[0] for r in shop.products_never_ordered(spark, src).collect()} == {5}
    assert {r[0] for r in shop.orders_without_lines(spark, src).collect()} == {14}


def test_category_paths_handle_depth_breaks_and_cycles(spark, src):
    got = {r["category_id"]: (r["root_id"], r["depth"], r["path"])
           for r in shop.category_paths(spark, src).collect()}
    assert got[3] == (1, 3, "Maison > Cuisine > Couteaux")
    assert got[5] == (4, 2, "Jardin > Outils")
    assert got[1] == (1, 1, "Maison")
    assert got[6] == got[7] == got[8] == (None, None, None)


def test_revenue_by_root_category(spark, src):
    got = sorted(((r["root_id"], r["n_lines"], r["revenue"])
                  for r in shop.revenue_by_root_category(spark, src).collect()),
                 key=lambda t: (t[0] is None, t[0] or 0))
    # product 1 (category 3, root 1): 10 + 13.5 + 18 + 5; product 2 (root 4): 35;
    # product 3 (broken chain) and 4 (cycle): null root, 1 + 2 lines
    assert got == [(1, 4, D("46.50")), (4, 1, D("35.00")), (None, 3, D("-3.00"))]


def test_price_drift_and_catalogue_error(spark, src):
    drift = rows(shop.price_drift_lines(spark, src), "order_item_id", "quantity", "drift")
    assert drift == [(101, 1, D("-5.00")), (102, 3, D("-1.50")), (102, 4, D("-2.00"))]
    r = shop.catalogue_revenue_error(spark, src).first()
    assert (r["n_lines"], r["n_off_catalogue"]) == (7, 3)
    assert r["billed_total"] - r["catalogue_total"] == r["difference"] == D("-8.50")


def test_products_sorted_in_byte_order(spark, src):
    names = [r["product_name"] for r in shop.products_by_name(spark, src).orderBy("name_rank").collect()]
    assert names == [" pelle", "Zèbre", "bol", "câble", "Étau"]


def test_top_customers_page(spark, src):
    page = shop.top_customers_page(spark, src, n=2, offset=1).collect()
    assert [(r["rank"], r["customer_id"]) for r in page] == [(2, 2), (3, 9)]


def test_typed_orders_and_days_to_first_order(spark, src):
    typed = {r["order_id"]: r["order_date"] for r in shop.orders_typed(spark, src).collect()}
    assert typed[12] is None and str(typed[10]) == "2024-01-05"
    days = {r["customer_id"]: (r["signup_date"], r["days"]) for r in
            shop.days_to_first_order(spark, src).collect()}
    assert str(days[1][0]) == "2023-01-10" and days[1][1] == 360
    assert str(days[2][0]) == "2023-02-01" and days[2][1] == 339


def test_integrity_finds_planted_defects(spark, src):
    t = {n: read_table(spark, src, n) for n in SHOP}
    orphans = {(s.name, fk.column): rows(integrity.orphan_values(t[s.name], fk.column, t[fk.parent],
                                                                 fk.parent_key), "orphan_value", "n_rows")
               for s in DATASETS["shop"].tables for fk in s.foreign_keys}
    assert orphans[("order_items", "order_id")] == [(99, 1)]
    assert orphans[("order_items", "product_id")] == [(42, 1)]
    assert orphans[("shop_orders", "customer_id")] == [(9, 1)]
    assert orphans[("categories", "parent_category_id")] == [(99, 1)]
    assert orphans[("products", "category_id")] == []
    keys = {r["key_value"]: (r["n_rows"], r["n_versions"]) for r in
            integrity.key_violations(t["order_items"], DATASETS["shop"].table("order_items")).collect()}
    assert keys == {100: (2, 1), 102: (2, 2)}
    counted = integrity.orphan_row_count(t["order_items"], DATASETS["shop"].table("order_items"), t).first()
    assert counted["n_orphans"] == 2


def test_pages_follow_the_whole_ranking(spark, sf001):
    ranked = sorted(shop.customer_revenue(spark, sf001).collect(),
                    key=lambda r: (r["revenue"] is None, -(r["revenue"] or 0), r["customer_id"]))
    page = shop.top_customers_page(spark, sf001, n=25, offset=40).collect()
    assert [(r["rank"], r["customer_id"]) for r in sorted(page)] == [
        (at + 1, ranked[at]["customer_id"]) for at in range(40, 65)]
