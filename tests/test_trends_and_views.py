"""Periods, shares, companions, step times and published views: against their SQL
on the large and the odd tables, and against values worked out by hand."""

import re
from datetime import date
from decimal import Decimal as D

import pytest

from grainline.plans import bank, clinic, shop, trends, views
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tests.fixtures import CLINIC, SHOP, write_tables

CASES = [
    (trends.revenue_change_by_period, trends.REVENUE_CHANGE_BY_PERIOD_SQL),
    (trends.product_revenue_share, trends.PRODUCT_REVENUE_SHARE_SQL),
    (trends.products_bought_together, trends.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (clinic.appointment_step_times, clinic.APPOINTMENT_STEP_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    want = duck(source).sql(sql)
    got = job(spark, source)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.fetchall(), job.__name__)


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), SHOP)


def test_products_of_the_same_order(spark, small_shop):
    # Only order 10 holds several products: 1, 2 and the unknown 42.
    rows = sorted(map(tuple, trends.products_bought_together(spark, small_shop).collect()))
    assert rows == [(1, 1, 2, 1), (1, 2, 42, 1), (2, 1, 1, 1), (2, 2, 42, 1), (42, 1, 1, 1), (42, 2, 2, 1)]
    assert trends.products_bought_together(spark, small_shop, k=1).count() == 3


def test_pairs_are_counted_in_more_tasks_where_there_are_more_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trends, "LINES_PER_BLOCK", 10)
    monkeypatch.setattr(trends, "PRODUCTS_PER_PIECE", 2)
    # Order 0 holds products 0 to 8, the others two or three of them; each line comes twice.
    baskets = [range(9), *[(n % 9, n * n % 9, 4) for n in range(1, 17)]]
    lines = [(order, product) for order, products in enumerate(baskets) for product in products] * 2
    items = [(n, order, product, 1, D("1.00")) for n, (order, product) in enumerate(lines)]
    job = trends.products_bought_together(spark, write_tables(spark, str(tmp_path), SHOP | {"order_items": items}), k=3)
    plan = job._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(product_id#\d+L?, companion_id#\d+L?, {-(-len(items) // 10)}\)", plan)
    want = []
    for a in range(9):
        counts = [(-sum({a, b} <= set(basket) for basket in baskets), b) for b in range(9) if b != a]
        want += [(a, rank, b, -n) for rank, (n, b) in enumerate(sorted(counts)[:3], 1)]
    assert sorted(map(tuple, job.collect())) == want


def test_running_share_over_blocks(spark, small_shop, monkeypatch):
    monkeypatch.setattr(trends, "RANKS_PER_BLOCK", 2)
    rows = sorted(trends.product_revenue_share(spark, small_shop).collect(), key=lambda r: r.revenue_rank)
    # Product 1: 2*5 + 3*4.5 + 4*4.5 + 1*5; product 3 has no price.
    assert [(r.product_id, r.running_revenue) for r in rows] == [
        (1, D("46.50")), (2, D("81.50")), (42, D("82.50")), (4, D("79.50"))]
    assert rows[-1].running_share == 1


def test_change_only_from_the_period_directly_before(spark, tmp_path):
    orders = [(1, 1, "2024-01-01", "paid", None), (2, 1, "2024-01-08", "paid", None),
              (3, 1, "2024-12-30", "paid", None), (4, 1, "2024-13-01", "paid", None)]
    items = [(n, n, 1, n, D("2.00") if n != 2 else None) for n in (1, 2, 3, 4)]
    source = write_tables(spark, str(tmp_path), SHOP | {"shop_orders": orders, "order_items": items})
    rows = {(r.period, r.starts_on): (r.n_orders, r.revenue, r.revenue_change)
            for r in trends.revenue_change_by_period(spark, source).collect()}
    assert rows == {
        ("week", date(2024, 1, 1)): (1, D("2.00"), None), ("week", date(2024, 1, 8)): (1, D("0.00"), D("-2.00")),
        ("week", date(2024, 12, 30)): (1, D("6.00"), None),
        ("quarter", date(2024, 1, 1)): (2, D("2.00"), None), ("quarter", date(2024, 10, 1)): (1, D("6.00"), None),
        ("year", date(2024, 1, 1)): (3, D("8.00"), None)}


def test_step_times(spark, tmp_path):
    rows = clinic.appointment_step_times(spark, write_tables(spark, str(tmp_path), CLINIC)).collect()
    found = {(r.from_event, r.to_event): (r.n_steps, r.median_minutes, r.max_minutes) for r in rows}
    assert found["confirmed", "checked_in"] == (1, 0.0, 0)
    assert found["created", "reopened"] == (1, 0.0, 0)
    # Appointment 1 after 13 days and 85 minutes, appointment 2 after one day.
    assert found["created", "confirmed"] == (2, (13 * 1440 + 85 + 1440) / 2, 13 * 1440 + 85)


def test_views_are_read_by_name_in_another_session(spark, tiny):
    first = sorted(map(tuple, views.publish_views(spark, tiny).collect()))
    assert first == sorted(map(tuple, views.publish_views(spark, tiny).collect())) and len(first) == 8
    later = spark.newSession()
    for name, job in {
            "grainline_shop.vue_commande": shop.order_totals, "grainline_shop.vue_ca_client": shop.customer_revenue,
            "grainline_shop.orders_typed": shop.orders_typed, "grainline_shop.v_fanout_demo": shop.shop_fanout_audit,
            "grainline_bank.transactions_typed": bank.transactions_typed,
            "grainline_bank.v_signed_amounts_demo": bank.signed_amounts,
            "grainline_clinic.appointments_typed": clinic.appointments_typed,
            "grainline_clinic.v_fanout_demo": clinic.clinic_fanout_audit}.items():
        want = job(spark, tiny)
        assert later.table(name).columns == want.columns
        assert_same_rows(later.table(name).collect(), map(tuple, want.collect()), name)


def test_views_of_users_stay_as_they_are(spark, tiny):
    views.publish_views(spark, tiny)
    spark.sql("DROP VIEW grainline_shop.vue_commande")
    spark.sql("CREATE VIEW grainline_shop.vue_commande AS SELECT 7 AS mine")
    with pytest.raises(ValueError, match="vue_commande"):
        views.publish_views(spark, tiny)
    assert spark.table("grainline_shop.vue_commande").first().mine == 7
    spark.sql("DROP VIEW grainline_shop.vue_commande")
