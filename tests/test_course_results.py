"""The results stated for the business rules on small datasets, reproduced exactly."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from grainline.plans import bank, checks, clinic, loading, shop
from grainline.sources import versioned
from tests.course_fixtures import BANK, CLINIC, SHOP
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("course")), {**CLINIC, **BANK, **SHOP})


def test_row_counts(spark, src):
    expected = {"patients": 6, "practitioners": 3, "appointments": 7, "appointment_events": 14,
                "accounts": 3, "merchants": 4, "bank_transactions": 10, "categories": 5,
                "customers": 7, "products": 8, "shop_orders": 8, "order_items": 15}
    rows = checks.check_row_counts(spark, src, expected).collect()
    assert all(r["matches"] for r in rows)


def test_signed_amounts(spark, src):
    got = {r["measure"]: r["value"] for r in bank.signed_amounts(spark, src).collect()}
    assert got == {"net": D("3651.10"), "credits": D("4600.00"), "debits": D("-948.90"),
                   "volume": D("5548.90")}
    unfiltered = bank.signed_amounts_by_status(spark, src).agg(F.sum("net")).first()[0]
    assert unfiltered == D("3440.90")
    per = {r["account_id"]: r["net"] for r in bank.signed_amounts_by_account(spark, src).collect()}
    assert per == {1: D("1906.10"), 2: D("1745.00"), 3: D("0.00")}


def test_control_totals_pass(spark, src):
    b = checks.bank_control_totals(spark, src, {"credits": "4600.00", "debits": "-948.90",
                                                "net": "3651.10"}).collect()
    assert all(r["passed"] for r in b)
    s = checks.shop_control_totals(spark, src, {"joined_rows": 15, "total_revenue": "6326.40",
                                                "customers_without_orders": 1}).collect()
    assert all(r["passed"] for r in s)


def test_fanout_audits(spark, src):
    s = {r["measure"]: r["value"] for r in shop.shop_fanout_audit(spark, src).collect()}
    c = {r["measure"]: r["value"] for r in clinic.clinic_fanout_audit(spark, src).collect()}
    assert (s["parent_rows"], s["joined_rows"], s["distinct_joined_parents"]) == (8, 15, 8)
    assert (c["parent_rows"], c["joined_rows"], c["distinct_joined_parents"]) == (7, 14, 7)


def test_revenue(spark, src):
    assert shop.total_revenue(spark, src).first()["total_revenue"] == D("6326.40")
    per = {r["customer_id"]: r["revenue"] for r in shop.customer_revenue(spark, src).collect()}
    assert per == {1: D("2752.30"), 2: D("318.70"), 3: D("79.90"), 4: D("2597.80"),
                   5: D("39.90"), 6: D("537.80")}
    totals = {r["order_id"]: (r["order_total"], r["n_lines"]) for r in shop.order_totals(spark, src).collect()}
    assert totals == {1: (D("1528.70"), 3), 2: (D("999.00"), 1), 3: (D("318.70"), 2), 4: (D("79.90"), 1),
                      5: (D("2597.80"), 2), 6: (D("39.90"), 1), 7: (D("224.60"), 2), 8: (D("537.80"), 3)}
    paid_shipped = shop.revenue_by_status(spark, src).where("status IN ('paid', 'shipped')")
    assert paid_shipped.agg(F.sum("revenue")).first()[0] == D("6206.60")


def test_price_drift(spark, src):
    lines = shop.price_drift_lines(spark, src)
    assert lines.count() == 4 and lines.agg(F.sum("drift")).first()[0] == D("-145.00")
    assert shop.catalogue_revenue_error(spark, src).first()["catalogue_total"] == D("6471.40")


def test_transfer_pair(spark, src):
    got = [(r["debit_id"], r["credit_id"]) for r in bank.offsetting_transfers(spark, src).collect()]
    assert got == [(8, 9)]


def test_joins(spark, src):
    assert [r[0] for r in shop.customers_without_orders(spark, src).collect()] == [7]
    assert [r[0] for r in shop.products_never_ordered(spark, src).collect()] == [8]
    assert bank.transactions_with_merchant(spark, src).count() == 6
    assert bank.transactions_with_optional_merchant(spark, src).count() == 10
    parents = {r["category_id"]: r["parent_category_id"] for r in shop.category_parents(spark, src).collect()}
    assert parents == {1: None, 2: 1, 3: 1, 4: None, 5: 4}
    assert shop.active_products(spark, src).count() == 6


def test_null_and_pattern_semantics(spark, src):
    assert sorted(r[0] for r in clinic.patients_not_high_risk(spark, src).collect()) == [1, 4, 6]
    assert clinic.patients_city_like(spark, src, "lille").count() == 0
    assert clinic.patients_city_ilike(spark, src, "lille").count() == 2
    order = [r["patient_id"] for r in clinic.patients_sorted_by_city(spark, src).orderBy("city_rank").collect()]
    assert order == [1, 3, 2, 6, 4, 5]


def test_clean_datasets_publish(spark, src, tmp_path):
    report = loading.load_all_datasets(spark, src, str(tmp_path), raise_on_failure=True).collect()
    assert len(report) == 12 and all(r["published"] for r in report)
    assert all(versioned.current_version(spark, str(tmp_path), d) for d in ("shop", "bank", "clinic"))
