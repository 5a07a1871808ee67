"""Every table empty: counts are zero, sums are null, keys start at 1."""

import os

import pytest

from grainline.datasets import all_tables
from grainline.plans import bank, checks, loading, shop
from grainline.sources.tables import create_table


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for spec in all_tables():
        create_table(spark, spec, os.path.join(folder, f"{spec.name}.parquet"))
    return folder


def test_totals_are_null_and_counts_zero(spark, empty):
    r = shop.total_revenue(spark, empty).first()
    assert (r["n_lines"], r["total_revenue"]) == (0, None)
    assert {m["measure"]: m["value"] for m in bank.signed_amounts(spark, empty).collect()} == {
        "net": None, "credits": None, "debits": None, "volume": None}
    c = shop.catalogue_revenue_error(spark, empty).first()
    assert (c["n_lines"], c["n_off_catalogue"], c["billed_total"]) == (0, 0, None)
    assert {m["measure"]: m["value"] for m in shop.shop_fanout_audit(spark, empty).collect()} == {
        "parent_rows": 0, "joined_rows": 0, "distinct_joined_parents": 0}


def test_checks_on_empty_tables(spark, empty):
    assert all(r["n_rows"] == 0 for r in checks.load_summary(spark, empty).collect())
    assert all(r["next_id"] == 1 for r in checks.next_key_values(spark, empty).collect())
    assert checks.check_primary_keys(spark, empty).count() == 0
    assert checks.check_foreign_keys(spark, empty).count() == 0
    assert all(r["n_null"] == 0 for r in checks.check_not_null(spark, empty).collect())
    assert all(r["n_repeats"] == 0 for r in checks.repeated_rows_report(spark, empty).collect())


def test_empty_datasets_publish(spark, empty, tmp_path):
    report = loading.load_all_datasets(spark, empty, str(tmp_path), raise_on_failure=True).collect()
    assert len(report) == 12 and all(r["published"] and r["n_rows"] == 0 for r in report)
