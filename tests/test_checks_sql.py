"""Validation jobs against DuckDB statements of the same checks."""

import pytest

from grainline.plans import checks
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (checks.check_primary_keys, checks.CHECK_PRIMARY_KEYS_SQL),
    (checks.check_order_product_key, checks.CHECK_ORDER_PRODUCT_KEY_SQL),
    (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_date_texts, checks.CHECK_DATE_TEXTS_SQL),
    (checks.check_domains, checks.CHECK_DOMAINS_SQL),
    (checks.null_profile, checks.NULL_PROFILE_SQL),
    (checks.next_key_values, checks.NEXT_KEY_VALUES_SQL),
    (checks.repeated_rows_report, checks.REPEATED_ROWS_REPORT_SQL),
    (checks.load_summary, checks.LOAD_SUMMARY_SQL),
    (checks.check_row_counts, checks.CHECK_ROW_COUNTS_SQL),
    (checks.row_differs_check, checks.ROW_DIFFERS_CHECK_SQL),
    (checks.shop_control_totals, None),
    (checks.bank_control_totals, None),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_check_matches_sql(spark, folder, con, job, sql):
    assert_same_rows(job(spark, folder).collect(), con.sql(sql).fetchall(), job.__name__)


def test_shop_control_totals_sql(spark, folder, con):
    assert_same_rows(checks.shop_control_totals(spark, folder).collect(), con.sql(checks.SHOP_CONTROL_TOTALS_SQL).fetchall())


def test_bank_control_totals_sql(spark, folder, con):
    assert_same_rows(checks.bank_control_totals(spark, folder).collect(), con.sql(checks.BANK_CONTROL_TOTALS_SQL).fetchall())


def test_control_totals_raise_on_mismatch(spark, folder):
    rows = {r["measure"]: r["value"] for r in checks.bank_control_totals(spark, folder).collect()}
    ok = checks.bank_control_totals(spark, folder, expected=rows).collect()
    assert all(r["passed"] for r in ok)
    with pytest.raises(checks.CheckFailed, match="net"):
        checks.bank_control_totals(spark, folder, expected={**rows, "net": rows["net"] + 1})


def test_row_counts_raise_listing_tables(spark, folder):
    with pytest.raises(checks.CheckFailed, match="patients.*expected 1"):
        checks.check_row_counts(spark, folder, expected={"patients": 1, "categories": 42})


def test_row_differs_three_valued(spark, tiny):
    counts = checks.row_differs_check(spark, tiny).first()
    exact = [counts[c] for c in ("n_categories", "n_customers", "n_products", "n_orders", "n_lines")]
    assert checks.row_differs_check(spark, tiny, tuple(exact)).first()["differs"] is False
    assert checks.row_differs_check(spark, tiny, (None, *exact[1:])).first()["differs"] is None
    assert checks.row_differs_check(spark, tiny, (None, exact[1] + 1, *exact[2:])).first()["differs"] is True
