"""Each job against a DuckDB statement of what it returns, on the sf0.01 tables."""

import pytest

from grainline.plans import bank, clinic, shop
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (shop.order_line_amounts, shop.ORDER_LINE_AMOUNTS_SQL),
    (shop.order_totals, shop.ORDER_TOTALS_SQL),
    (shop.customer_revenue, shop.CUSTOMER_REVENUE_SQL),
    (shop.customer_revenue_all, shop.CUSTOMER_REVENUE_ALL_SQL),
    (shop.total_revenue, shop.TOTAL_REVENUE_SQL),
    (shop.price_drift_lines, shop.PRICE_DRIFT_LINES_SQL),
    (shop.catalogue_revenue_error, shop.CATALOGUE_REVENUE_ERROR_SQL),
    (shop.category_parents, shop.CATEGORY_PARENTS_SQL),
    (shop.category_paths, shop.CATEGORY_PATHS_SQL),
    (shop.revenue_by_root_category, shop.REVENUE_BY_ROOT_CATEGORY_SQL),
    (shop.products_by_name, shop.PRODUCTS_BY_NAME_SQL),
    (shop.products_never_ordered, shop.PRODUCTS_NEVER_ORDERED_SQL),
    (shop.active_products, shop.ACTIVE_PRODUCTS_SQL),
    (shop.inactive_products_sold, shop.INACTIVE_PRODUCTS_SOLD_SQL),
    (shop.orders_typed, shop.ORDERS_TYPED_SQL),
    (shop.orders_without_lines, shop.ORDERS_WITHOUT_LINES_SQL),
    (shop.customers_without_orders, shop.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (shop.customers_with_orders, shop.CUSTOMERS_WITH_ORDERS_SQL),
    (shop.days_to_first_order, shop.DAYS_TO_FIRST_ORDER_SQL),
    (shop.revenue_by_status, shop.REVENUE_BY_STATUS_SQL),
    (shop.monthly_revenue_by_channel, shop.MONTHLY_REVENUE_BY_CHANNEL_SQL),
    (shop.top_customers_page, shop.TOP_CUSTOMERS_PAGE_SQL),
    (bank.signed_amounts_by_account, bank.SIGNED_AMOUNTS_BY_ACCOUNT_SQL),
    (bank.signed_amounts_by_status, bank.SIGNED_AMOUNTS_BY_STATUS_SQL),
    (bank.transactions_typed, bank.TRANSACTIONS_TYPED_SQL),
    (bank.transactions_with_merchant, bank.TRANSACTIONS_WITH_MERCHANT_SQL),
    (bank.transactions_with_optional_merchant, bank.TRANSACTIONS_WITH_OPTIONAL_MERCHANT_SQL),
    (bank.merchant_category_spend, bank.MERCHANT_CATEGORY_SPEND_SQL),
    (bank.monthly_net_by_account, bank.MONTHLY_NET_BY_ACCOUNT_SQL),
    (bank.daily_account_balances, bank.DAILY_ACCOUNT_BALANCES_SQL),
    (bank.dormant_accounts, bank.DORMANT_ACCOUNTS_SQL),
    (bank.offsetting_transfers, bank.OFFSETTING_TRANSFERS_SQL),
    (bank.account_monthly_statement, bank.ACCOUNT_MONTHLY_STATEMENT_SQL),
    (shop.customer_cohorts, shop.CUSTOMER_COHORTS_SQL),
    (shop.first_and_last_orders, shop.FIRST_AND_LAST_ORDERS_SQL),
    (clinic.practitioner_daily_load, clinic.PRACTITIONER_DAILY_LOAD_SQL),
    (clinic.appointment_latest_event, clinic.APPOINTMENT_LATEST_EVENT_SQL),
    (clinic.appointment_status_mismatches, clinic.APPOINTMENT_STATUS_MISMATCHES_SQL),
    (clinic.appointment_lead_times, clinic.APPOINTMENT_LEAD_TIMES_SQL),
    (clinic.appointments_by_month, clinic.APPOINTMENTS_BY_MONTH_SQL),
    (clinic.appointments_by_weekday_hour, clinic.APPOINTMENTS_BY_WEEKDAY_HOUR_SQL),
    (clinic.events_by_actor, clinic.EVENTS_BY_ACTOR_SQL),
    (clinic.appointments_typed, clinic.APPOINTMENTS_TYPED_SQL),
    (clinic.patients_city_like, clinic.PATIENTS_CITY_LIKE_SQL),
    (clinic.patients_city_ilike, clinic.PATIENTS_CITY_ILIKE_SQL),
    (clinic.patients_not_high_risk, clinic.PATIENTS_NOT_HIGH_RISK_SQL),
    (clinic.patients_risk_unassessed, clinic.PATIENTS_RISK_UNASSESSED_SQL),
    (clinic.patients_sorted_by_city, clinic.PATIENTS_SORTED_BY_CITY_SQL),
    (clinic.city_spellings, clinic.CITY_SPELLINGS_SQL),
    (clinic.practitioner_workload, clinic.PRACTITIONER_WORKLOAD_SQL),
    (clinic.patient_visit_summary, clinic.PATIENT_VISIT_SUMMARY_SQL),
    (clinic.patient_practitioner_pairs, clinic.PATIENT_PRACTITIONER_PAIRS_SQL),
]

MEASURE_CASES = [
    (shop.shop_fanout_audit, shop.SHOP_FANOUT_AUDIT_SQL),
    (clinic.clinic_fanout_audit, clinic.CLINIC_FANOUT_AUDIT_SQL),
    (bank.signed_amounts, bank.SIGNED_AMOUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, con, job, sql):
    assert_same_rows(job(spark, folder).collect(), con.sql(sql).fetchall(), job.__name__)


@pytest.mark.parametrize("job,sql", MEASURE_CASES, ids=[c[0].__name__ for c in MEASURE_CASES])
def test_measures_match_sql(spark, folder, con, job, sql):
    assert_same_rows(job(spark, folder).collect(), con.sql(sql).fetchall(), job.__name__)
