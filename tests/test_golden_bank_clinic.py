"""Bank and clinic jobs on hand-made fixtures, against values worked out by hand."""

from decimal import Decimal as D

import pytest

from grainline.plans import bank, clinic
from tests.fixtures import BANK, CLINIC, write_tables


@pytest.fixture(scope="module")
def bank_src(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("bank")), BANK)


@pytest.fixture(scope="module")
def clinic_src(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("clinic")), CLINIC)


def test_signed_amounts_and_laws(spark, bank_src):
    got = {r["measure"]: r["value"] for r in bank.signed_amounts(spark, bank_src).collect()}
    # credits 1000 + 15 + 50 + 50 + 100 + 5; debits -20 (once) - 50 - 50 - 3; the zero adds nothing
    assert got == {"net": D("1097.00"), "credits": D("1220.00"), "debits": D("-123.00"),
                   "volume": D("1343.00")}
    assert got["net"] == got["credits"] + got["debits"]
    assert got["volume"] == got["credits"] - got["debits"]
    per = {r["account_id"]: r for r in bank.signed_amounts_by_account(spark, bank_src).collect()}
    assert per[2]["net"] == D("2.00") and per[2]["credits"] == D("5.00")
    assert sum(r["net"] for r in per.values()) == got["net"]


def test_status_texts_stay_apart(spark, bank_src):
    got = {r["status"]: r["n_transactions"] for r in bank.signed_amounts_by_status(spark, bank_src).collect()}
    assert got == {"completed": 11, "pending": 1, "COMPLETED": 1}


def test_transfers_pair_one_to_one(spark, bank_src):
    got = sorted((r["debit_id"], r["credit_id"]) for r in bank.offsetting_transfers(spark, bank_src).collect())
    assert got == [(4, 5), (6, 7), (8, None)]


def test_merchant_joins_and_spend(spark, bank_src):
    inner = {r["transaction_id"] for r in bank.transactions_with_merchant(spark, bank_src).collect()}
    assert inner == {2, 3, 9}
    left = bank.transactions_with_optional_merchant(spark, bank_src)
    assert left.count() == 13 and left.where("transaction_id = 10 AND merchant_name IS NULL").count() == 1
    spend = {r["category"]: (r["n_transactions"], r["spend"], r["refunds"])
             for r in bank.merchant_category_spend(spark, bank_src).collect()}
    assert spend == {"alimentation": (1, D("20.00"), None), "Santé": (1, None, D("15.00"))}


def test_daily_balances_count_late_rows_on_their_date(spark, bank_src):
    got = [(str(r["day"]), r["day_net"], r["balance"]) for r in
           bank.daily_account_balances(spark, bank_src).where("account_id = 1").orderBy("day").collect()]
    assert got == [("2024-02-28", D("100.00"), D("100.00")), ("2024-03-01", D("1000.00"), D("1100.00")),
                   ("2024-03-02", D("-5.00"), D("1095.00")), ("2024-03-03", D("0.00"), D("1095.00"))]


def test_dormant_accounts(spark, bank_src):
    assert [r["account_id"] for r in bank.dormant_accounts(spark, bank_src).collect()] == [3]


def test_latest_event_ties_and_late_arrivals(spark, clinic_src):
    got = {r["appointment_id"]: (r["last_event_type"], str(r["last_event_time"]), r["n_events"])
           for r in clinic.appointment_latest_event(spark, clinic_src).collect()}
    assert got[1] == ("checked_in", "2024-06-02 09:25:00", 3)
    assert got[2] == ("no_show", "2024-06-04 00:10:00", 3)
    assert got[4] == ("created", "2024-06-10 08:00:00", 1)
    assert got[5] == ("reopened", "2024-02-01 10:00:00", 2)
    assert got[77][0] == "created"
    mismatches = {r["appointment_id"]: r["status"] for r in
                  clinic.appointment_status_mismatches(spark, clinic_src).collect()}
    # 4 is scheduled with a created event (agrees); 5 has a null status; 1 completed/checked_in
    # agrees; 2 no_show agrees
    assert mismatches == {5: None}


def test_lead_times_may_be_negative(spark, clinic_src):
    got = {r["appointment_id"]: r["lead_minutes"] for r in
           clinic.appointment_lead_times(spark, clinic_src).collect()}
    assert got[1] == 13 * 24 * 60 + 90
    assert got[4] == -(5 * 24 * 60 - 120)
    assert 3 not in got and 6 not in got


def test_weekday_counts_sunday_as_zero(spark, clinic_src):
    got = {(r["weekday"], r["hour"]): r["n_appointments"] for r in
           clinic.appointments_by_weekday_hour(spark, clinic_src).collect()}
    assert got == {(0, 9): 1, (1, 23): 1, (3, 10): 1, (4, 8): 1}


def test_like_is_exact_and_ilike_folds_ascii_only(spark, clinic_src):
    like = {r["patient_id"] for r in clinic.patients_city_like(spark, clinic_src).collect()}
    ilike = {r["patient_id"] for r in clinic.patients_city_ilike(spark, clinic_src).collect()}
    assert like == {1} and ilike == {1, 2, 3}
    accents = {r["patient_id"] for r in clinic.patients_city_ilike(spark, clinic_src, "évrane").collect()}
    assert accents == {7}


def test_risk_filters_partition_patients(spark, clinic_src):
    not_high = {r["patient_id"] for r in clinic.patients_not_high_risk(spark, clinic_src).collect()}
    unassessed = {r["patient_id"] for r in clinic.patients_risk_unassessed(spark, clinic_src).collect()}
    assert not_high == {2, 4, 5, 6, 7} and unassessed == {3}
    assert not_high | unassessed | {1} == set(range(1, 8))


def test_sort_by_city_puts_nulls_last(spark, clinic_src):
    order = [r["patient_id"] for r in clinic.patients_sorted_by_city(spark, clinic_src).orderBy("city_rank").collect()]
    assert order == [6, 3, 2, 1, 4, 7, 5]


def test_city_spellings(spark, clinic_src):
    got = {r["city_key"]: (r["n_patients"], r["n_spellings"]) for r in
           clinic.city_spellings(spark, clinic_src).collect()}
    assert got["valmont"] == (3, 3) and got[" valmont"] == (1, 1)
    assert got["Évrane".replace("É", "É")] == (1, 1) and got[None] == (1, 0)


def test_workload_rates(spark, clinic_src):
    got = {r["practitioner_id"]: (r["n_appointments"], r["n_completed"], r["n_no_show"], r["no_show_rate"])
           for r in clinic.practitioner_workload(spark, clinic_src).collect()}
    assert got[1] == (4, 1, 1, 0.5) and got[2] == (2, 0, 0, None) and got[3] == (0, 0, 0, None)
