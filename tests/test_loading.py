"""All-or-nothing dataset refreshes."""

import os
from decimal import Decimal

import pytest

from grainline.datasets import DATASETS
from grainline.plans import loading
from grainline.sources import versioned
from tests.conftest import duck
from tests.fixtures import write_tables

# Invented bank rows for the test: three accounts, two merchants, a cancelling
# transfer pair, a pending and a failed row.
ACCOUNTS = [(1, "Alice Martin", "courant", "2021-03-01"), (2, "Bruno Petit", "épargne", "2022-07-15"),
            (3, "Chloé Roux", "courant", "2023-01-09")]
MERCHANTS = [(1, "Boulangerie du Port", "alimentation"), (2, "Pharmacie Centrale", "santé")]
TRANSACTIONS = [
    (1, 1, None, Decimal("2500.00"), "credit", "2024-01-02", "completed"),
    (2, 1, 1, Decimal("-12.40"), "debit", "2024-01-03", "completed"),
    (3, 2, 2, Decimal("-30.00"), "debit", "2024-01-04", "pending"),
    (4, 3, None, Decimal("-300.00"), "transfer", "2024-01-05", "completed"),
    (5, 3, None, Decimal("300.00"), "transfer", "2024-01-05", "completed"),
    (6, 2, 1, Decimal("-5.00"), "debit", "2024-01-06", "failed"),
]


def write_bank(spark, folder, transactions=TRANSACTIONS):
    spec = DATASETS["bank"]
    for table, rows in (("accounts", ACCOUNTS), ("merchants", MERCHANTS),
                        ("bank_transactions", transactions)):
        schema = spec.table(table).extract_schema
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))


def test_clean_bank_publishes_and_registers_view(spark, tmp_path):
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    write_bank(spark, src)
    report = {r["table_name"]: r for r in loading.reload_bank_dataset(spark, src, wh).collect()}
    assert set(report) == {"accounts", "merchants", "bank_transactions"}
    assert all(r["published"] for r in report.values())
    assert report["bank_transactions"]["n_rows"] == 6
    current = versioned.current_version(spark, wh, "bank")
    assert current is not None
    typed = spark.table("transactions_typed")
    assert typed.count() == 6 and dict(typed.dtypes)["transaction_date"] == "date"


def test_failed_reload_keeps_previous_version(spark, tmp_path):
    src, bad, wh = str(tmp_path / "src"), str(tmp_path / "bad"), str(tmp_path / "wh")
    write_bank(spark, src)
    loading.reload_bank_dataset(spark, src, wh)
    first = versioned.current_version(spark, wh, "bank")
    # A repeated key, an orphan account, a malformed date: all must block the load.
    dirty = TRANSACTIONS + [(6, 9, None, Decimal("1.00"), "credit", "05/01/2024", "completed")]
    write_bank(spark, bad, dirty)
    with pytest.raises(loading.LoadFailed, match="bank_transactions.n_key_errors=2"):
        loading.reload_bank_dataset(spark, bad, wh, raise_on_failure=True)
    assert versioned.current_version(spark, wh, "bank") == first
    report = {r["table_name"]: r for r in loading.reload_bank_dataset(spark, bad, wh).collect()}
    tx = report["bank_transactions"]
    assert (tx["n_key_errors"], tx["n_orphans"], tx["n_bad_dates"], tx["published"]) == (2, 1, 1, False)
    assert versioned.current_version(spark, wh, "bank") == first


def test_reload_counts_match_sql_on_dirty_shop(spark, sf001, tmp_path):
    report = {r["table_name"]: r for r in
              loading.reload_shop_dataset(spark, sf001, str(tmp_path)).collect()}
    con = duck(sf001)
    keys = con.sql("SELECT count(*) FROM order_items WHERE order_item_id IN "
                   "(SELECT order_item_id FROM order_items GROUP BY 1 HAVING count(*) > 1)").fetchall()[0][0]
    orphans = con.sql("SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o "
                      "WHERE o.order_id = i.order_id) OR NOT EXISTS (SELECT 1 FROM products p "
                      "WHERE p.product_id = i.product_id)").fetchall()[0][0]
    nulls = con.sql("SELECT count(*) FROM order_items WHERE unit_price IS NULL OR quantity IS NULL "
                    "OR order_id IS NULL OR product_id IS NULL OR order_item_id IS NULL").fetchall()[0][0]
    items = report["order_items"]
    assert (items["n_key_errors"], items["n_orphans"], items["n_null_errors"]) == (keys, orphans, nulls)
    assert not any(r["published"] for r in report.values())
    assert versioned.current_version(spark, str(tmp_path), "shop") is None


def test_load_all_discovers_folders_and_isolates_failures(spark, sf001, tmp_path):
    root = tmp_path / "datasets"
    write_bank(spark, str(root / "bank"))
    report = loading.load_all_datasets(spark, str(root), str(tmp_path / "wh")).collect()
    assert {r["dataset"] for r in report if r["published"]} == {"bank"}
    assert {r["dataset"] for r in report if not r["published"]} == {"shop", "clinic"}
    with pytest.raises(loading.LoadFailed):
        loading.load_all_datasets(spark, sf001, str(tmp_path / "wh2"), dataset="clinic",
                                  raise_on_failure=True)


def test_stopped_reload_is_never_current(spark, tmp_path):
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    write_bank(spark, src)
    loading.reload_bank_dataset(spark, src, wh)
    first = versioned.current_version(spark, wh, "bank")
    # A later run stopped after writing one table: its folder has no marker.
    half = versioned.new_version(spark, wh, "bank")
    spark.read.parquet(f"{first}/accounts").write.parquet(f"{half}/accounts")
    assert versioned.current_version(spark, wh, "bank") == first
    loading.reload_bank_dataset(spark, src, wh)
    latest = versioned.current_version(spark, wh, "bank")
    assert latest not in (first, half)


def test_missing_tables_never_pass_for_success(spark, tmp_path):
    with pytest.raises(loading.LoadFailed, match="shop.*bank.*clinic"):
        loading.load_all_datasets(spark, str(tmp_path / "empty"), str(tmp_path / "wh"), raise_on_failure=True)
    root = tmp_path / "part"
    write_bank(spark, str(root))
    (root / "merchants.parquet").rename(root / "elsewhere.parquet")
    report = loading.load_all_datasets(spark, str(root), str(tmp_path / "wh"), dataset="bank").collect()
    assert len(report) == 3 and not any(r["published"] for r in report)


def test_each_delivery_of_events_is_appended_once(spark, tmp_path):
    schema, warehouse = DATASETS["clinic"].table("appointment_events").extract_schema, str(tmp_path / "wh")

    def deliver(name, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "appointment_events.parquet"))
        return sorted(map(tuple, loading.assign_event_ids(spark, str(tmp_path / name), warehouse).collect()))

    first = deliver("one", [(5, 1, "created", "2024-01-01 08:00", None), (None, 1, "confirmed", "2024-01-02 08:00", None)])
    assert [r[0] for r in first] == [5, 6]
    second = deliver("two", [(None, 2, "created", "2023-01-01 08:00", "x")])
    assert second == [*first, (7, 2, "created", "2023-01-01 08:00", "x")]
    again = loading.assign_event_ids(spark, str(tmp_path / "one"), warehouse).collect()
    assert sorted(map(tuple, again)) == second


def test_one_reading_counts_rows_nulls_and_dates(spark, tmp_path):
    from grainline.operators.integrity import row_faults
    from grainline.sources.tables import read_table
    write_bank(spark, str(tmp_path))
    faults = row_faults(read_table(spark, str(tmp_path), "bank_transactions"), DATASETS["bank"].table("bank_transactions"))
    assert faults._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_a_grown_extract_repeats_no_event_and_keeps_ids(spark, tmp_path):
    # Made-up events; two come without an id, one of them twice.
    first = [(5, 1, "created", "2024-01-01 08:00", None), (None, 1, "confirmed", "2024-01-02 08:00", "a"),
             (None, 1, "confirmed", "2024-01-02 08:00", "a")]
    grown = [*first, (None, 1, "checked_in", "2024-01-01 09:00", "a"), (9, 2, "created", "2024-01-03 08:00", None)]
    warehouse = str(tmp_path / "wh")

    def assign(name, rows):
        source = write_tables(spark, str(tmp_path / name), {"appointment_events": rows})
        return sorted(r.event_id for r in loading.assign_event_ids(spark, source, warehouse).collect())

    assert assign("first", first) == [5, 6, 7]
    assert assign("grown", grown) == [5, 6, 7, 9, 10]
    assert assign("again", grown[::-1]) == [5, 6, 7, 9, 10]
