from decimal import Decimal as D

import pytest

from grainline.plans.bank import overdraft_periods
from grainline.plans.shop import merge_customer_versions
from tests.fixtures import write_tables

# Made-up customers: one sent three times, one twice alike.
CUSTOMERS = [(1, "Ana", None, "FR", "2023-01-10"), (1, "ANA", "a@example.test", "FR", "20230110"), (1, "ANA", None, "FR", "20230110"),
             (2, "Ben", None, None, "2023-02-01"), (2, "Ben", None, None, "2023-02-01")]


@pytest.mark.parametrize("rows", [CUSTOMERS, CUSTOMERS[::-1] + CUSTOMERS[:2]])
def test_versions_merge_alike_in_any_order(spark, tmp_path, rows):
    merged = merge_customer_versions(spark, write_tables(spark, str(tmp_path / "a"), {"customers": rows})).collect()
    assert sorted(map(tuple, merged)) == [(1, "Ana", "a@example.test", "FR", "2023-01-10", "customer_name,signup_date"),
                                          (2, "Ben", None, None, "2023-02-01", "")]
    again = write_tables(spark, str(tmp_path / "b"), {"customers": [tuple(r)[:5] for r in merged]})
    assert {r.conflicts for r in merge_customer_versions(spark, again).collect()} == {""}


def test_overdrafts_end_at_zero(spark, tmp_path):
    moves = [("2024-01-01", -10), ("2024-01-03", -5), ("2024-01-06", 15), ("2024-01-07", 1), ("2024-01-09", -4)]
    rows = [(i, 1, None, D(amount), "credit", day, "completed") for i, (day, amount) in enumerate(moves)]
    found = overdraft_periods(spark, write_tables(spark, str(tmp_path), {"bank_transactions": rows})).collect()
    assert sorted((str(r.starts_on), r.ends_on and str(r.ends_on), r.n_days, int(r.lowest_balance)) for r in found) == [
        ("2024-01-01", "2024-01-06", 5, -15), ("2024-01-09", None, None, -3)]
