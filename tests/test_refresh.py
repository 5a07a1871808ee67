"""Refreshes agree with full reloads, whatever changed."""

import pytest

from grainline.datasets import DATASETS
from grainline.plans.loading import reload_dataset
from grainline.plans.refresh import refresh_dataset
from grainline.sources import versioned
from tests.course_fixtures import BANK
from tests.fixtures import write_tables


def tables(**changed):
    return {name: changed.get(name, rows) for name, rows in BANK.items()}


ACCOUNTS, MERCHANTS, MOVES = BANK["accounts"], BANK["merchants"], BANK["bank_transactions"]
USED = next(row for row in ACCOUNTS if row[0] in {m[1] for m in MOVES})


@pytest.mark.parametrize("following", [
    tables(bank_transactions=MOVES[1:] + [(99, *MOVES[0][1:])]),
    tables(accounts=[(a[0], a[1], "courant", a[3]) for a in ACCOUNTS]),
    tables(accounts=[a for a in ACCOUNTS if a != USED]),                         # its movements stay
    tables(accounts=[*ACCOUNTS, ACCOUNTS[0]]),                                   # a row sent twice
    tables(accounts=[*ACCOUNTS, (None, "x", "courant", "2024-01-01")]),
    tables(accounts=[*ACCOUNTS, (77, "x", "courant", "2024-02-30")]),
    tables(merchants=[*MERCHANTS, (77, "x", None)]),
    tables(bank_transactions=[*MOVES, (99, 12345, *MOVES[0][2:])]),              # an unknown account
], ids=["moves", "updates", "parent gone", "repeat", "no key", "bad date", "null", "orphan"])
def test_agrees_with_a_full_reload(spark, tmp_path, following):
    warehouse, source = str(tmp_path / "wh"), write_tables(spark, str(tmp_path / "next"), following)
    first = refresh_dataset(spark, "bank", write_tables(spark, str(tmp_path / "first"), BANK), warehouse).collect()
    assert all(r.published and r.n_added == len(BANK[r.table_name]) for r in first)
    before = versioned.current_version(spark, warehouse, "bank")
    report = refresh_dataset(spark, "bank", source, warehouse).collect()
    full = reload_dataset(spark, "bank", source, str(tmp_path / "full")).collect()
    assert {r.published for r in report} == {r.published for r in full}
    current = versioned.current_version(spark, warehouse, "bank")
    assert (current != before) == report[0].published
    for r, name in zip(report, DATASETS["bank"].table_names):
        assert r.table_name == name
        assert r.n_added + r.n_changed + r.n_unchanged == len(following[name])
        rows = following[name] if r.published else BANK[name]
        assert sorted(map(tuple, spark.read.parquet(f"{current}/{name}").collect()), key=str) == sorted(rows, key=str)
    if report[0].published:
        again = refresh_dataset(spark, "bank", source, warehouse).collect()
        assert all(r.n_unchanged == len(following[r.table_name]) for r in again)
        assert versioned.current_version(spark, warehouse, "bank") == current
