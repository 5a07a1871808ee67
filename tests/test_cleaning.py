import pytest

from grainline.datasets import DATASETS, TABLES, all_tables
from grainline.plans import cleaning, databases
from grainline.plans.cleaning import broken_chains, clean_extracts
from grainline.plans.dictionary import data_dictionary
from grainline.plans.loading import load_all_datasets
from grainline.sources import fs, versioned
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.fixtures import BANK, CLINIC, SHOP, write_tables


def test_faults_follow_references_to_any_depth(spark, tmp_path):
    source = write_tables(spark, str(tmp_path / "raw"), SHOP | BANK | CLINIC)
    report = clean_extracts(spark, source, str(tmp_path / "out")).collect()
    counts = {r.table_name: tuple(r)[1:] for r in report}
    # rows, repeats, key errors, nulls, bad dates, orphans, clean
    assert counts["categories"] == (8, 0, 0, 0, 0, 1, 7)        # the cycle refers to no missing row
    assert counts["customers"] == (5, 1, 2, 0, 0, 0, 2)
    assert counts["products"] == (5, 0, 0, 0, 0, 1, 4)          # below the lost category
    assert counts["shop_orders"] == (6, 1, 0, 1, 0, 2, 2)       # two orders of faulty or unknown customers
    assert counts["order_items"] == (10, 1, 2, 1, 0, 4, 2)
    assert all(c[0] == sum(c[1:]) for c in counts.values())
    aside = spark.read.parquet(str(tmp_path / "out/quarantine/order_items.parquet"))
    assert {(r.order_item_id, r.fault) for r in aside.where("table_name = 'order_items'").collect()} == {
        (102, "key"), (103, "null"), (104, "orphan"), (105, "orphan"), (106, "orphan"), (107, "orphan")}


def test_long_and_closed_chains(spark):
    rows = [(i, i - 1) for i in range(1, 40)] + [(100, None)] + [(i, i - 1) for i in range(101, 120)]
    rows += [(200, 201), (201, 202), (202, 200), (203, 202)]
    found = broken_chains(spark.createDataFrame(rows, "id long, up long"), "id", "up")
    assert {r.id for r in found.collect()} == set(range(1, 40))  # row 0 is missing


def test_clean_tables_publish(spark, tiny, tmp_path):
    report = clean_extracts(spark, tiny, str(tmp_path / "out")).collect()
    assert_same_rows(report, duck(tiny).sql(cleaning.CLEAN_EXTRACTS_SQL).fetchall())
    loaded = load_all_datasets(spark, str(tmp_path / "out/clean")).collect()
    assert all(r.published for r in loaded)
    assert {r.table_name: r.n_rows for r in loaded} == {r.table_name: r.n_clean for r in report}
    events = spark.read.parquet(f"{tiny}/appointment_events.parquet")
    ids = spark.read.parquet(str(tmp_path / "out/clean/appointment_events.parquet"))
    top = events.agg({"event_id": "max"}).first()[0]
    assert ids.where(f"event_id > {top}").count() > 0


@pytest.fixture
def no_databases(spark):
    def drop():
        for name in DATASETS:
            spark.sql(f"DROP DATABASE IF EXISTS grainline_{name} CASCADE")
    drop()
    yield
    drop()


def test_names_lead_to_what_is_published(spark, tiny, tmp_path, no_databases, monkeypatch):
    warehouse = str(tmp_path / "wh")
    first = databases.build_databases(spark, tiny, warehouse).collect()
    assert_same_rows(first, duck(tiny).sql(databases.BUILD_DATABASES_SQL).fetchall())
    current = versioned.current_version(spark, warehouse, "shop")
    events = {tuple(r) for r in spark.table("grainline_clinic.appointment_events").collect()}

    with monkeypatch.context() as patched:  # a load that fails its checks
        patched.setattr("grainline.plans.loading.table_checks", lambda *_: [("customers", 1, 1, 0, 0, 0)])
        assert_same_rows(databases.build_databases(spark, tiny, warehouse).collect(), map(tuple, first))
    assert versioned.current_version(spark, warehouse, "shop") == current

    spark.sql("COMMENT ON TABLE grainline_shop.customers IS 'reworded'")
    assert_same_rows(databases.build_databases(spark, tiny, warehouse).collect(), map(tuple, first))
    moved = versioned.current_version(spark, warehouse, "shop")
    assert moved != current and fs.exists(spark, current)
    assert moved in spark.table("grainline_shop.customers").inputFiles()[0]
    assert {tuple(r) for r in spark.table("grainline_clinic.appointment_events").collect()} == events
    comments = {r.object_name: r.comment for r in data_dictionary(spark, tiny).where("object_type = 'table'").collect()}
    assert comments == {t.name: TABLES[t.name].grain for t in all_tables()}
