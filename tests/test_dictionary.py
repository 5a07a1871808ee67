import pytest

from grainline.datasets import all_tables
from grainline.plans.dictionary import data_dictionary


def test_dictionary_lists_every_table_column_and_view(spark, tiny):
    rows = data_dictionary(spark, tiny).collect()
    tables = {r["object_name"] for r in rows if r["object_type"] == "table"}
    assert tables == {t.name for t in all_tables()}
    views = {r["object_name"] for r in rows if r["object_type"] == "view"}
    assert views == {"orders_typed", "transactions_typed", "appointments_typed"}
    cols = {(r["object_name"], r["column_name"]): r["comment"] for r in rows if r["object_type"] == "column"}
    assert cols[("order_items", "unit_price")].startswith("price billed")
    assert all(r["comment"] for r in rows if r["object_type"] in ("table", "view"))
    sizes = {r["object_name"]: r["n_rows"] for r in rows if r["object_type"] == "table"}
    assert sizes["order_items"] == spark.read.parquet(f"{tiny}/order_items.parquet").count()
    nulls = {(r["object_name"], r["column_name"]): r["n_null"] for r in rows if r["object_type"] == "column"}
    assert nulls[("order_items", "order_id")] == 0
    assert nulls[("customers", "email")] == spark.read.parquet(f"{tiny}/customers.parquet").where(
        "email IS NULL").count()


def test_tables_of_users_stay_as_they_are(spark, tiny, tmp_path):
    for database in ("shop", "grainline_shop"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{tmp_path}/{database}'")
    spark.sql("CREATE TABLE shop.customers USING parquet AS SELECT 42 AS mine")
    data_dictionary(spark, tiny)
    assert spark.table("shop.customers").collect()[0].mine == 42
    spark.sql("DROP TABLE grainline_shop.customers")
    spark.sql("CREATE TABLE grainline_shop.customers USING parquet AS SELECT 43 AS mine")
    with pytest.raises(ValueError, match="grainline_shop.customers"):
        data_dictionary(spark, tiny)
    assert spark.table("grainline_shop.customers").collect()[0].mine == 43
    spark.sql("DROP TABLE grainline_shop.customers")
    spark.sql("DROP TABLE shop.customers")
