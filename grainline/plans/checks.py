"""Validation jobs over the twelve tables of the three datasets.

Each check returns violations or summaries as a DataFrame. The control-total
and row-count checks compare exactly and raise ``CheckFailed`` showing actual
and expected values side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import TABLES, all_tables, dataset_of
from grainline.functions.money import MONEY, line_amount
from grainline.operators import integrity
from grainline.plans.sqltext import date_sql, minute_sql
from grainline.sources.tables import read_table


class CheckFailed(AssertionError):
    """A load check found values that differ from what was expected."""

    def __init__(self, message: str, rows: list):
        super().__init__(message)
        self.rows = rows


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, source_dir, t.name) for t in all_tables()}


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated first-column keys of every table, with versions."""
    tables = _tables(spark, source_dir)
    return integrity.key_violations_of({s.name: (tables[s.name], s) for s in all_tables()})


def _pk_sql(spec) -> str:
    cols = ", ".join(spec.column_names)
    return (f"SELECT '{spec.name}' AS table_name, CAST({spec.key} AS BIGINT) AS key_value, "
            f"CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions "
            f"FROM (SELECT {cols}, count(*) AS n FROM {spec.name} GROUP BY ALL) "
            f"GROUP BY {spec.key} HAVING {spec.key} IS NULL OR sum(n) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(s) for s in all_tables())


def check_order_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order_id, product_id) pairs held by two or more order lines."""
    items = read_table(spark, source_dir, "order_items")
    return (items.groupBy("order_id", "product_id")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("order_item_id").alias("n_line_ids"))
            .where(F.col("n_rows") >= 2))


CHECK_ORDER_PRODUCT_KEY_SQL = """
SELECT order_id, product_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT order_item_id) AS BIGINT) AS n_line_ids
FROM order_items GROUP BY order_id, product_id HAVING count(*) >= 2
"""


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan foreign-key values of every relationship, with their row counts."""
    tables = _tables(spark, source_dir)
    frames = [integrity.orphan_values(tables[s.name], fk.column, tables[fk.parent], fk.parent_key)
              .select(F.lit(f"{s.name}.{fk.column}").alias("relationship"), "orphan_value", "n_rows")
              for s in all_tables() for fk in s.foreign_keys]
    return integrity.union_all(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}.{fk.column}' AS relationship, CAST(c.{fk.column} AS BIGINT) AS orphan_value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {s.name} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column}) GROUP BY c.{fk.column}"
    for s in all_tables() for fk in s.foreign_keys)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every required column, zeros included."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        integrity.null_counts(tables[s.name], s.required).select(
            F.lit(s.name).alias("table_name"), "column_name", "n_null")
        for s in all_tables()])


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM {s.name}"
    for s in all_tables() for c in s.required)


def check_date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text dates and times that do not read strictly in their pattern."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        integrity.bad_text_dates(tables[s.name], c, p).select(
            F.lit(s.name).alias("table_name"), F.lit(c).alias("column_name"), "bad_value", "n_rows")
        for s in all_tables() for c, p in s.text_dates.items()])


def _reader_sql(column: str, pattern: str) -> str:
    return date_sql(column) if pattern == "yyyy-MM-dd" else minute_sql(column)


CHECK_DATE_TEXTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS bad_value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {s.name} "
    f"WHERE {c} IS NOT NULL AND ({_reader_sql(c, p)}) IS NULL GROUP BY {c}"
    for s in all_tables() for c, p in s.text_dates.items())


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the documented value sets; a warning, never a failure."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        integrity.out_of_domain(tables[s.name], c, allowed).select(
            F.lit(s.name).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_rows")
        for s in all_tables() for c, allowed in s.domains.items()])


def _in_list(values: tuple) -> str:
    return ", ".join(repr(v) if isinstance(v, str) else str(v) for v in values)


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {s.name} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(allowed)}) GROUP BY {c}"
    for s in all_tables() for c, allowed in s.domains.items())


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and row counts of every column of every table."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        integrity.null_counts(tables[s.name], s.column_names, with_rows=True).select(
            F.lit(s.name).alias("table_name"), "column_name", "n_null", "n_rows")
        for s in all_tables()])


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM {s.name}"
    for s in all_tables() for c in s.column_names)


def next_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free id of every table: highest key in use plus one, or 1."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        tables[s.name].agg(F.coalesce(F.max(s.key) + 1, F.lit(1)).cast("long").alias("next_id"))
        .select(F.lit(s.name).alias("table_name"), "next_id")
        for s in all_tables()])


NEXT_KEY_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(coalesce(max({s.key}) + 1, 1) AS BIGINT) AS next_id FROM {s.name}"
    for s in all_tables())


def repeated_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows, distinct rows and exact repeats."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        integrity.repeat_counts(tables[s.name]).select(
            F.lit(s.name).alias("table_name"), "n_rows", "n_distinct_rows", "n_repeats")
        for s in all_tables()])


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST((SELECT count(*) FROM {s.name}) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name})) AS BIGINT) AS n_distinct_rows, "
    f"CAST((SELECT count(*) FROM {s.name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name})) AS BIGINT) AS n_repeats"
    for s in all_tables())


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per table of each dataset, repeats included."""
    tables = _tables(spark, source_dir)
    return integrity.union_all([
        tables[s.name].agg(F.count("*").alias("n_rows")).select(
            F.lit(dataset_of(s.name)).alias("dataset"), F.lit(s.name).alias("table_name"), "n_rows")
        for s in all_tables()])


LOAD_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dataset_of(s.name)}' AS dataset, '{s.name}' AS table_name, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {s.name}"
    for s in all_tables())

_ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("expected_rows", T.LongType()), T.StructField("matches", T.BooleanType())])


def _refuse_unknown(expected: dict, known, what: str) -> None:
    """A misspelt name would otherwise check nothing and pass."""
    unknown = sorted(set(expected) - set(known))
    if unknown:
        raise ValueError(f"unknown {what}: {', '.join(unknown)}; expected some of {', '.join(known)}")


def check_row_counts(spark: SparkSession, source_dir: str,
                     expected: dict[str, int] | None = None) -> DataFrame:
    """Actual against expected volumes; raises listing every mismatched table."""
    expected = expected or {}
    _refuse_unknown(expected, TABLES, "tables")
    actual = {r["table_name"]: r["n_rows"] for r in load_summary(spark, source_dir).collect()}
    rows = []
    for name in TABLES:
        want = expected.get(name)
        rows.append((name, actual[name], want, None if want is None else actual[name] == want))
    bad = [r for r in rows if r[3] is False]
    if bad:
        raise CheckFailed("row counts differ: " + "; ".join(
            f"{n} has {a} rows, expected {e}" for n, a, e, _ in bad), rows)
    return spark.createDataFrame(rows, _ROW_COUNT_SCHEMA)


CHECK_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(NULL AS BIGINT) AS expected_rows, CAST(NULL AS BOOLEAN) AS matches FROM {s.name}"
    for s in all_tables())

_ROW_DIFFERS_COLUMNS = ("n_categories", "n_customers", "n_products", "n_orders", "n_lines")
_ROW_DIFFERS_TABLES = ("categories", "customers", "products", "shop_orders", "order_items")


def row_differs(measured: list, expected: list):
    """SQL three-valued ``(a, b, ...) <> (x, y, ...)``: True if some position
    has two non-null unequal values, else None if a null decides, else False."""
    if any(m is not None and e is not None and m != e for m, e in zip(measured, expected)):
        return True
    if any(m is None or e is None for m, e in zip(measured, expected)):
        return None
    return False


def row_differs_check(spark: SparkSession, source_dir: str,
                      expected: tuple | None = None) -> DataFrame:
    """The shop's five row counts against an expected tuple (nulls allowed)."""
    expected = list(expected) if expected is not None else [None] * 5
    row = integrity.side_by_side({
        c: read_table(spark, source_dir, t).agg(F.count("*"))
        for t, c in zip(_ROW_DIFFERS_TABLES, _ROW_DIFFERS_COLUMNS)})
    measured = [F.col(c) for c in _ROW_DIFFERS_COLUMNS]
    some_unequal = integrity.any_of([
        F.coalesce(m != F.lit(e), F.lit(False)) for m, e in zip(measured, expected) if e is not None])
    some_null = F.lit(any(e is None for e in expected)) | integrity.any_of([m.isNull() for m in measured])
    differs = F.when(some_unequal, F.lit(True)).when(some_null, F.lit(None)).otherwise(F.lit(False))
    return row.select(*_ROW_DIFFERS_COLUMNS, differs.cast("boolean").alias("differs"))


ROW_DIFFERS_CHECK_SQL = ("SELECT " + ", ".join(
    f"(SELECT CAST(count(*) AS BIGINT) FROM {t}) AS {c}"
    for t, c in zip(_ROW_DIFFERS_TABLES, _ROW_DIFFERS_COLUMNS)) + ", CAST(NULL AS BOOLEAN) AS differs")

_TOTALS_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()), T.StructField("value", MONEY),
    T.StructField("expected", MONEY), T.StructField("passed", T.BooleanType())])


def compare_totals(spark: SparkSession, measured: dict, expected: dict | None, label: str) -> DataFrame:
    """Rows (measure, value, expected, passed); raises if any passed is False.
    Values are compared as they are and rounded to cents only to be shown."""
    from decimal import Decimal
    expected = expected or {}
    _refuse_unknown(expected, measured, "measures")
    rows = []
    for name, value in measured.items():
        want = expected.get(name)
        want = None if want is None else Decimal(str(want))
        value = None if value is None else Decimal(value)
        if name not in expected:
            passed = None
        elif value is None or want is None:
            passed = value is None and want is None
        else:
            passed = value == want
        rows.append((name, value, want, passed))
    bad = [r for r in rows if r[3] is False]
    if bad:
        raise CheckFailed(f"{label} control totals differ: " + "; ".join(
            f"{m} is {v}, expected {e}" for m, v, e, _ in bad), rows)
    cents = Decimal("0.01")
    return spark.createDataFrame([(m, None if v is None else v.quantize(cents), None if e is None else e.quantize(cents), p)
                                  for m, v, e, p in rows], _TOTALS_SCHEMA)


def shop_control_totals(spark: SparkSession, source_dir: str,
                        expected: dict | None = None) -> DataFrame:
    """Joined order-line rows, billed revenue and customers without orders."""
    orders = read_table(spark, source_dir, "shop_orders")
    items = read_table(spark, source_dir, "order_items")
    customers = read_table(spark, source_dir, "customers")
    per_order = orders.groupBy("order_id").agg(F.count("*").alias("a"))
    per_item = items.groupBy("order_id").agg(F.count("*").alias("b"))
    joined = per_order.join(per_item, "order_id").agg(F.sum(F.col("a") * F.col("b")).alias("v"))
    revenue = items.agg(F.sum(line_amount()).alias("v"))
    lonely = (customers.select("customer_id").distinct()
              .join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
              .agg(F.count("*").alias("v")))
    j, r, c = (df.first()["v"] for df in (joined, revenue, lonely))
    measured = {"joined_rows": j or 0, "total_revenue": r, "customers_without_orders": c}
    return compare_totals(spark, measured, expected, "shop")


SHOP_CONTROL_TOTALS_SQL = """
SELECT 'joined_rows' AS measure,
       CAST((SELECT count(*) FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id) AS DECIMAL(38,2)) AS value,
       CAST(NULL AS DECIMAL(38,2)) AS expected, CAST(NULL AS BOOLEAN) AS passed
UNION ALL
SELECT 'total_revenue', CAST((SELECT sum(quantity * unit_price) FROM order_items) AS DECIMAL(38,2)), NULL, NULL
UNION ALL
SELECT 'customers_without_orders', CAST((SELECT count(DISTINCT customer_id) FROM customers c
       WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)) AS DECIMAL(38,2)),
       NULL, NULL
"""


def bank_control_totals(spark: SparkSession, source_dir: str,
                        expected: dict | None = None) -> DataFrame:
    """Credits, debits and net of completed transactions, every row counting."""
    tx = read_table(spark, source_dir, "bank_transactions").where(F.col("status") == "completed")
    a = F.col("amount")
    row = tx.agg(F.sum(F.when(a > 0, a)).alias("credits"), F.sum(F.when(a < 0, a)).alias("debits"),
                 F.sum(a).alias("net")).first()
    measured = {"credits": row["credits"], "debits": row["debits"], "net": row["net"]}
    return compare_totals(spark, measured, expected, "bank")


BANK_CONTROL_TOTALS_SQL = """
SELECT 'credits' AS measure, CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(38,2)) AS value,
       CAST(NULL AS DECIMAL(38,2)) AS expected, CAST(NULL AS BOOLEAN) AS passed
FROM bank_transactions WHERE status = 'completed'
UNION ALL
SELECT 'debits', CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(38,2)), NULL, NULL
FROM bank_transactions WHERE status = 'completed'
UNION ALL
SELECT 'net', CAST(sum(amount) AS DECIMAL(38,2)), NULL, NULL FROM bank_transactions WHERE status = 'completed'
"""

