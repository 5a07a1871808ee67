"""The data dictionary: grain and meaning of tables, columns and typed views,
stored as catalog comments and read back from the catalog as a table, with
the row count of every table and the null count of every column measured on
the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import DATASETS
from grainline.model import DATE
from grainline.session import scratch_path
from grainline.sources.tables import table_path

# The databases of the dictionary start with this, apart from any a user may have.
NAMESPACE = "grainline_"
_MADE_BY = "grainline.made"
PROPERTY = f"'{_MADE_BY}' = 'true'"

VIEW_NOTES = {
    "orders_typed": "shop_orders with order_date read strictly as a date; unreadable dates are null",
    "transactions_typed": "bank_transactions with transaction_date read strictly as a date",
    "appointments_typed": "appointments with scheduled_at read strictly as a local timestamp without zone",
}

_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "dataset", "object_type", "object_name", "column_name", "data_type", "comment")])


def _strict_sql(column: str, pattern: str) -> str:
    if pattern == DATE:
        return (f"CASE WHEN {column} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z' "
                f"THEN try_to_date({column}, 'yyyy-MM-dd') END")
    parts = ", ".join(f"CAST(substr({column}, {s}, {n}) AS INT)"
                      for s, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2)))
    return (f"CASE WHEN {column} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}\\z' "
            f"THEN try_make_timestamp_ntz({parts}, 0) END")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _made_here(spark: SparkSession, name: str) -> bool:
    return any(r["key"] == _MADE_BY for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def claim(spark: SparkSession, database: str, names: list[str]) -> list[str]:
    """Those of ``names`` that the database holds already. All of them must be this
    library's own; others stop the job and stay as they are. A property marks its
    tables and views, so their comments may be reworded."""
    present = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary and t.name in names]
    foreign = [name for name in present if not _made_here(spark, f"{database}.{name}")]
    if foreign:
        raise ValueError(f"not made by this job, left unchanged: {database}.{', '.join(foreign)}")
    return present


def create_view(spark: SparkSession, name: str, statement: str, comment: str, columns: str = "") -> None:
    """Create or replace a catalog view that ``claim`` recognises later."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} {columns} COMMENT {_quote(comment)} TBLPROPERTIES ({PROPERTY}) "
              f"AS {statement}")


def register_dataset(spark: SparkSession, dataset: str, paths: dict[str, str], location: str) -> None:
    """Point the tables of the database ``grainline_<dataset>`` at ``paths`` and
    recreate its typed view. All carry their comments. A table that exists already is
    moved to its new path in one step and stays readable throughout."""
    spec, database = DATASETS[dataset], NAMESPACE + dataset
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote(location + '/' + dataset)}")
    present = claim(spark, database, [*spec.table_names, spec.typed_view])
    for t in spec.tables:
        name, path = f"{database}.{t.name}", _quote(paths[t.name])
        if t.name in present and spark.table(name).dtypes == [(c.name, c.dtype.simpleString()) for c in t.columns]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {path}")
            spark.sql(f"COMMENT ON TABLE {name} IS {_quote(t.grain)}")
            spark.catalog.refreshTable(name)
            continue
        columns = ", ".join(f"{c.name} {c.dtype.simpleString()} COMMENT {_quote(c.comment)}" for c in t.columns)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {path} COMMENT {_quote(t.grain)} "
                  f"TBLPROPERTIES ({PROPERTY})")
    fact = spec.table(spec.typed_table)
    select = ", ".join(
        f"{_strict_sql(c.name, fact.text_dates[c.name])} AS {c.name}" if c.name in fact.text_dates
        else c.name for c in fact.columns)
    columns = ", ".join(f"{c.name} COMMENT {_quote(c.comment)}" for c in fact.columns)
    create_view(spark, f"{database}.{spec.typed_view}", f"SELECT {select} FROM {database}.{fact.name}",
                VIEW_NOTES[spec.typed_view], f"({columns})")


def register_catalog(spark: SparkSession, source_dir: str, location: str | None = None) -> None:
    """Create one database per dataset, ``grainline_<dataset>``, whose tables are the
    extracts in ``source_dir``."""
    location = location or scratch_path(spark, "catalog")
    for name, spec in DATASETS.items():
        register_dataset(spark, name, {t: table_path(spark, source_dir, t) for t in spec.table_names}, location)


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the catalog, then list every table, view and column with its
    comment as stored in the catalog, its rows (tables and their columns) and
    its nulls (columns of tables)."""
    from grainline.plans.checks import null_profile
    register_catalog(spark, source_dir)
    rows = []
    for name, spec in DATASETS.items():
        for table in spark.catalog.listTables(NAMESPACE + name):
            if table.isTemporary or table.name not in (*spec.table_names, spec.typed_view):
                continue
            kind = "view" if table.tableType == "VIEW" else "table"
            comment = table.description
            if kind == "view":
                comment = VIEW_NOTES.get(table.name, comment)
            rows.append((name, kind, table.name, None, None, comment))
            for col in spark.catalog.listColumns(f"{NAMESPACE}{name}.{table.name}"):
                rows.append((name, "column", table.name, col.name, col.dataType, col.description))
    described = spark.createDataFrame(rows, _SCHEMA)
    measured = null_profile(spark, source_dir).select(
        F.col("table_name").alias("object_name"), F.col("column_name"), "n_rows", "n_null")
    per_table = measured.groupBy("object_name").agg(F.max("n_rows").alias("table_rows"))
    return (described.join(measured, ["object_name", "column_name"], "left")
            .join(per_table, "object_name", "left")
            .select(*_SCHEMA.fieldNames(),
                    F.when(F.col("object_type") != "view", F.col("table_rows")).alias("n_rows"),
                    "n_null"))
