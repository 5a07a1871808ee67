"""From raw extracts to databases ready to query, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.datasets import DATASETS
from grainline.plans.bank import COMPLETED
from grainline.plans.cleaning import CLEAN_ROWS_SQL, clean_tables
from grainline.plans.dictionary import NAMESPACE, register_dataset
from grainline.plans.loading import reload_dataset
from grainline.plans.sqltext import MONEY
from grainline.plans.views import create_views, view_names
from grainline.session import scratch_path
from grainline.sources import versioned

# One-row statements over the tables of a dataset; {0} stands for its database.
CONTROL_TOTALS = {
    "shop": {
        "joined_rows": "SELECT count(*) FROM {0}shop_orders JOIN {0}order_items USING (order_id)",
        "total_revenue": "SELECT sum(quantity * unit_price) FROM {0}order_items",
        "customers_without_orders": "SELECT count(*) FROM {0}customers c WHERE NOT EXISTS "
                                    "(SELECT 1 FROM {0}shop_orders o WHERE o.customer_id = c.customer_id)",
    },
    "bank": {
        "credits": f"SELECT sum(amount) FROM {{0}}bank_transactions WHERE status = '{COMPLETED}' AND amount > 0",
        "debits": f"SELECT sum(amount) FROM {{0}}bank_transactions WHERE status = '{COMPLETED}' AND amount < 0",
        "net": f"SELECT sum(amount) FROM {{0}}bank_transactions WHERE status = '{COMPLETED}'",
    },
    "clinic": {},
}


def build_databases(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the extracts of ``source_dir``, publish each dataset whole or not at all,
    and recreate tables and views by name over what is published. Returns the rows of
    each table and view, and the control totals, all read by name.

    Faulty rows stay in the ``quarantine`` of a new folder below the warehouse. Names
    move to a new version only after it is published, so a failed or stopped run leaves
    them on the one before; a dataset that was never published is not reported. The same
    extracts give the same values again, new event ids included.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    cleaned = versioned.new_version(spark, warehouse, "cleaned")
    clean_tables(spark, source_dir, cleaned)
    statements = []
    for dataset, spec in DATASETS.items():
        reload_dataset(spark, dataset, f"{cleaned}/clean", warehouse)
        current = versioned.current_version(spark, warehouse, dataset)
        if current is None:
            continue
        register_dataset(spark, dataset, {t: f"{current}/{t}" for t in spec.table_names}, f"{warehouse}/catalog")
        create_views(spark, dataset)
        prefix = f"{NAMESPACE}{dataset}."
        measures = {name: f"SELECT count(*) FROM {prefix}{name}" for name in (*spec.table_names, *view_names(dataset))}
        measures |= {name: statement.format(prefix) for name, statement in CONTROL_TOTALS[dataset].items()}
        statements += [f"SELECT '{dataset}' AS dataset, '{name}' AS measure, CAST(({statement}) AS {MONEY}) AS value"
                       for name, statement in measures.items()]
    if not statements:
        return spark.createDataFrame([], f"dataset string, measure string, value {MONEY}")
    return spark.sql("\nUNION ALL\n".join(statements))


def _build_databases_sql() -> str:
    """The same figures from the clean rows; views are counted by what they list."""
    views = {
        ("shop", "vue_commande"): "SELECT count(DISTINCT order_id) FROM ok_order_items",
        ("shop", "vue_ca_client"): "SELECT count(DISTINCT customer_id) FROM ok_shop_orders JOIN ok_order_items USING (order_id)",
        ("shop", "v_fanout_demo"): "SELECT 3", ("clinic", "v_fanout_demo"): "SELECT 3",
        ("bank", "v_signed_amounts_demo"): "SELECT 4",
    }
    rows = {(d, t): f"SELECT count(*) FROM ok_{t}" for d, spec in DATASETS.items() for t in spec.table_names} | views
    rows |= {(d, spec.typed_view): f"SELECT count(*) FROM ok_{spec.typed_table}" for d, spec in DATASETS.items()}
    rows |= {(d, name): statement.format("ok_") for d, totals in CONTROL_TOTALS.items() for name, statement in totals.items()}
    return CLEAN_ROWS_SQL + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dataset, '{name}' AS measure, CAST(({statement}) AS DECIMAL(38,2)) AS value"
        for (d, name), statement in rows.items())


BUILD_DATABASES_SQL = _build_databases_sql()
