"""Analysis views that users query by name, such as ``grainline_shop.vue_commande``.

They are catalog views over the tables of the data dictionary, so they outlive
the session that made them and always show the current state of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.datasets import DATASETS
from grainline.plans.bank import COMPLETED, SIGNED_NOTES
from grainline.plans.dictionary import NAMESPACE, claim, create_view, register_catalog
from grainline.plans.shop import FANOUT_NOTES
from grainline.plans.sqltext import MONEY


def _readings(row: str, notes: dict[str, str]) -> str:
    """One (measure, value, reading) row per column of the one-row query ``row``."""
    cells = ", ".join(f"'{measure}', {measure}, '{note}'" for measure, note in notes.items())
    return f"SELECT stack({len(notes)}, {cells}) AS (measure, value, reading) FROM ({row})"


def _fanout(parent: str, child: str, key: str) -> str:
    return _readings(f"""
        SELECT coalesce(sum(a), 0) AS parent_rows, coalesce(sum(a * b), 0) AS joined_rows,
               count(b) AS distinct_joined_parents
        FROM (SELECT {key}, count(*) AS a FROM {parent} GROUP BY {key})
        LEFT JOIN (SELECT {key}, count(*) AS b FROM {child} GROUP BY {key}) USING ({key})""", FANOUT_NOTES)


SHOP, BANK, CLINIC = (NAMESPACE + name for name in ("shop", "bank", "clinic"))

# Name and statement of each view that is not the typed view of its dataset.
ANALYSIS_VIEWS = {
    "shop": {
        "vue_commande": f"""
            SELECT order_id, customer_id, n_lines, CAST(amount AS {MONEY}) AS order_total
            FROM (SELECT order_id, count(*) AS n_lines, sum(quantity * unit_price) AS amount
                  FROM (SELECT DISTINCT * FROM {SHOP}.order_items) GROUP BY order_id)
            JOIN (SELECT DISTINCT order_id, customer_id FROM {SHOP}.shop_orders) USING (order_id)""",
        "vue_ca_client": f"""
            SELECT customer_id, CAST(sum(order_total) AS {MONEY}) AS revenue
            FROM {SHOP}.vue_commande GROUP BY customer_id""",
        "v_fanout_demo": _fanout(f"{SHOP}.shop_orders", f"{SHOP}.order_items", "order_id"),
    },
    "bank": {
        "v_signed_amounts_demo": _readings(f"""
            SELECT CAST(sum(amount) AS {MONEY}) AS net,
                   CAST(sum(amount) FILTER (WHERE amount > 0) AS {MONEY}) AS credits,
                   CAST(sum(amount) FILTER (WHERE amount < 0) AS {MONEY}) AS debits,
                   CAST(sum(abs(amount)) AS {MONEY}) AS volume
            FROM (SELECT DISTINCT transaction_id, amount FROM {BANK}.bank_transactions
                  WHERE status = '{COMPLETED}')""", SIGNED_NOTES),
    },
    "clinic": {
        "v_fanout_demo": _fanout(f"{CLINIC}.appointments", f"{CLINIC}.appointment_events", "appointment_id"),
    },
}


COMMENT = "analysis view published by grainline"


def create_views(spark: SparkSession, dataset: str) -> None:
    """Create or replace the analysis views of ``dataset`` over its catalog tables. A
    table or view of the same name that this library did not make stops it and stays
    as it is."""
    claim(spark, NAMESPACE + dataset, list(ANALYSIS_VIEWS[dataset]))
    for name, statement in ANALYSIS_VIEWS[dataset].items():
        create_view(spark, f"{NAMESPACE}{dataset}.{name}", statement, COMMENT)


def view_names(dataset: str) -> list[str]:
    return [*ANALYSIS_VIEWS[dataset], DATASETS[dataset].typed_view]


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the views of all three datasets over the extracts in ``source_dir``;
    return the rows read back through each name. Publishing again replaces them."""
    register_catalog(spark, source_dir)
    for dataset in DATASETS:
        create_views(spark, dataset)
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{name}' AS view_name, count(*) AS n_rows FROM {NAMESPACE}{dataset}.{name}"
        for dataset in DATASETS for name in view_names(dataset)))
