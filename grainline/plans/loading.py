"""Replayable, validated loads of whole datasets.

A refresh reads every extract of a dataset with its declared schema, writes
the tables as a new version beside the current one, checks keys, foreign
keys, required columns and text dates on what was written, and publishes the
version only if every count is zero. Publishing is the creation of one marker
file, so the tables of a dataset become current together or not at all; a
failed or interrupted run leaves the previous version current and readable.
Values outside the documented sets are reported by ``check_domains`` and never
block a load. Datasets are independent units.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import DATASETS, TABLES
from grainline.model import DatasetSpec
from grainline.operators import integrity
from grainline.operators.layout import write_clustered
from grainline.operators.numbering import fill_missing_keys
from grainline.plans.bank import typed_transactions
from grainline.plans.clinic import typed_appointments
from grainline.plans.shop import typed_orders
from grainline.session import scratch_path
from grainline.sources import versioned
from grainline.sources.tables import read_table, typed

COUNTS = ["n_rows", "n_key_errors", "n_orphans", "n_null_errors", "n_bad_dates"]
REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
    + [T.StructField("published", T.BooleanType())])
ALL_REPORT_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), *REPORT_SCHEMA.fields])

TYPED_VIEWS = {"shop": typed_orders, "bank": typed_transactions, "clinic": typed_appointments}


class LoadFailed(RuntimeError):
    """A dataset did not pass its checks and was not published."""

    def __init__(self, message: str, rows: list):
        super().__init__(message)
        self.rows = rows


def table_checks(tables: dict[str, DataFrame], spec: DatasetSpec) -> list[tuple]:
    """(table_name, n_rows, n_key_errors, n_orphans, n_null_errors, n_bad_dates)."""
    rows = []
    for t in spec.tables:
        df = tables[t.name]
        per_key = df.groupBy(t.key).count()
        keys = per_key.agg(F.coalesce(F.sum(F.when(F.col(t.key).isNull() | (F.col("count") > 1),
                                                   F.col("count"))), F.lit(0)))
        # One reading counts rows, nulls and bad dates together.
        found = integrity.row_faults(df, t).first().asDict() | integrity.side_by_side({
            "n_key_errors": keys, "n_orphans": integrity.orphan_row_count(df, t, tables)}).first().asDict()
        rows.append((t.name, *[int(found[c]) for c in COUNTS]))
    return rows


def reload_dataset(spark: SparkSession, dataset: str, source_dir: str | Mapping[str, DataFrame],
                   warehouse: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Refresh one dataset into ``warehouse``; return its per-table report.

    With ``raise_on_failure`` a failed check raises ``LoadFailed`` naming the
    failed checks, after the report was computed and nothing was published.
    """
    spec = DATASETS[dataset]
    warehouse = warehouse or scratch_path(spark, "warehouse")
    version = versioned.new_version(spark, warehouse, spec.name)
    written = {t.name: versioned.write_table(read_table(spark, source_dir, t.name), version, t.name)
               for t in spec.tables}
    checked = table_checks(written, spec)
    ok = all(all(v == 0 for v in r[2:]) for r in checked)
    if ok:
        versioned.publish(spark, version, f"{spec.name} checks passed")
    current = versioned.current_version(spark, warehouse, spec.name)
    if current is not None:
        fact = spark.read.parquet(f"{current}/{spec.typed_table}")
        TYPED_VIEWS[spec.name](fact).createOrReplaceTempView(spec.typed_view)
    rows = [(*r, ok) for r in checked]
    if not ok and raise_on_failure:
        failed = [f"{r[0]}.{c}={v}" for r in checked for c, v in zip(COUNTS[1:], r[2:]) if v]
        raise LoadFailed(f"{spec.name} not published; failed checks: " + ", ".join(failed), rows)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def reload_shop_dataset(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        raise_on_failure: bool = False) -> DataFrame:
    """Validated all-or-nothing refresh of the five shop tables."""
    return reload_dataset(spark, "shop", source_dir, warehouse, raise_on_failure)


def reload_bank_dataset(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        raise_on_failure: bool = False) -> DataFrame:
    """Validated all-or-nothing refresh of accounts, merchants and transactions."""
    return reload_dataset(spark, "bank", source_dir, warehouse, raise_on_failure)


def reload_clinic_dataset(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          raise_on_failure: bool = False) -> DataFrame:
    """Validated all-or-nothing refresh of the four clinic tables."""
    return reload_dataset(spark, "clinic", source_dir, warehouse, raise_on_failure)


def load_all_datasets(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      dataset: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Refresh all three datasets, or only ``dataset``, each on its own.

    One dataset failing neither stops nor undoes another. A dataset that is
    missing, in whole or in part, cannot publish: it is reported with
    ``published`` false and no counts. With ``raise_on_failure`` the run raises
    after all selected datasets ran if any of them did not publish.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    if dataset is not None and dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(DATASETS)}")
    selected = [dataset] if dataset else list(DATASETS)
    rows, failures = [], []
    for name in selected:
        try:
            report = reload_dataset(spark, name, source_dir, warehouse).collect()
            rows.extend((name, *r) for r in report)
            if not all(r["published"] for r in report):
                failures.append(name)
        except Exception as error:
            failures.append(f"{name} ({error.__class__.__name__}: {error})")
            rows.extend((name, t, None, None, None, None, None, False)
                        for t in DATASETS[name].table_names)
    if failures and raise_on_failure:
        raise LoadFailed("datasets not published: " + "; ".join(failures), rows)
    return spark.createDataFrame(rows, ALL_REPORT_SCHEMA)


EVENT_ID_ORDER = ("event_time", "appointment_id", "event_type", "actor")
_HOLDS, _UNNUMBERED = "holds", "unnumbered"


def content_mark(df: DataFrame) -> str:
    """A short text that tells a table's rows apart from other tables', whatever
    their order and files."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    n, first, second = df.agg(F.count("*"), F.sum(row), F.sum(F.xxhash64(row).cast("decimal(38,0)"))).first()
    return f"{n}:{first or 0}:{second or 0}"


def assign_event_ids(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append a delivery of events, giving those without an id the ids after the
    highest in use, gap-free.

    New ids follow (event_time text, appointment_id, event_type, actor with
    nulls first); events that have an id keep it. The table in ``warehouse``, if
    there is one, is extended by the delivery and published as its next version.
    Only rows that it does not hold yet are added, so an extract that has grown
    since, one that comes again, or the table itself as input repeats nothing and
    gives no event a second id. For that, events delivered without an id are kept
    beside the table as they came. The numbering is a function of the rows alone: a
    rerun after a stop assigns the same ids.
    """
    name = "appointment_events"
    warehouse = warehouse or scratch_path(spark, "warehouse")
    delivery = read_table(spark, source_dir, name)
    mark = content_mark(delivery)
    version = versioned.current_version(spark, warehouse, name)
    held = versioned.note(spark, version).partition(f"{_HOLDS} ")[2].split() if version else []
    numbered, unnumbered = delivery.where("event_id IS NOT NULL"), delivery.where("event_id IS NULL")
    if version:
        current, known = (typed(spark.read.parquet(f"{version}/{t}"), TABLES[name]) for t in (name, _UNNUMBERED))
        if mark in held:
            return current
        new = unnumbered.exceptAll(known)
        events = current.unionByName(numbered.exceptAll(current)).unionByName(new)
        unnumbered = known.unionByName(new)
    else:
        events = delivery
    filled = fill_missing_keys(events, "event_id", [F.col(c).asc_nulls_first() for c in EVENT_ID_ORDER])
    version = versioned.new_version(spark, warehouse, name)
    written = versioned.write_table(filled, version, name)
    versioned.write_table(unnumbered, version, _UNNUMBERED)
    versioned.publish(spark, version, " ".join([_HOLDS, *held, mark, content_mark(written)]))
    return written


def cluster_order_items_by_order(spark: SparkSession, source_dir: str,
                                 target: str | None = None) -> DataFrame:
    """A copy of order_items laid out by order_id: each order in one file,
    files covering disjoint order_id ranges, rows sorted within each file."""
    items = read_table(spark, source_dir, "order_items")
    path = target or scratch_path(spark, "order_items_by_order")
    return write_clustered(items, "order_id", path)


def _reload_sql(spec: DatasetSpec) -> str:
    from grainline.plans.checks import _reader_sql
    parts = []
    for t in spec.tables:
        key_error = (f"{t.key} IS NULL OR {t.key} IN "
                     f"(SELECT {t.key} FROM {t.name} GROUP BY 1 HAVING count(*) > 1)")
        orphan = " OR ".join(
            f"({fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
            f"WHERE p.{fk.parent_key} = x.{fk.column}))" for fk in t.foreign_keys) or "false"
        nulls = " OR ".join(f"{c} IS NULL" for c in t.required) or "false"
        dates = " OR ".join(f"({c} IS NOT NULL AND ({_reader_sql(c, p)}) IS NULL)"
                            for c, p in t.text_dates.items()) or "false"
        parts.append(
            f"SELECT '{t.name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {key_error}) AS BIGINT) AS n_key_errors, "
            f"CAST(count(*) FILTER (WHERE {orphan}) AS BIGINT) AS n_orphans, "
            f"CAST(count(*) FILTER (WHERE {nulls}) AS BIGINT) AS n_null_errors, "
            f"CAST(count(*) FILTER (WHERE {dates}) AS BIGINT) AS n_bad_dates FROM {t.name} x")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH r AS ({body})\nSELECT *, bool_and(n_key_errors + n_orphans + n_null_errors "
            f"+ n_bad_dates = 0) OVER () AS published FROM r")


RELOAD_SHOP_DATASET_SQL = _reload_sql(DATASETS["shop"])
RELOAD_BANK_DATASET_SQL = _reload_sql(DATASETS["bank"])
RELOAD_CLINIC_DATASET_SQL = _reload_sql(DATASETS["clinic"])

LOAD_ALL_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, * FROM ({_reload_sql(spec)})" for name, spec in DATASETS.items())

ASSIGN_EVENT_IDS_SQL = """
WITH m AS (SELECT coalesce(max(event_id), 0) AS top FROM appointment_events)
SELECT event_id, appointment_id, event_type, event_time, actor
FROM appointment_events WHERE event_id IS NOT NULL
UNION ALL
SELECT CAST(m.top + row_number() OVER (ORDER BY event_time, appointment_id, event_type, actor NULLS FIRST)
            AS BIGINT), appointment_id, event_type, event_time, actor
FROM appointment_events, m WHERE event_id IS NULL
"""

CLUSTER_ORDER_ITEMS_BY_ORDER_SQL = "SELECT * FROM order_items"
