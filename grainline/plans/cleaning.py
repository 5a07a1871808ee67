"""Clean raw extracts, so that the all-or-nothing load can publish them.

Exact repeats count once. Every other row that breaks a constraint is set aside
under the first fault it has: its key is missing or shared with a differing row, a
required value is missing, a text date names no day, or it refers to a row that is
missing or set aside itself. The last fault spreads from parents to children, so
tables are cleaned parents first, and within a table that refers to itself the
fault follows the chain of parents to any depth.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.datasets import DATASETS, TABLES
from grainline.functions.dates import is_bad_text_date
from grainline.model import DatasetSpec, TableSpec
from grainline.operators.dedup import distinct_rows
from grainline.operators.integrity import any_of, orphan_values, violating_keys
from grainline.operators.numbering import fill_missing_keys
from grainline.operators.skew import skew_join
from grainline.plans.loading import EVENT_ID_ORDER
from grainline.session import scratch_path, shared_dir
from grainline.sources.tables import read_table, typed

KEY, NULL, BAD_DATE, ORPHAN = FAULTS = ("key", "null", "bad date", "orphan")
FAULT = "fault"
# Up to so many faulty values of a column are sent to every task.
BROADCAST_VALUES = 2_000_000

_SCHEMA = T.StructType([T.StructField("table_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in (
    "n_rows", "n_repeats", "n_key_errors", "n_null_errors", "n_bad_dates", "n_orphans", "n_clean")])


def _marked(rows: DataFrame, faulty: DataFrame, key: str, path: str) -> DataFrame:
    """``rows`` with the other column of ``faulty``, which holds each ``key`` once.

    Faulty values are few as a rule. They are stored in ``path`` and counted first, so that
    ``rows`` are shuffled only where there are too many to send to every task. Adaptive
    execution then splits the rows of a frequent value; rows without one are spread."""
    faulty.write.parquet(path)
    faulty = rows.sparkSession.read.parquet(path)
    if faulty.count() <= BROADCAST_VALUES:
        return rows.join(F.broadcast(faulty), key, "left")
    return skew_join(rows, faulty, key, "left", hot={})


def _own_faults(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """The distinct rows of ``df`` with the first fault that shows in the table alone.

    A row that has its key to itself repeats no other, so only rows without a key or with
    one that comes again are shuffled to tell repeats from differing rows."""
    again = violating_keys(df, spec).where(F.col(spec.key).isNotNull()).select(spec.key, F.lit(True).alias("_again"))
    marked = _marked(df, again, spec.key, f"{path}/again")
    alone = F.col(spec.key).isNotNull() & F.col("_again").isNull()
    distinct_rows(marked.where(~alone).drop("_again")).write.parquet(f"{path}/distinct")
    others = typed(df.sparkSession.read.parquet(f"{path}/distinct"), spec)
    shared = violating_keys(others, spec).where(F.col(spec.key).isNotNull()).select(spec.key, F.lit(True).alias("_shared"))
    rows = marked.where(alone).select(*df.columns, F.lit(None).cast("boolean").alias("_shared")).unionByName(
        others.join(shared, spec.key, "left"))
    required = [c for c in spec.required if c != spec.key]
    no_key = F.lit(False) if spec.key_assigned else F.col(spec.key).isNull()
    return rows.withColumn(
        FAULT, F.when(no_key | F.col("_shared"), KEY)
        .when(any_of([F.col(c).isNull() for c in required]), NULL)
        .when(any_of([is_bad_text_date(F.col(c), p) for c, p in spec.text_dates.items()]), BAD_DATE)).drop("_shared")


def broken_chains(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Keys (``key``) of the rows whose chain of parents leads out of ``rows``.

    Each step doubles the length of chain looked at. Chains that come back to a row
    of their own are not broken. ``key`` is unique and not null."""
    shared_dir(rows.sparkSession)
    chains = rows.select(key, F.col(parent).alias("_up"), F.lit(False).alias("_broken")).checkpoint()
    longest, reach = chains.count(), 1
    while reach <= 2 * longest and not chains.where("_up IS NOT NULL").isEmpty():
        above = chains.select(F.col(key).alias("_node"), F.col("_up").alias("_next"), F.col("_broken").alias("_lost"))
        missing = F.col("_up").isNotNull() & F.col("_node").isNull()
        chains = chains.join(above, F.col("_up") == F.col("_node"), "left").select(
            key, F.when(~F.coalesce("_lost", F.lit(False)), F.col("_next")).alias("_up"),
            (F.col("_broken") | missing | F.coalesce("_lost", F.lit(False))).alias("_broken")).checkpoint()
        reach *= 2
    return chains.where("_broken").select(key)


def _judged(df: DataFrame, spec: TableSpec, clean: dict[str, DataFrame], path: str) -> DataFrame:
    """The distinct rows of ``df`` with their ``fault``, written to ``path``."""
    values = f"{path.removesuffix('.parquet')}-faulty"
    rows = _own_faults(df, spec, f"{values}/own/{spec.key}")
    for fk in spec.foreign_keys:
        if fk.parent != spec.name:
            lost = orphan_values(df, fk.column, clean[fk.parent], fk.parent_key).select(
                F.col("orphan_value").alias(fk.column), F.lit(True).alias("_lost"))
            rows = _marked(rows, lost, fk.column, f"{values}/parents/{fk.column}").withColumn(
                FAULT, F.coalesce(FAULT, F.when(F.col("_lost"), ORPHAN))).drop("_lost")
    rows.select(*spec.column_names, FAULT).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    for fk in spec.foreign_keys:
        if fk.parent == spec.name:
            lost = broken_chains(rows.where(F.col(FAULT).isNull()), spec.key, fk.column).withColumn("_lost", F.lit(True))
            rows = rows.join(lost, spec.key, "left").withColumn(
                FAULT, F.coalesce(FAULT, F.when(F.col("_lost"), ORPHAN))).drop("_lost")
    return rows


def _clean_dataset(spark: SparkSession, source_dir: str, target: str, dataset: DatasetSpec) -> list[tuple]:
    report, clean = [], {}
    for spec in dataset.tables:
        df = read_table(spark, source_dir, spec.name)
        judged = _judged(df, spec, clean, f"{target}/judged/{spec.name}.parquet")
        kept = judged.where(F.col(FAULT).isNull()).drop(FAULT)
        if spec.key_assigned:
            kept = fill_missing_keys(kept, spec.key, [F.col(c).asc_nulls_first() for c in EVENT_ID_ORDER],
                                     start_after=df.agg(F.max(spec.key)).first()[0] or 0)
        kept.write.parquet(f"{target}/clean/{spec.name}.parquet")
        clean[spec.name] = typed(spark.read.parquet(f"{target}/clean/{spec.name}.parquet"), spec)
        judged.where(F.col(FAULT).isNotNull()).select(
            F.lit(spec.name).alias("table_name"), FAULT, *spec.column_names).write.parquet(
            f"{target}/quarantine/{spec.name}.parquet")
        counts = dict(judged.groupBy(FAULT).count().collect())
        n_rows = df.count()
        report.append((spec.name, n_rows, n_rows - sum(counts.values()), *(counts.get(f, 0) for f in (*FAULTS, None))))
    return report


def clean_tables(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Clean all extracts of ``source_dir`` into the new folder ``target``:
    ``clean/<table>.parquet`` as the load reads it, ``quarantine/<table>.parquet`` with
    ``table_name`` and ``fault`` before the row. Returns one row of counts per table.

    Clean rows whose key the load assigns get the ids after the highest in use. No
    table refers to another dataset, so the datasets are cleaned side by side."""
    shared_dir(spark)
    with ThreadPoolExecutor(len(DATASETS)) as pool:
        reports = pool.map(lambda dataset: _clean_dataset(spark, source_dir, target, dataset), DATASETS.values())
        return spark.createDataFrame([row for report in reports for row in report], _SCHEMA)


def clean_extracts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """How many rows of each table are repeats, faulty and clean, after cleaning them
    into ``target`` (see ``clean_tables``)."""
    return clean_tables(spark, source_dir, target or scratch_path(spark, "clean"))


def _judged_sql() -> tuple[str, str]:
    """The tables ``ok_<table>`` of clean rows as common table expressions, and the counts
    over them. Tables are judged parents first; one that refers to itself is searched downwards."""
    from grainline.plans.checks import _reader_sql
    parts, counts = [], []
    for t in TABLES.values():
        no_key = "false" if t.key_assigned else f"{t.key} IS NULL"
        nulls = " OR ".join(f"{c} IS NULL" for c in t.required if c != t.key) or "false"
        dates = " OR ".join(f"({c} IS NOT NULL AND ({_reader_sql(c, p)}) IS NULL)" for c, p in t.text_dates.items())
        orphan = " OR ".join(f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_key} FROM ok_{fk.parent}))"
                             for fk in t.foreign_keys if fk.parent != t.name) or "false"
        parts.append(f"""j_{t.name} AS (SELECT *, CASE
            WHEN {no_key} OR ({t.key} IS NOT NULL AND count(*) OVER (PARTITION BY {t.key}) > 1) THEN '{KEY}'
            WHEN {nulls} THEN '{NULL}' WHEN {dates or 'false'} THEN '{BAD_DATE}' WHEN {orphan} THEN '{ORPHAN}' END AS fault
            FROM (SELECT DISTINCT * FROM {t.name}))""")
        own = [fk for fk in t.foreign_keys if fk.parent == t.name]
        judged = f"j_{t.name}"
        if own:
            column = own[0].column
            parts.append(f"""lost_{t.name} AS (
                SELECT {t.key} FROM j_{t.name} WHERE fault IS NULL AND {column} IS NOT NULL
                    AND {column} NOT IN (SELECT {t.key} FROM j_{t.name} WHERE fault IS NULL)
                UNION SELECT c.{t.key} FROM j_{t.name} c JOIN lost_{t.name} p ON c.{column} = p.{t.key} WHERE c.fault IS NULL)""")
            judged = (f"(SELECT * REPLACE (CASE WHEN fault IS NULL AND {t.key} IN (SELECT {t.key} FROM lost_{t.name}) "
                      f"THEN '{ORPHAN}' ELSE fault END AS fault) FROM j_{t.name})")
        parts.append(f"ok_{t.name} AS (SELECT * FROM {judged} WHERE fault IS NULL)")
        faults = ", ".join(f"count(*) FILTER (WHERE fault = '{f}')" for f in FAULTS)
        counts.append(f"""SELECT '{t.name}' AS table_name, (SELECT count(*) FROM {t.name}) AS n_rows,
            (SELECT count(*) FROM {t.name}) - count(*) AS n_repeats, {faults}, count(*) FILTER (WHERE fault IS NULL)
            FROM {judged}""")
    return "WITH RECURSIVE " + ", ".join(parts), " UNION ALL ".join(counts)


CLEAN_ROWS_SQL, _COUNTS_SQL = _judged_sql()
CLEAN_EXTRACTS_SQL = (f"{CLEAN_ROWS_SQL}, counted({', '.join(_SCHEMA.fieldNames())}) AS ({_COUNTS_SQL})\n"
                      f"SELECT * FROM counted")
