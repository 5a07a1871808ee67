"""Typed tables that grow by deliveries, each of which counts once.

    <warehouse>/<table>/deliveries/<mark>/v00000001/rows/part-*.parquet
    <warehouse>/<table>/deliveries/<mark>/v00000001/quarantine/part-*.parquet
    <warehouse>/<table>/deliveries/<mark>/v00000001/_PUBLISHED

A delivery's folder is named after its content, so one that comes again finds
itself there and adds nothing. Its rows belong to the table once its marker is
written, which happens last: a run stopped before leaves the table as it was,
and the next run writes the delivery anew. Rows held already are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.model import TableSpec
from grainline.sources import fs, versioned
from grainline.sources.tables import create_table, typed

ROWS, QUARANTINE = "rows", "quarantine"
_CREATED = "created"


def content_name(rows: DataFrame) -> str:
    """A name for the content of ``rows``: equal for equal rows in any order and
    number of files, different for others."""
    nulls = [F.col(c).isNull() for c in rows.columns]
    row = F.xxhash64(*rows.columns, *nulls)
    n, first, second = rows.agg(F.count("*"), *[F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0))
                                                for h in (row, F.xxhash64(row))]).first()
    return f"{n}_{first}_{second}"


def _root(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/{spec.name}/deliveries"


def ensure_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> None:
    """Create the table, empty and typed, if there is none."""
    root = _root(warehouse, spec)
    if versioned.current_version(spark, root, _CREATED) is None:
        version = versioned.new_version(spark, root, _CREATED)
        create_table(spark, spec, f"{version}/{ROWS}")
        versioned.publish(spark, version, "created")


def read_deliveries(spark: SparkSession, warehouse: str, spec: TableSpec, part: str = ROWS) -> DataFrame | None:
    """The table as all its deliveries make it, or with ``QUARANTINE`` the rows set
    aside; None if nothing was written."""
    root = _root(warehouse, spec)
    versions = [versioned.current_version(spark, root, name) for name in fs.list_dirs(spark, root)]
    paths = [f"{v}/{part}" for v in versions if v and fs.exists(spark, f"{v}/{part}")]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return typed(rows, spec) if part == ROWS else rows


def held_delivery(spark: SparkSession, warehouse: str, spec: TableSpec, name: str) -> str | None:
    """The folder of the delivery ``name``, None if the table does not hold it."""
    return versioned.current_version(spark, _root(warehouse, spec), name)


def add_delivery(spark: SparkSession, warehouse: str, spec: TableSpec, name: str, rows: DataFrame,
                 quarantine: DataFrame) -> str:
    """Append ``rows`` as the delivery ``name`` and keep what was set aside beside
    them. Returns the delivery's folder."""
    version = versioned.new_version(spark, _root(warehouse, spec), name)
    versioned.write_table(rows, version, ROWS)
    versioned.write_table(quarantine, version, QUARANTINE)
    versioned.publish(spark, version, f"delivery {name}")
    return version
