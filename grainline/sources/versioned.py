"""Versioned tables with an atomic publish step.

Parquet has no multi-table transaction, so a set of tables is published by
version folders and a marker file:

    <root>/<name>/v00000003/<table>/part-*.parquet
    <root>/<name>/v00000003/_PUBLISHED

A version is current only once its marker exists, and the marker is created
last, after every table of the set was written and checked. A run stopped at
any point therefore leaves either a complete published version or an
unpublished folder that readers ignore; the previous version stays current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from grainline.sources import fs

MARKER = "_PUBLISHED"


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, f"{root}/{name}") if d.startswith("v")]


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest published version of ``name``, or None."""
    for v in reversed(_versions(spark, root, name)):
        if fs.exists(spark, f"{root}/{name}/{v}/{MARKER}"):
            return f"{root}/{name}/{v}"
    return None


def new_version(spark: SparkSession, root: str, name: str) -> str:
    """A fresh version folder, numbered after every existing one."""
    versions = _versions(spark, root, name)
    last = int(versions[-1][1:]) if versions else 0
    return f"{root}/{name}/v{last + 1:08d}"


def write_table(df: DataFrame, version: str, table: str) -> DataFrame:
    """Write ``df`` into the version folder and return it read back."""
    path = f"{version}/{table}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, version: str, note: str = "") -> None:
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    fs.create_marker(spark, f"{version}/{MARKER}", f"{stamp} {note}".strip())


def note(spark: SparkSession, version: str) -> str:
    """The note a version was published with."""
    return fs.read_text(spark, f"{version}/{MARKER}").partition(" ")[2]


def read_current(spark: SparkSession, root: str, name: str, table: str) -> DataFrame | None:
    version = current_version(spark, root, name)
    return None if version is None else spark.read.parquet(f"{version}/{table}")
