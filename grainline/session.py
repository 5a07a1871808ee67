"""Spark session defaults and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions; the
# session zone is pinned so text dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for inputs of many terabytes on a large cluster: many
# initial shuffle partitions that adaptive execution coalesces to the advisory
# size, larger scan splits, and RocksDB for streaming state (exact
# deduplication keeps every distinct row) that outgrows executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "grainline", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with the package defaults, plus ``CLUSTER_CONF`` when
    ``cluster`` is set; ``conf`` overrides both."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    profile = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in profile.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    It also becomes the SparkContext checkpoint directory when none is set, so
    ``DataFrame.checkpoint()`` writes there. Only a local-mode session without
    the setting falls back to a fresh temporary folder; on a cluster the
    setting is required, since a machine-local folder would be lost with its
    executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        path = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="grainline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
