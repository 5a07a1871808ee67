"""Shared plumbing of the streaming jobs.

Results are written by ``foreachBatch`` as an append-only change log,
partitioned by batch id: each micro-batch appends the new values of the keys
it changed. A batch replayed after a stop appends the same rows again, so the
current result, the latest row per key, never counts anything twice. State
lives in the checkpoint under the sink, in RocksDB, so it may outgrow
executor memory.

``compact_change_log`` folds the log up to its last batch into a published
snapshot; readers then take the newest snapshot plus only the batches after
it, pruned by partition, so reading the current result does not grow with
the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.datasets import TABLES
from grainline.sources import fs, versioned
from grainline.sources.tables import table_path

BATCH_BYTES = 256 * 1024 ** 3
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read a table as a stream of its files, in file order.

    The table is found as the batch jobs find it, or as a folder
    ``<root>/<table>/``. It may be a folder of files; a single file is read
    through a glob so the stream source accepts it. Batches hold up to
    ``BATCH_BYTES`` of files, however many, unless ``files_per_batch`` is given.
    """
    path = f"{source_dir.rstrip('/')}/{table}"
    if not fs.is_dir(spark, path):
        path = table_path(spark, source_dir, table)
        if not fs.is_dir(spark, path):
            path = path[:-1] + "[t]"
    stream = spark.readStream.schema(TABLES[table].extract_schema)
    if files_per_batch:
        return stream.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return stream.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB)


def run_to_change_log(aggregated: DataFrame, sink: str, name: str) -> None:
    """Process everything available, appending changed keys per batch."""
    changes = f"{sink}/changes"

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(changes))

    query = (aggregated.writeStream.queryName(name).outputMode("update")
             .foreachBatch(append)
             .option("checkpointLocation", f"{sink}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _latest_snapshot(spark: SparkSession, sink: str) -> tuple[str | None, int]:
    version = versioned.current_version(spark, sink, "snapshots")
    if version is None:
        return None, -1
    return f"{version}/state", int(fs.read_text(spark, f"{version}/{versioned.MARKER}").split()[-1])


def _log_since(spark: SparkSession, sink: str, key: str, columns: list[str]) -> DataFrame:
    snapshot, upto = _latest_snapshot(spark, sink)
    parts = []
    if fs.exists(spark, f"{sink}/changes"):
        parts.append(spark.read.parquet(f"{sink}/changes").where(F.col("batch_id") > upto)
                     .select(key, *columns, "batch_id"))
    if snapshot is not None:
        parts.append(spark.read.parquet(snapshot).select(key, *columns, "batch_id"))
    if not parts:
        raise FileNotFoundError(f"{sink} holds no processed batch yet")
    log = parts[0]
    for other in parts[1:]:
        log = log.unionByName(other)
    return log


def current_from_change_log(spark: SparkSession, sink: str, key: str, columns: list[str]) -> DataFrame:
    """The latest value of every key: newest snapshot plus later batches."""
    log = _log_since(spark, sink, key, columns)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return log.groupBy(key).agg(latest.alias("v")).select(key, *[F.col(f"v.{c}").alias(c) for c in columns])


def compact_change_log(spark: SparkSession, sink: str, key: str, columns: list[str]) -> str:
    """Write the current result with its batch ids as a new published
    snapshot covering every batch so far; return the snapshot's folder."""
    log = _log_since(spark, sink, key, columns)
    upto = log.agg(F.max("batch_id")).first()[0]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns], F.col("batch_id")), F.col("batch_id"))
    state = log.groupBy(key).agg(latest.alias("v")).select(
        key, *[F.col(f"v.{c}").alias(c) for c in columns], F.col("v.batch_id").alias("batch_id"))
    version = versioned.new_version(spark, sink, "snapshots")
    versioned.write_table(state, version, "state")
    versioned.publish(spark, version, f"upto {upto}")
    return version
