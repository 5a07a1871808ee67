"""Latest lifecycle event of each appointment kept current over a stream.

Unreadable times are dropped, then rows are deduplicated on all columns with
no watermark, so late events and much later copies are handled exactly: the
state per appointment is the maximum of (time, lifecycle rank, type), which
does not depend on arrival order, and the count of distinct readable events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.dates import strict_minute
from grainline.plans.clinic import APPOINTMENT_LATEST_EVENT_SQL, lifecycle_rank
from grainline.session import scratch_path
from grainline.streaming.common import (compact_change_log, current_from_change_log, run_to_change_log,
                                        stream_table, use_rocksdb)

STATUS_COLUMNS = ["last_event_type", "last_event_time", "n_events"]


def status_stream(events: DataFrame) -> DataFrame:
    readable = events.where(strict_minute("event_time").isNotNull()).dropDuplicates()
    t = strict_minute("event_time")
    last = F.max(F.struct(t.alias("t"), lifecycle_rank(F.col("event_type")).alias("r"),
                          F.col("event_type")))
    return (readable.groupBy("appointment_id").agg(last.alias("last"), F.count("*").alias("n_events"))
            .select("appointment_id", F.col("last.event_type").alias("last_event_type"),
                    F.col("last.t").alias("last_event_time"), "n_events"))


def streaming_appointment_status(spark: SparkSession, source_dir: str, sink: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Run the lifecycle stream over everything available and return the
    current state of every appointment."""
    use_rocksdb(spark)
    sink = sink or scratch_path(spark, "appointment_status")
    stream = stream_table(spark, source_dir, "appointment_events", files_per_batch)
    run_to_change_log(status_stream(stream), sink, "appointment_status")
    return current_from_change_log(spark, sink, "appointment_id", STATUS_COLUMNS)



def compact_appointment_status(spark: SparkSession, sink: str) -> str:
    """Fold the sink's change log into a published snapshot."""
    return compact_change_log(spark, sink, "appointment_id", STATUS_COLUMNS)

# Once all input is processed the state equals the batch result.
STREAMING_APPOINTMENT_STATUS_SQL = APPOINTMENT_LATEST_EVENT_SQL
