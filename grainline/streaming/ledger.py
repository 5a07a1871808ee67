"""Per-account net, credits, debits and volume kept current over a stream.

Completed rows are deduplicated on all columns with no watermark, so a copy
that arrives long after the original is still dropped, and late rows with
old dates still count. The final state equals the batch readings per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.plans.bank import SIGNED_AMOUNTS_BY_ACCOUNT_SQL, COMPLETED, signed_sums
from grainline.session import scratch_path
from grainline.streaming.common import (compact_change_log, current_from_change_log, run_to_change_log,
                                        stream_table, use_rocksdb)

LEDGER_COLUMNS = ["net", "credits", "debits", "volume"]


def ledger_stream(transactions: DataFrame) -> DataFrame:
    completed = transactions.where(F.col("status") == COMPLETED).dropDuplicates()
    return completed.groupBy("account_id").agg(*signed_sums())


def streaming_account_ledger(spark: SparkSession, source_dir: str, sink: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Run the ledger stream over everything available under ``source_dir``
    and return the current ledger. Rerunning with the same ``sink`` resumes
    from its checkpoint and reads only new files."""
    use_rocksdb(spark)
    sink = sink or scratch_path(spark, "account_ledger")
    stream = stream_table(spark, source_dir, "bank_transactions", files_per_batch)
    run_to_change_log(ledger_stream(stream), sink, "account_ledger")
    return current_from_change_log(spark, sink, "account_id", LEDGER_COLUMNS)



def compact_account_ledger(spark: SparkSession, sink: str) -> str:
    """Fold the sink's change log into a published snapshot."""
    return compact_change_log(spark, sink, "account_id", LEDGER_COLUMNS)

# Once all input is processed the state equals the batch result.
STREAMING_ACCOUNT_LEDGER_SQL = SIGNED_AMOUNTS_BY_ACCOUNT_SQL
