"""Streaming jobs reach the batch result, survive restarts and repeat no row."""

import os

from pyspark.sql import functions as F

from grainline.plans.bank import signed_amounts_by_account
from grainline.plans.clinic import appointment_latest_event
from grainline.sources.tables import read_table
from grainline.streaming.appointment_status import streaming_appointment_status
from grainline.streaming.ledger import streaming_account_ledger
from tests.compare import assert_same_rows


def split_into_files(spark, source, table, target, parts):
    """Write ``table`` as ``parts`` files, then the first rows again as a late file."""
    df = read_table(spark, source, table)
    folder = os.path.join(target, table)
    df.repartition(parts).write.parquet(folder)
    return df, folder


def test_ledger_stream_equals_batch_after_restart(spark, tiny, tmp_path):
    src = str(tmp_path / "src")
    df = read_table(spark, tiny, "bank_transactions")
    folder = os.path.join(src, "bank_transactions")
    df.repartition(3).write.parquet(folder)
    sink = str(tmp_path / "sink")
    streaming_account_ledger(spark, src, sink)
    # Copies of already-seen rows arrive much later, with a new file.
    df.limit(200).coalesce(1).write.mode("append").parquet(folder)
    final = streaming_account_ledger(spark, src, sink)
    want = signed_amounts_by_account(spark, tiny)
    assert_same_rows(final.collect(), [tuple(r) for r in want.collect()], "ledger")


def test_status_stream_equals_batch(spark, tiny, tmp_path):
    src = str(tmp_path / "src")
    df = read_table(spark, tiny, "appointment_events")
    folder = os.path.join(src, "appointment_events")
    df.orderBy(F.desc("event_time")).repartition(2).write.parquet(folder)
    sink = str(tmp_path / "sink")
    streaming_appointment_status(spark, src, sink)
    df.limit(300).coalesce(1).write.mode("append").parquet(folder)
    final = streaming_appointment_status(spark, src, sink)
    want = appointment_latest_event(spark, tiny)
    assert_same_rows(final.collect(), [tuple(r) for r in want.collect()], "status")


def test_compaction_keeps_the_result_and_the_stream_resumes(spark, tiny, tmp_path):
    from grainline.streaming.ledger import compact_account_ledger
    src = str(tmp_path / "src")
    df = read_table(spark, tiny, "bank_transactions")
    folder = os.path.join(src, "bank_transactions")
    df.repartition(3).write.parquet(folder)
    sink = str(tmp_path / "sink")
    before = sorted(streaming_account_ledger(spark, src, sink).collect())
    compact_account_ledger(spark, sink)
    from grainline.streaming.common import current_from_change_log
    from grainline.streaming.ledger import LEDGER_COLUMNS
    assert sorted(current_from_change_log(spark, sink, "account_id", LEDGER_COLUMNS).collect()) == before
    df.limit(100).coalesce(1).write.mode("append").parquet(folder)
    final = streaming_account_ledger(spark, src, sink)
    want = signed_amounts_by_account(spark, tiny)
    assert_same_rows(final.collect(), [tuple(r) for r in want.collect()], "ledger")


def test_stream_reads_a_single_file_table(spark, tiny, tmp_path):
    final = streaming_account_ledger(spark, tiny, str(tmp_path / "sink"))
    assert final.count() == signed_amounts_by_account(spark, tiny).count()


def test_status_compaction_with_several_files_per_batch(spark, tiny, tmp_path):
    from grainline.streaming.appointment_status import compact_appointment_status
    src = str(tmp_path / "src")
    df = read_table(spark, tiny, "appointment_events")
    folder = os.path.join(src, "appointment_events")
    df.repartition(4).write.parquet(folder)
    sink = str(tmp_path / "sink")
    streaming_appointment_status(spark, src, sink, files_per_batch=2)
    compact_appointment_status(spark, sink)
    df.orderBy(F.desc("event_time")).limit(250).repartition(2).write.mode("append").parquet(folder)
    final = streaming_appointment_status(spark, src, sink, files_per_batch=2)
    want = appointment_latest_event(spark, tiny)
    assert_same_rows(final.collect(), [tuple(r) for r in want.collect()], "status")
