"""Tests for running turnover across rate-limited micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.plans.order_streams import stream_paced_catch_up
from shoptide.sources.topics import FolderTopic
from shoptide.streaming import turnover
from shoptide.streaming.runtime import StreamSettings
from tests.effort import measured
from tests.support import make_dataframe, make_order_message, collect_sorted_rows

BACKLOG = [make_order_message(n, n, "a", 1, "1") for n in range(16)]
EXPECTED_JOURNAL = [(n, 1 + n // 4, 1, 4 + n // 4 * 4) for n in range(16)]


def test_small_batch_runs_one_spark_job_per_sink(spark, tmp_path):
    make_dataframe(spark, "order_messages", BACKLOG).write.parquet(
        f"{tmp_path}/order_messages.parquet"
    )
    with measured(spark, tmp_path) as metrics:
        journal_df = stream_paced_catch_up(spark, str(tmp_path), messages_per_batch=4)
    assert collect_sorted_rows(journal_df) == EXPECTED_JOURNAL
    num_restore_jobs, num_batches, num_sinks = 3, 4, 3
    assert 0 < metrics.jobs <= num_restore_jobs + num_batches * num_sinks


def test_batch_is_replayed_if_a_write_concurrent_with_publishers_fails(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(
        "orders", f"{tmp_path}/orders", max_messages_per_batch=4, segment_messages=2
    )
    topic.restore(make_dataframe(spark, "order_messages", BACKLOG))
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    journal_path = f"{tmp_path}/journal"
    published_totals = []
    replace_partition = turnover.replace_partition
    batches_to_fail = [2]

    def write_with_injected_failure(df, path, column, batch_no):
        if batch_no in batches_to_fail:
            raise OSError(f"outage in batch {batches_to_fail.pop()}")
        replace_partition(df, path, column, batch_no)

    def run_stream():
        messages = topic.subscribe(spark, "earliest", settings.checkpoint)
        publishers = [lambda totals: published_totals.append(totals.first().turnover)]
        turnover.start_running_turnover(
            messages, settings, publishers, journal=journal_path, pace=4
        ).wait()

    monkeypatch.setattr(turnover, "replace_partition", write_with_injected_failure)
    with pytest.raises(StreamingQueryException, match="outage"):
        run_stream()
    run_stream()
    assert published_totals == [4, 8, 8, 12, 16]
    assert (
        collect_sorted_rows(turnover.read_journal(spark, journal_path))
        == EXPECTED_JOURNAL
    )
