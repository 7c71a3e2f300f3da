"""Test streaming jobs across micro-batches: restarts, failures, early output and state eviction."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptide.sinks.hash_store import open_folder_hash_store
from shoptide.sources.schemas import TABLES, InputError
from shoptide.sources.tables import load_with_inferred_schema
from shoptide.sources.topics import (
    FolderTopic,
    read_parquet_stream,
    parse_kafka_records,
)
from shoptide.streaming import (
    categories,
    deduplication,
    sessions,
    turnover,
    users,
    words,
)
from shoptide.streaming.archive import read_archive, start_archive, subscribe_all
from shoptide.streaming.replay import replay
from shoptide.streaming.runtime import BatchState, StreamSettings, start_foreach_batch
from tests.support import (
    make_arrow_table,
    format_timestamp_at,
    make_dataframe,
    make_message,
    timestamp_at,
    make_order_message,
    collect_sorted_rows,
    make_action,
)


class StreamHarness:
    """Feed a Parquet file source and restart the streaming job on each run."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder, table
        self.inbox = folder / "inbox"
        self.stream = read_parquet_stream(spark, str(self.inbox), TABLES[table])

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def settings(self, checkpoint="checkpoint", **overrides):
        return StreamSettings(
            str(self.folder / checkpoint), state_partitions=2, **overrides
        )

    def run(self, rows, start, *job_args, **overrides):
        """Write rows to the source, process all available input and return the micro-batch progress."""
        if rows:
            self.deliver(rows)
        job = start(self.stream, self.settings(**overrides), *job_args)
        job.wait()
        return job.query.recentProgress


@pytest.fixture
def orders(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "order_messages")


@pytest.fixture
def texts(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "text_messages")


@pytest.fixture
def visits(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "user_visits")


def get_state_row_count(progress):
    return progress[-1].stateOperators[0].numRowsTotal


def test_turnover_recovers_from_restarts_and_partial_batch_failure(
    spark, tmp_path, orders, capsys
):
    store = open_folder_hash_store(spark, f"{tmp_path}/store")
    publishers = [turnover.hash_publisher(store), turnover.print_report]

    def read_stored_totals():
        return dict(collect_sorted_rows(store.read().drop("hash_key")))

    def fail_to_publish(_totals):
        raise OSError("dashboard is down")

    first_batch = [
        make_order_message(1, 0, "a", 1, "100.5"),
        make_order_message(2, 0, "b", 0, "1199.5"),
    ]
    orders.run(first_batch, turnover.start_running_turnover, publishers)
    with pytest.raises(StreamingQueryException, match="dashboard is down"):
        orders.run(
            [make_order_message(3, 1, "a", 1, "100.5")],
            turnover.start_running_turnover,
            [publishers[0], fail_to_publish],
        )

    capsys.readouterr()
    progress = orders.run([], turnover.start_running_turnover, publishers)
    assert sum(batch.numInputRows for batch in progress) == 1
    assert sorted(capsys.readouterr().out.splitlines()[1:]) == [
        "0--->1,199.5",
        "1--->201",
    ]
    assert read_stored_totals() == {"0": "1,199.5", "1": "201"}

    orders.run([], turnover.start_running_turnover, [fail_to_publish])
    progress = orders.run(
        [], turnover.start_running_turnover, publishers, checkpoint="another"
    )
    assert sum(batch.numInputRows for batch in progress) == 3
    assert read_stored_totals() == {"0": "1,199.5", "1": "201"}


def test_malformed_orders_are_quarantined_or_fail_batch_in_strict_mode(
    spark, tmp_path, orders
):
    job_args = (
        [turnover.totals_table(spark, f"{tmp_path}/totals").replace],
        f"{tmp_path}/bad",
    )
    rows = [make_order_message(1, 0, "a", 1, "1"), make_message(2, 0, "[]")]
    assert [
        batch.numInputRows
        for batch in orders.run(rows, turnover.start_running_turnover, *job_args)
    ] == [2]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("msg_value", "status")
    ) == [("[]", "malformed")]
    with pytest.raises(StreamingQueryException, match="not an order"):
        orders.run(
            [], turnover.start_running_turnover, *job_args, True, checkpoint="strict"
        )


def test_publisher_failure_terminates_running_query(tmp_path, orders):
    def fail_to_publish(_totals):
        raise OSError("dashboard is down")

    orders.deliver([make_order_message(1, 0, "a", 1, "1")])
    job = turnover.start_running_turnover(
        orders.stream,
        orders.settings(interval_seconds=1),
        [fail_to_publish],
        f"{tmp_path}/bad",
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not job.query.isActive


def test_backlog_is_processed_in_order_with_rate_limit_and_resumes_after_failure(
    spark, tmp_path
):
    topic = FolderTopic(
        "orders", f"{tmp_path}/orders", max_messages_per_batch=9, segment_messages=4
    )
    backlog = [
        make_order_message(n, -n, "a", 1, "1") if n else make_message(0, 0, "no order")
        for n in range(30)
    ]
    topic.restore(make_dataframe(spark, "order_messages", backlog))
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    published = []

    def publish(totals):
        published.append(totals.first().turnover)
        if len(published) == 2:
            raise OSError("outage")

    def run_job():
        messages = topic.subscribe(spark, "earliest", settings.checkpoint)
        turnover.start_running_turnover(
            messages, settings, [publish], journal=f"{tmp_path}/journal"
        ).wait()

    with pytest.raises(StreamingQueryException, match="outage"):
        run_job()
    run_job()
    assert published == [8, 16, 16, 24, 29]
    batch_by_msg_id = {n: 1 + (29 - n) // 8 for n in range(1, 30)}
    expected = [
        (0, 4, None, None),
        *[(n, batch, 1, min(8 * batch, 29)) for n, batch in batch_by_msg_id.items()],
    ]
    assert (
        collect_sorted_rows(turnover.read_journal(spark, f"{tmp_path}/journal"))
        == expected
    )


def test_orders_are_deduplicated_across_restarts(spark, tmp_path, orders):
    table = deduplication.deduplicated_totals_table(spark, f"{tmp_path}/totals")
    first_batch = [
        make_order_message(9, 0, "a", 2, "5"),
        make_order_message(8, 0, "a", 1, "7"),
        make_order_message(7, 0, "", 1, "1"),
    ]
    orders.run(first_batch, deduplication.start_deduplicated_turnover, table)
    second_batch = [
        make_order_message(1, 10**6, "a", 1, "100"),
        make_order_message(2, 10**6, "", 1, "-3"),
    ]
    orders.run(second_batch, deduplication.start_deduplicated_turnover, table)
    assert collect_sorted_rows(table.read()) == [
        (1, 3, Decimal(5), 1),
        (2, 0, Decimal(0), 1),
    ]


def test_closed_windows_are_evicted_from_state(spark, tmp_path, orders):
    table = turnover.window_totals_table(spark, f"{tmp_path}/windows")
    orders.run(
        [make_order_message(1, 1, "a", 1, "1")], turnover.start_sliding_turnover, table
    )
    second_batch = [
        make_order_message(2, 2, "b", 1, "2"),
        make_order_message(3, 302, "c", 1, "4"),
    ]
    assert (
        get_state_row_count(
            orders.run(second_batch, turnover.start_sliding_turnover, table)
        )
        == 1
    )
    assert [row[2:] for row in collect_sorted_rows(table.read())] == [
        (1, Decimal(1)),
        (2, Decimal(3)),
        (1, Decimal(4)),
    ]


def test_latest_offset_skips_existing_messages_only_on_first_start(
    spark, tmp_path, texts
):
    def start_job(_stream, settings):
        messages = subscribe_all(
            spark,
            [FolderTopic("texts", str(texts.inbox))],
            "latest",
            settings.checkpoint,
        )
        return start_archive(messages, settings, f"{tmp_path}/out")

    for msg_id in (1, 2, 3):
        texts.run([make_message(msg_id, 0, "")], start_job)
    assert collect_sorted_rows(
        read_archive(spark, f"{tmp_path}/out").select("msg_id")
    ) == [(2,), (3,)]


def test_kafka_records_are_parsed_into_messages_with_unique_ids(spark):
    records = spark.range(2).selectExpr(
        "int(id) AS partition",
        "5L AS offset",
        "now() AS timestamp",
        "binary(NULL) AS key",
        "binary('é') AS value",
    )
    messages = parse_kafka_records(records)
    assert dict(messages.dtypes) == TABLES["text_messages"]
    assert collect_sorted_rows(messages.drop("received_at")) == [
        (5, None, "é"),
        (2**48 + 5, None, "é"),
    ]


def test_interval_counts_are_written_and_printed_once_on_close(spark, tmp_path, capsys):
    lines = StreamHarness(spark, tmp_path, "text_lines")

    def run_and_read_counts(*seconds, **overrides):
        rows = [
            {"received_at": timestamp_at(second), "line_text": "a a"}
            for second in seconds
        ]
        assert not lines.run(
            rows, words.start_interval_counts, f"{tmp_path}/out", **overrides
        )[-1].stateOperators
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out").selectExpr(
                "second(batch_start)", "word_count"
            )
        )

    assert run_and_read_counts(0) == []
    assert run_and_read_counts(4.999, 5) == [(0, 4)]
    assert run_and_read_counts(3, input_ends=True) == [(0, 4), (5, 4)]
    assert capsys.readouterr().out.splitlines() == [
        f"Word counts from {format_timestamp_at(start)}: (a,4)" for start in (0, 5)
    ]


def test_running_counts_reject_table_from_another_checkpoint(spark, tmp_path, texts):
    run_args = (
        words.start_running_counts,
        words.running_counts_table(spark, f"{tmp_path}/counts"),
        "msg_value",
    )
    texts.run([make_message(1, 0, "a a a b")], *run_args)
    with pytest.raises(InputError, match="another checkpoint"):
        texts.run([], *run_args, checkpoint="another")


def test_interval_counts_do_not_overwrite_batches_from_another_checkpoint(
    spark, tmp_path
):
    lines = StreamHarness(spark, tmp_path, "text_lines")
    lines.run(
        [{"received_at": timestamp_at(0), "line_text": "a"}],
        words.start_interval_counts,
        f"{tmp_path}/out",
    )
    with pytest.raises(InputError, match="another checkpoint"):
        lines.run(
            [], words.start_interval_counts, f"{tmp_path}/out", checkpoint="another"
        )


def test_running_counts_update_as_messages_arrive(spark, tmp_path, texts):
    table = words.running_counts_table(spark, f"{tmp_path}/counts")
    job = words.start_running_counts(
        texts.stream, texts.settings(interval_seconds=0.2), table, "msg_value", ["!"]
    )
    try:
        for msg_id, text in enumerate(["a b a", "a  ! b. "]):
            texts.deliver([make_message(msg_id, 0, text)])
            job.query.processAllAvailable()
    finally:
        job.stop()
    assert dict(collect_sorted_rows(table.read())) == {"a": 3, "b": 1, "": 1, "b.": 1}


def test_heavy_hitters_use_bounded_number_of_counters(spark, tmp_path, texts):
    table = words.heavy_hitters_table(spark, f"{tmp_path}/heavy")
    for batch in range(2):
        text = " ".join(
            [f"w{batch}-{n}" for n in range(60) for _ in range(1 + n % 2)]
            + ["steady"] * 10
        )
        texts.run([make_message(batch, 0, text)], words.start_heavy_words, table, 10)
    assert collect_sorted_rows(table.read()) == [("steady", 18, 200)]
    assert (
        spark.read.parquet(
            str(max((tmp_path / "checkpoint" / "summary").iterdir()))
        ).count()
        <= 41
    )


def test_trending_words_are_written_when_window_closes(spark, tmp_path, texts):
    texts.run(
        [make_message(1, 0, "a b"), make_message(2, 400, "a b b")],
        words.start_trending_words,
        f"{tmp_path}/out",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(words.read_trends(spark, f"{tmp_path}/out"))
    ] == [(1, "a", 1, 0), (2, "b", 1, 0)]
    texts.run([], words.start_trending_words, f"{tmp_path}/out", input_ends=True)
    assert [
        row[1:]
        for row in collect_sorted_rows(words.read_trends(spark, f"{tmp_path}/out"))
    ][2:] == [(1, "b", 2, 1)]


def test_retried_batch_starts_from_same_state(spark, tmp_path):
    state = BatchState(spark, StreamSettings(str(tmp_path)), "ids", "id bigint")
    row_counts = [
        state.leave(state.added_to(spark.range(1), batch_id), batch_id).count()
        for batch_id in (0, 1, 2, 2, 3)
    ]
    assert row_counts == [1, 2, 3, 3, 4]
    assert len(list((tmp_path / "ids").iterdir())) == 2


def test_top_categories_are_replaced_after_each_batch(spark, tmp_path, visits):
    table = categories.top_categories_table(spark, f"{tmp_path}/leaders")
    user_info = make_dataframe(spark, "user_info", [{"user_id": 1, "age": 30}])

    def start_job(stream, settings):
        return categories.start_leading_categories(
            stream, settings, table, user_info, length=1
        )

    visits.run([make_action(click=1), make_action(click=2)], start_job)
    assert collect_sorted_rows(table.read()) == [(1, 1, 1, 0, 0)]
    visits.run([make_action(pay="2")], start_job)
    assert collect_sorted_rows(table.read()) == [(1, 2, 1, 0, 1)]


def test_user_info_is_read_once_at_job_start(spark, tmp_path, visits):
    pq.write_table(
        make_arrow_table("user_info", [{"user_id": 1, "age": 30}]),
        tmp_path / "people.parquet",
    )
    table = categories.top_categories_table(spark, f"{tmp_path}/leaders")
    user_info = load_with_inferred_schema(spark, str(tmp_path), "people")
    job = categories.start_leading_categories(
        visits.stream, visits.settings(interval_seconds=0.2), table, user_info
    )
    try:
        (tmp_path / "people.parquet").write_text("spoiled for the test")
        visits.deliver([make_action(click=1)])
        job.query.processAllAvailable()
    finally:
        job.stop()
    assert collect_sorted_rows(table.read()) == [(1, 1, 1, 0, 0)]


def test_hourly_counts_quarantine_invalid_event_times_and_evict_closed_hours(
    spark, tmp_path, visits
):
    job_args = (
        categories.hourly_counts_table(spark, f"{tmp_path}/counts"),
        f"{tmp_path}/aside",
    )
    invalid_rows = [
        make_action(click=1, delay=600.5),
        make_action(10**8, click=1, delay=-(10**8)),
        make_action(click=1, action_time="x"),
    ]
    visits.run(
        [*invalid_rows, make_action(click=1)], categories.start_hourly_counts, *job_args
    )
    progress = visits.run(
        [make_action(700, click=1), make_action(9000, click=1)],
        categories.start_hourly_counts,
        *job_args,
    )
    assert [batch.numInputRows for batch in progress] == [2]
    assert (
        spark.read.parquet(
            str(max((tmp_path / "checkpoint" / "open_hours").iterdir()))
        ).count()
        == 1
    )
    assert collect_sorted_rows(job_args[0].read()) == [
        ("2017-10-16_00", 1, 2, 0, 0),
        ("2017-10-16_02", 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(job_args[1]).select("timing")) == [
        ("early",),
        ("late",),
        ("unreadable",),
    ]


def test_session_windows_merged_by_late_event_are_written_once(spark, tmp_path, visits):
    def run_job(rows, **overrides):
        progress = visits.run(
            rows, sessions.start_closing_sessions, f"{tmp_path}/out", **overrides
        )
        return collect_sorted_rows(
            sessions.read_closed_sessions(spark, f"{tmp_path}/out")
        ), get_state_row_count(progress)

    merged_session = ("s", format_timestamp_at(0), format_timestamp_at(3000), 3, 1)
    assert run_job([make_action(0), make_action(3000, delay=-600)]) == ([], 2)
    assert run_job([make_action(1800, click=4, delay=600), make_action(9000)]) == (
        [merged_session],
        1,
    )
    assert run_job([], input_ends=True)[0] == [
        merged_session,
        ("s", format_timestamp_at(9000), format_timestamp_at(9000), 1, 0),
    ]


def test_order_is_matched_as_soon_as_its_late_click_arrives(spark, tmp_path, visits):
    table = sessions.conversions_table(spark, f"{tmp_path}/pairs")
    visits.run([make_action(600, order="1,1")], sessions.start_conversions, table)
    visits.run([make_action(10, click=1, delay=600)], sessions.start_conversions, table)
    assert collect_sorted_rows(table.read()) == [
        ("s", 1, format_timestamp_at(10), format_timestamp_at(600), 590)
    ]
    assert (
        get_state_row_count(
            visits.run([make_action(9000, click=1)], sessions.start_conversions, table)
        )
        == 1
    )


def test_unpaid_alert_waits_for_late_arriving_payments(spark, tmp_path, visits):
    def run_job(rows):
        progress = visits.run(rows, sessions.start_unpaid_alerts, f"{tmp_path}/out")
        return collect_sorted_rows(
            sessions.read_unpaid_alerts(spark, f"{tmp_path}/out")
        ), get_state_row_count(progress)

    assert (
        run_job(
            [
                make_action(599, order="1,2"),
                make_action(3599, "other", pay="9", delay=-600),
            ]
        )[0]
        == []
    )
    second_batch = [
        make_action(2399, pay="1", delay=600),
        make_action(2400, pay="2", delay=600),
        make_action(20_000, order="3"),
    ]
    assert run_job(second_batch) == (
        [("s", 2, format_timestamp_at(599), format_timestamp_at(2399))],
        1,
    )


def test_click_flood_spanning_batches_is_flagged_immediately(spark, tmp_path, visits):
    table = users.block_list_table(spark, f"{tmp_path}/blocked")
    visits.run(
        [make_action(-5000, click=1)] + [make_action(0, click=1)] * 9,
        users.start_flood_watch,
        table,
    )
    assert collect_sorted_rows(table.read()) == []
    visits.run([make_action(120, click=1)], users.start_flood_watch, table)
    visits.run(
        [make_action(120, click=1), make_action(121, click=1)],
        users.start_flood_watch,
        table,
    )
    assert collect_sorted_rows(table.read()) == [
        (1, timestamp_at(120).replace(tzinfo=None), 11)
    ]
    assert (
        spark.read.parquet(
            str(max((tmp_path / "checkpoint" / "recent_clicks").iterdir()))
        ).count()
        == 3
    )


def test_last_seen_is_not_overwritten_by_older_action(spark, tmp_path, visits):
    table = users.last_seen_table(spark, f"{tmp_path}/seen")
    visits.run(
        [make_action(100, None), make_action(9999, "future", delay=-9000)],
        users.start_last_seen,
        table,
    )
    visits.run(
        [make_action(50, "older", delay=10**6, page_id=3)], users.start_last_seen, table
    )
    visits.run([], users.start_last_seen, table, checkpoint="all again")
    assert collect_sorted_rows(table.read().drop("received_at")) == [
        (1, format_timestamp_at(100), None, None)
    ]


@pytest.mark.parametrize(("period_rows", "periods"), [(1000, 3), (4, 35)])
def test_replay_emits_rows_once_in_order_and_keeps_equal_timestamps_in_one_batch(
    spark, tmp_path, monkeypatch, period_rows, periods
):
    monkeypatch.setattr(
        "shoptide.streaming.replay._PERIOD_ROWS_PER_STATE_PARTITION", period_rows
    )
    seconds = [n // 7 for n in range(280)]
    table = make_dataframe(
        spark,
        "text_messages",
        [make_message(n, second, "") for n, second in enumerate(reversed(seconds))],
    )
    batches = []

    def start_job(stream, settings):
        def record_batch(batch_df, _batch_id):
            batches.append(
                [
                    timestamp.second
                    for (timestamp,) in collect_sorted_rows(
                        batch_df.select("received_at")
                    )
                ]
            )

        return start_foreach_batch(stream, settings, "record", record_batch)

    replay(table, str(tmp_path), start_job)
    assert len(batches) == periods and sum(batches, []) == seconds
    assert all(
        batch[-1] < next_batch[0] for batch, next_batch in zip(batches, batches[1:])
    )
