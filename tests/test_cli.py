import shlex
import shutil

import pyarrow.parquet as pq
import pytest

from shoptide.cli import main
from shoptide.cli.options import open_hash_store, topic_at
from shoptide.plans.categories import TOP_CATEGORIES_SQL
from shoptide.sinks.hash_store import RedisHashStore, open_folder_hash_store
from shoptide.sources.schemas import TABLES
from shoptide.sources.tables import load_table, register_table
from shoptide.sources.topics import FolderTopic, KafkaTopic
from shoptide.streaming.archive import read_line_archive
from shoptide.streaming.words import read_interval_counts, running_counts_table
from tests.support import connect_duckdb, collect_sorted_rows

BATCH_COMMANDS = [
    "report pack_fields --data {data} --output {out}",
    "cohort-actions --first-date 2017-10-15 --last-date 2017-10-15 --ages 30 35 --output {out}",
    "load-visits --raw {data}/user_visits.parquet --table cli_clean --quarantine cli_refused --folder {out}",
    "load-orders --output {out} --quarantine {out}_refused",
    "merge-daily-counts --load-no 1 --since '2017-10-15 00:00:00' --until '2017-10-15 12:00:00' --output {out}",
    "export-counts --run-date 2017-10-19 --output {out}",
    "set-field --field payCount --value 0 --output {out}",
    "list-fields --delimiter '[|;]' --output {out}",
    "stitch-guests --output {out}",
]
STREAM_COMMANDS = {
    "sliding-turnover --topic {inbox} --start earliest": "order_messages",
    "deduplicated-turnover --topic {inbox} --start earliest": "order_messages",
    "archive --topics {inbox} --start earliest": "order_messages",
    "running-words --topic {inbox} --start earliest": "text_messages",
    "trending-words --topic {inbox} --start earliest": "text_messages",
    "heavy-words --topic {inbox} --start earliest": "text_messages",
    "live-top-categories --visits {inbox}": "user_visits",
    "hourly-counts --visits {inbox} --mistimed {inbox}_mistimed": "user_visits",
    "close-sessions --visits {inbox}": "user_visits",
    "conversions --visits {inbox}": "user_visits",
    "unpaid-orders --visits {inbox}": "user_visits",
    "flood-watch --visits {inbox}": "user_visits",
    "last-seen --visits {inbox}": "user_visits",
}


@pytest.fixture(scope="module")
def catalog(spark, small_tables):
    """Register the test tables as temp views under the CLI's default table names."""
    for name in TABLES:
        load_table(spark, small_tables, name).createTempView(name)
    yield
    for name in TABLES:
        spark.catalog.dropTempView(name)


def command_name(command: str) -> str:
    return command.split()[0]


def count_parquet_rows(directory) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def run(command: str) -> int:
    return main(shlex.split(command))


def test_selects_connector_from_uri(spark):
    kafka_topic = KafkaTopic(
        "orders", "one:9092,two:9092", {"maxOffsetsPerTrigger": "10000"}
    )
    assert (
        topic_at("kafka://one:9092,two:9092/orders?maxOffsetsPerTrigger=10000")
        == kafka_topic
    )
    assert topic_at("hdfs:///topics/orders/") == FolderTopic(
        "orders", "hdfs:///topics/orders/"
    )
    assert topic_at(
        "/orders?max_messages_per_batch=9&segment_messages=3"
    ) == FolderTopic("orders", "/orders", 9, 3)
    assert isinstance(open_hash_store(spark, "redis://cache:6379"), RedisHashStore)


def test_lists_every_report_with_description(capsys):
    assert run("reports") == 0
    assert all(
        line.endswith(".") and ": " in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_top_categories_prints_records_in_rank_order(spark, small_tables, capsys):
    visits, users = (
        register_table(spark, small_tables, name)
        for name in ("user_visits", "user_info")
    )
    date_args = "--first-date 2017-10-15 --last-date 2017-10-18"
    assert (
        run(
            f"top-categories --visits {visits} --users {users} {date_args} --ages 20 40 --length 3"
        )
        == 0
    )
    expected = [
        row[-1]
        for row in sorted(
            connect_duckdb(small_tables).sql(TOP_CATEGORIES_SQL).fetchall()
        )
    ]
    assert capsys.readouterr().out.splitlines()[-3:] == expected[:3]


def test_missing_table_exits_with_one_line_error(spark, capsys):
    assert run("preview --visits nowhere") == 2
    assert capsys.readouterr().err == "shoptide: table nowhere is not in the catalog\n"


def test_published_orders_update_turnover_in_hash_store(spark, small_tables, tmp_path):
    orders_table = register_table(spark, small_tables, "order_events")
    topic_arg = f"--topic {tmp_path}/orders"
    output_args = f"--store {tmp_path}/store --checkpoint {tmp_path}/checkpoint"
    for _ in range(2):
        assert run(f"publish-orders --orders {orders_table} {topic_arg}") == 0
        assert (
            run(
                f"running-turnover {topic_arg} --start earliest {output_args} --state-partitions 2 --catch-up"
            )
            == 0
        )

    query = """
        SELECT coalesce(province_id, 0)::VARCHAR, 2 * sum(coalesce(price, 0))::DOUBLE FROM order_events GROUP BY 1"""
    stored = collect_sorted_rows(
        open_folder_hash_store(spark, f"{tmp_path}/store").read()
    )
    totals = {field: float(value.replace(",", "")) for _, field, value in stored}
    assert totals == pytest.approx(
        dict(connect_duckdb(small_tables).sql(query).fetchall())
    )
    message_ids = topic_at(f"{tmp_path}/orders").read(spark).select("msg_id")
    assert message_ids.distinct().count() == 2 * spark.table(orders_table).count()


def test_filtered_words_excludes_stop_tokens_from_counts(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first.txt").write_text("a b a\nthe ! a\n")
    path_args = f"--lines {tmp_path}/lines --output {tmp_path}/counts --checkpoint {tmp_path}/checkpoint"
    assert (
        run(
            f"filtered-words {path_args} --stop-tokens the b --state-partitions 2 --catch-up"
        )
        == 0
    )
    assert collect_sorted_rows(
        running_counts_table(spark, f"{tmp_path}/counts").read()
    ) == [("!", 1), ("a", 3)]


def test_interval_words_counts_single_file_in_one_interval(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first.txt").write_text("a b\na\n")
    path_args = f"--lines {tmp_path}/lines --output {tmp_path}/counts --checkpoint {tmp_path}/checkpoint"
    assert run(f"interval-words {path_args} --input-ends") == 0
    assert collect_sorted_rows(
        read_interval_counts(spark, f"{tmp_path}/counts").drop("batch_start")
    ) == [("a", 2), ("b", 1)]


def test_rate_limited_text_files_are_archived_line_by_line_across_restart(
    spark, tmp_path
):
    (tmp_path / "lines").mkdir()
    path_args = f"--lines {tmp_path}/lines?files_per_batch=1 --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    for files in (
        {"1.txt": "a\r\n\nb\rc\n", "2.txt": "a\n"},
        {"3.txt": ' "\\ \u2028\t\n'},
    ):
        for name, text in files.items():
            (tmp_path / "lines" / name).write_bytes(text.encode())
        assert run(f"archive-lines {path_args} --catch-up") == 0
    archived = collect_sorted_rows(
        read_line_archive(spark, f"{tmp_path}/out").select("line_text")
    )
    assert [line for (line,) in archived] == ["", ' "\\ \u2028\t', "a", "a", "b", "c"]
    assert (
        len(list((tmp_path / "checkpoint" / "line_archive" / "commits").glob("[0-9]")))
        == 3
    )


@pytest.mark.parametrize("command", BATCH_COMMANDS, ids=command_name)
def test_batch_command_writes_its_output(catalog, small_tables, tmp_path, command):
    assert run(command.format(data=small_tables, out=tmp_path / "out")) == 0
    assert count_parquet_rows(tmp_path / "out") > 0


@pytest.mark.parametrize("command", STREAM_COMMANDS, ids=command_name)
def test_stream_command_writes_its_output(catalog, small_tables, tmp_path, command):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copyfile(
        f"{small_tables}/{STREAM_COMMANDS[command]}.parquet",
        input_dir / "first.parquet",
    )
    options = f"--output {tmp_path}/out --checkpoint {tmp_path}/checkpoint --state-partitions 1 --input-ends"
    assert run(f"{command.format(inbox=input_dir)} {options}") == 0
    assert count_parquet_rows(tmp_path / "out") > 0
