import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shoptide.session import session_settings
from shoptide.sinks.hash_store import RedisHashStore
from shoptide.sinks.live_table import LiveTable, list_superseded_parts
from shoptide.workspace import run_folder, shared_folder
from tests.support import make_dataframe, collect_sorted_rows


def make_hash_entries(spark, **values):
    rows = [
        {"hash_field": field, "hash_value": value} for field, value in values.items()
    ]
    return make_dataframe(spark, "hash_entries", rows).withColumn("hash_key", lit("h"))


def open_table(spark, table_dir):
    return LiveTable(
        spark,
        str(table_dir),
        "hash_field string, hash_value string",
        ["hash_field"],
        fan_in=2,
    )


def test_compaction_keeps_latest_row_per_key_and_deletes_old_parts(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(make_hash_entries(spark, kept="old", cleared="old"))
    for n in range(9):
        table.upsert(make_hash_entries(spark, counter=str(n), cleared=None))
        assert collect_sorted_rows(open_table(spark, tmp_path).read()) == [
            ("cleared", None),
            ("counter", str(n)),
            ("kept", "old"),
        ]
    assert len(list(tmp_path.iterdir())) == 3


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.replace(make_hash_entries(spark, a="1"))
    error_expr = raise_error("disk full").cast("string")
    with pytest.raises(PySparkException):
        table.replace(
            make_hash_entries(spark, a="2")
            .repartition(1)
            .withColumn("hash_value", error_expr)
        )
    table.upsert(make_hash_entries(spark, b="3"))
    assert collect_sorted_rows(table.read()) == [("a", "1"), ("b", "3")]


def test_parts_from_previous_run_are_not_deleted(spark, tmp_path):
    open_table(spark, tmp_path).replace(make_hash_entries(spark, a="0"))
    [previous_run_part] = tmp_path.iterdir()
    table = open_table(spark, tmp_path)
    for value in "123":
        table.replace(make_hash_entries(spark, b=value))
    assert previous_run_part.exists() and collect_sorted_rows(table.read()) == [
        ("b", "3")
    ]


def test_superseded_parts_are_exactly_those_not_read(spark, tmp_path):
    for value in "123":
        open_table(spark, tmp_path).upsert(make_hash_entries(spark, a=value))
    active_parts = {
        Path(file).parent.name
        for file in open_table(spark, tmp_path).read().inputFiles()
    }
    superseded_parts = {
        Path(part).name for part in list_superseded_parts(spark, str(tmp_path))
    }
    assert (
        superseded_parts
        and superseded_parts
        == {part.name for part in tmp_path.iterdir()} - active_parts
    )


def test_redis_upsert_limits_request_size_and_closes_connections(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that writes its recorded requests to a file on close."""

        def __enter__(self):
            self.requests = []
            return self

        def __exit__(self, *_):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.requests))

        def pipeline(self, transaction):
            fields = []
            return SimpleNamespace(
                hset=lambda *field: fields.append(field),
                execute=lambda: self.requests.append(fields),
            )

    values = {field: field.upper() for field in "abcde"}
    RedisHashStore(RecordingClient, fields_per_request=2).upsert(
        make_hash_entries(spark, **values)
    )
    requests = [
        request
        for path in tmp_path.iterdir()
        for request in json.loads(path.read_text())
    ]
    assert sorted(field for request in requests for field in request) == [
        ["h", *item] for item in values.items()
    ]
    assert max(map(len, requests)) == 2


def test_run_folders_are_unique_and_under_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    first_dir = run_folder(session, "job")
    second_dir = run_folder(session, "job")
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = dict(spark.conf.getAll)
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with pytest.raises(OSError), session_settings(spark, overrides):
        raise OSError
    assert dict(spark.conf.getAll) == original_conf
