"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from shoptide.session import LOCAL_DISK_STREAM_SETTINGS, build_session
from shoptide.sources.schemas import TABLES, VISITS

START_TIME = datetime(2017, 10, 16, tzinfo=timezone.utc)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def create_local_session(warehouse_dir: str) -> SparkSession:
    """Create a local SparkSession tuned for many small jobs."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": warehouse_dir,
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-XX:ParallelGCThreads=2 -Xms2g -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        **LOCAL_DISK_STREAM_SETTINGS,
    }
    session = build_session("shoptide-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def format_timestamp_at(seconds: int) -> str:
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def make_action(
    offset_seconds=0,
    session="s",
    user=1,
    *,
    click=None,
    order=None,
    pay=None,
    delay=0.0,
    **columns,
) -> dict:
    """Build a visit row with event time ``offset_seconds`` after ``START_TIME``, received ``delay`` seconds later."""
    return dict.fromkeys(VISITS) | {
        "visit_date": format_timestamp_at(offset_seconds)[:10],
        "user_id": user,
        "session_id": session,
        "action_time": format_timestamp_at(offset_seconds),
        "click_category_id": click,
        "order_category_ids": order,
        "pay_category_ids": pay,
        "received_at": timestamp_at(offset_seconds + delay),
        **columns,
    }


def make_message(
    msg_id: int, offset_seconds: float, value: str | None, key: str | None = None
) -> dict:
    return {
        "msg_id": msg_id,
        "received_at": timestamp_at(offset_seconds),
        "msg_key": key,
        "msg_value": value,
    }


def make_order_message(
    msg_id: int, offset_seconds: float, order_id: str, province_id: int, price: str
) -> dict:
    return make_message(
        msg_id,
        offset_seconds,
        f'{{"orderId":"{order_id}","provinceId":{province_id},"price":{price}}}',
        order_id,
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query.

    Timestamps are compared as epoch microseconds because some fall outside Python's datetime range.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        epoch_cols = {
            name: unix_micros(name)
            for name, dtype in expected_dtypes
            if dtype == "timestamp"
        }
        columns = [
            f'epoch_us("{name}")' if name in epoch_cols else f'"{name}"'
            for name in expected.columns
        ]
        assert_same_rows(
            collect_sorted_rows(df.withColumns(epoch_cols)),
            expected.select(", ".join(columns)).fetchall(),
        )
