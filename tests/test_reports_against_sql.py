"""Compare each report with its equivalent SQL query, where one exists."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptide.plans.catalog import equivalent_sql, discover_reports
from tests.awkward_tables import TEXTS, build_edge_case_tables
from tests.support import assert_matches_sql, write_tables

parametrize_reports = pytest.mark.parametrize(
    "report",
    [
        pytest.param(report, id=name)
        for name, report in discover_reports().items()
        if equivalent_sql(report)
    ],
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    timestamps = [
        None,
        datetime(2017, 3, 12, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    pq.write_table(
        pa.table({"event_id": [1, 1, 2], "user_id": [None, 5, 5], "ts": timestamps}),
        data_dir / "events.parquet",
    )
    pq.write_table(
        pa.table({"text": [None, *TEXTS, *TEXTS]}), data_dir / "documents.parquet"
    )
    return write_tables(data_dir, **build_edge_case_tables())


@parametrize_reports
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_zone(
    spark, report, awkward, no_broadcast, far_time_zone
):
    assert_matches_sql(report(spark, awkward), equivalent_sql(report), awkward)


@parametrize_reports
def test_matches_sql_on_shop_tables(spark, report, medium_tables):
    assert_matches_sql(
        report(spark, medium_tables), equivalent_sql(report), medium_tables
    )
