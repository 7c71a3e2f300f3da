"""Every report runs successfully on empty input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptide.plans.catalog import discover_reports
from shoptide.sources.schemas import TABLES
from tests.support import write_tables

FIXED_ROW_COUNTS = {"blank_profile": 13, "session_length_distribution": 14}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    events_schema = pa.schema(
        {"event_id": pa.int64(), "user_id": pa.int64(), "ts": pa.timestamp("us")}
    )
    pq.write_table(events_schema.empty_table(), data_dir / "events.parquet")
    pq.write_table(
        pa.schema({"text": pa.string()}).empty_table(), data_dir / "documents.parquet"
    )
    return write_tables(data_dir, **{name: [] for name in TABLES})


@pytest.mark.parametrize("name", discover_reports())
def test_report_runs(spark, empty_tables, name):
    assert len(
        discover_reports()[name](spark, empty_tables).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
