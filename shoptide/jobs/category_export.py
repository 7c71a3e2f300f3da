"""Export all category counts as packed records, partitioned by run date."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.times import instant
from shoptide.operators.categories import with_packed_record
from shoptide.operators.touches import count_touches
from shoptide.operators.visits import filter_received_between
from shoptide.sinks.tables import replace_partition
from shoptide.sources.tables import read_table


def export_counts(visits: DataFrame, path: str, run_date: str | None = None) -> None:
    """Export category counts for visits received before ``run_date``, which defaults to today (UTC).

    Each run overwrites only its own date partition, so reruns are idempotent.
    """
    export_date = (
        date.fromisoformat(run_date) if run_date else datetime.now(timezone.utc).date()
    )
    counts = count_touches(
        filter_received_between(visits, None, instant(export_date.isoformat()))
    )
    replace_partition(
        with_packed_record(counts).select("category_id", "record"),
        path,
        "run_date",
        export_date.isoformat(),
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports for all run dates."""
    return read_table(spark, path, "run_date string, category_id bigint, record string")
