"""Build an all-time category ranking from an archive of packed category reports."""

from pyspark.sql import DataFrame

from shoptide.operators.categories import with_category_rank, with_packed_record
from shoptide.operators.records import (
    is_complete_report,
    sum_reports_by_category,
    unpack_fields,
)


def rank_archive(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Aggregate complete records by category and rank the totals. Incomplete records are quarantined unchanged."""
    reports = unpack_fields(records)
    reports.filter(~is_complete_report()).select(*records.columns).write.parquet(
        quarantine_path
    )
    return with_packed_record(
        with_category_rank(
            sum_reports_by_category(reports.filter(is_complete_report()))
        )
    )
