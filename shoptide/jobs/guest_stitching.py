"""Backfill user IDs for guest actions in the visit log so that cohort reports include them."""

from pyspark.sql import DataFrame

from shoptide.operators.sessions import with_resolved_users
from shoptide.sinks.tables import write_table
from shoptide.sources.schemas import VISITS, validate_schema


def write_stitched_log(visits: DataFrame, path: str) -> DataFrame:
    """Write the full log to a new directory with resolved users in ``user_id``, and return the written table.

    The output is a drop-in replacement for the raw log. ``logged_user_id`` and ``resolution`` record what changed.
    """
    resolved = with_resolved_users(
        validate_schema(visits, VISITS, "visit log").select(*VISITS)
    )
    renamed = resolved.withColumnRenamed("user_id", "logged_user_id").withColumnRenamed(
        "resolved_user_id", "user_id"
    )
    return write_table(renamed.select(*VISITS, "logged_user_id", "resolution"), path)
