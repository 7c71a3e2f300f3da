"""User activity profiles and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, zeroifnull

from shoptide.operators.ranking import argmax
from shoptide.operators.touches import COUNT_COLUMNS, count_touches
from shoptide.operators.visits import (
    filter_valid_dates,
    filter_identified_users,
    session_or_null,
)


def activity_profiles(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Return one activity profile per user who is registered or has visited.

    Interaction counts, session activity and registrations are unioned and then aggregated to avoid outer joins.
    """
    visits = filter_identified_users(visits)
    session_activity = (
        visits.groupBy("user_id", session_or_null().alias("session_id"))
        .agg(count("*").alias("action_count"))
        .withColumn("session_count", col("session_id").isNotNull().cast("bigint"))
    )
    registered_users = filter_identified_users(users).select(
        "user_id", lit(True).alias("registered")
    )
    combined = (
        count_touches(visits, "user_id")
        .unionByName(session_activity, allowMissingColumns=True)
        .unionByName(registered_users, allowMissingColumns=True)
    )
    return combined.groupBy("user_id").agg(
        (count("registered") > 0).alias("registered"),
        *[
            zeroifnull(F.sum(column)).alias(column)
            for column in ("action_count", "session_count", *COUNT_COLUMNS)
        ],
        argmax("category_id", *COUNT_COLUMNS).alias("top_category_id"),
    )


def retention(visits: DataFrame) -> DataFrame:
    """Compute daily retention rates for user cohorts defined by first visit date."""
    active_days = filter_valid_dates(
        filter_identified_users(visits).select("user_id", "visit_date").distinct()
    )
    cohort_activity = (
        active_days.withColumn(
            "first_date", F.min("visit_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("first_date", datediff("visit_date", "first_date").alias("day_offset"))
        .agg(count("*").alias("active_users"))
    )
    # Every user is active on their first date, so the maximum active user count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("first_date"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )
