"""Approximate audience size and overlap reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import audiences
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_table
from shoptide.workspace import run_folder


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that clicked, ordered and paid for each category."""
    return audiences.estimate_category_reach(load_table(spark, data_dir, "user_visits"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches, then estimate 1-, 4- and 7-day active users from the sketches alone."""
    sketches = audiences.daily_user_sketches(load_table(spark, data_dir, "user_visits"))
    return audiences.estimate_active_users(
        write_table(sketches, run_folder(spark, "daily_user_sketches"))
    )


def approx_similar_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs with high audience overlap."""
    return audiences.find_similar_categories(load_table(spark, data_dir, "user_visits"))
