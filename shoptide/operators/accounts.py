"""Identity resolution: link user accounts that share sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptide.functions.text import is_populated
from shoptide.operators.graphs import connected_components
from shoptide.operators.skew import lookup_join
from shoptide.operators.visits import filter_identified_users
from shoptide.workspace import materialize


def link_accounts(visits: DataFrame) -> DataFrame:
    """Group users who share sessions, directly or transitively, using the smallest user id as the group id.

    Each user in a session is linked only to that session's smallest user id. This yields the same connected
    components as linking every pair, with one edge per user.
    """
    session_users = materialize(
        filter_identified_users(visits).select("session_id", "user_id").distinct()
    )
    shared_sessions = materialize(
        session_users.filter(is_populated(col("session_id")))
        .groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), F.max("user_id").alias("largest"))
        .filter(col("anchor") != col("largest"))
        .drop("largest")
    )
    edges = lookup_join(session_users, shared_sessions, ["session_id"]).select(
        "anchor", "user_id"
    )
    members = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )

    all_users = session_users.select("user_id").distinct()
    return all_users.join(
        lookup_join(members, groups, ["component"]), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
