"""Joins between visits and the user dimension.

The user table may have multiple rows per user, in which case that user's actions are counted once per row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when, zeroifnull

from shoptide.operators.skew import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    materialize_measured,
)
from shoptide.operators.touches import COUNT_COLUMNS, INTERACTION_KINDS, counts_by_kind
from shoptide.operators.visits import filter_identified_users
from shoptide.workspace import materialize


@dataclass(frozen=True)
class AgeRange:
    """An inclusive age range from ``youngest`` to ``oldest``."""

    youngest: int = 20
    oldest: int = 40

    def __post_init__(self) -> None:
        if self.youngest > self.oldest:
            raise ValueError(f"empty age range: {self.youngest} to {self.oldest}")

    def includes_user(self) -> Column:
        """Return whether a user's age is in the range, or null if the age is unknown."""
        return col("age").between(self.youngest, self.oldest)

    def band(self) -> Column:
        """Return a user's age band label: below, within or above the range, or unknown."""
        return (
            when(col("age") < self.youngest, f"under_{self.youngest}")
            .when(self.includes_user(), f"{self.youngest}_to_{self.oldest}")
            .when(col("age") > self.oldest, f"over_{self.oldest}")
            .otherwise("unknown")
        )


def filter_cohort(users: DataFrame, age_range: AgeRange) -> DataFrame:
    """Return the user rows with a non-null age in the range."""
    return users.filter(age_range.includes_user())


def actions_of_cohort(
    visits: DataFrame, users: DataFrame, age_range: AgeRange
) -> DataFrame:
    """Return each visit, unchanged, once per matching user row in the age range."""
    return lookup_join(
        visits, filter_cohort(users, age_range).select("user_id"), ["user_id"]
    ).select(*visits.columns)


class UserDimension:
    """Users and selected attributes, materialized and measured once for reuse across joins.

    Duplicate rows are collapsed into one weighted row so that they cause no join fan-out.
    """

    def __init__(self, users: DataFrame, *attributes: Column | str) -> None:
        user_attributes = users.select("user_id", *attributes)
        self._traits = user_attributes.columns[1:]
        weighted_users = user_attributes.groupBy(*user_attributes.columns).agg(
            count("*").alias("weight")
        )
        self._weights, size_bytes = materialize_measured(weighted_users)
        self._fit_broadcast = fits_broadcast(self._weights, size_bytes)

    def count_touches(self, interactions: DataFrame) -> DataFrame:
        """Count these users' interactions, grouped by user attributes and any extra interaction columns.

        ``interactions`` has ``user_id``, ``kind`` and the columns to group by. If the dimension is too large to
        broadcast, interactions are pre-aggregated per user so that only the counts are shuffled.
        """
        group_columns = [
            name for name in interactions.columns if name not in ("user_id", "kind")
        ]
        if self._fit_broadcast:
            indicators = {
                name: (col("kind") == kind).cast("bigint")
                for kind, name in zip(INTERACTION_KINDS, COUNT_COLUMNS)
            }
            weighted = interactions.withColumns(indicators).join(
                broadcast(self._weights), "user_id"
            )
        else:
            user_counts = materialize(
                filter_identified_users(interactions)
                .groupBy("user_id", *group_columns)
                .agg(*counts_by_kind())
            )
            weighted = HotKeys.find(user_counts, ["user_id"]).join(
                user_counts, self._weights
            )
        totals = [
            F.sum(col(name) * col("weight")).alias(name) for name in COUNT_COLUMNS
        ]
        return weighted.groupBy(*self._traits, *group_columns).agg(*totals)

    def some_actions(self, visits: DataFrame, limit: int) -> DataFrame:
        """Return up to ``limit`` visits by these users, without shuffling the full visits table."""
        user_ids = self._weights.select("user_id")
        if not self._fit_broadcast:
            user_ids = (
                visits.select("user_id")
                .distinct()
                .join(user_ids, "user_id", "left_semi")
                .limit(limit)
            )
        return (
            visits.join(broadcast(user_ids), "user_id", "left_semi")
            .select(*visits.columns)
            .limit(limit)
        )


def count_by_user_attributes(
    interactions: DataFrame, users: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Count interactions by user attributes with a single-use dimension; see ``UserDimension.count_touches``."""
    return UserDimension(users, *attributes).count_touches(interactions)


def audit_cohort_join(
    visits: DataFrame, users: DataFrame, age_range: AgeRange
) -> DataFrame:
    """Count the actions that the cohort join keeps, drops or duplicates, by reason."""
    action_counts = visits.groupBy("user_id").agg(count("*").alias("actions"))
    user_row_counts = users.groupBy("user_id").agg(
        count("age").alias("with_age"),
        count_if(age_range.includes_user()).alias("in_cohort"),
    )
    outcome = (
        when(col("user_id").isNull(), "no_user_id")
        .when(col("with_age").isNull(), "unknown_user")
        .when(col("with_age") == 0, "no_age")
        .when(col("in_cohort") == 0, "outside_cohort")
        .when(col("in_cohort") == 1, "kept")
        .otherwise("multiplied")
    )
    return (
        action_counts.join(user_row_counts, "user_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("actions").alias("action_count"),
            count("user_id").alias("user_count"),
            F.sum(col("actions") * zeroifnull("in_cohort")).alias("joined_count"),
        )
    )
