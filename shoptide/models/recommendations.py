"""Category recommendations based on the order in which users first interact with categories.

This is item-based collaborative filtering. Every pair of categories in a user's history is weighted by the inverse
of their distance in that history. Candidates are scored by their total affinity to the user's categories, and each
list is backfilled by popularity. The cost per user depends on their distinct categories, not on their action count.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from shoptide.operators.blocks import top_vote_sums
from shoptide.operators.ranking import with_global_row_number, top_n_per_group
from shoptide.operators.skew import (
    explode_keeping_array,
    lookup_join,
    repartition_for_compute,
)
from shoptide.operators.touches import extract_interactions
from shoptide.operators.visits import filter_identified_users, filter_valid_times
from shoptide.workspace import materialize


def user_interests(visits: DataFrame) -> DataFrame:
    """Return the time, in seconds, of each user's ``first`` interaction with each category."""
    return (
        extract_interactions(
            filter_valid_times(filter_identified_users(visits)), "user_id", "second"
        )
        .groupBy("user_id", "category_id")
        .agg(F.min("second").alias("first"))
    )


class Recommender:
    """Recommends unseen categories to every user in ``history``, the output of ``user_interests``."""

    def __init__(self, history: DataFrame, length: int = 10) -> None:
        # Candidates far outnumber history rows. Partition by user before generating them to avoid shuffling them.
        self._history = repartition_for_compute(history, "user_id")
        self._length = length
        user_counts = history.groupBy("category_id").count()
        popularity = with_global_row_number(
            user_counts, [desc("count"), "category_id"], "place"
        ).drop("count")

        # Take enough popular categories to fill the list even after excluding all those the user has seen.
        candidate_counts = self._history.groupBy("user_id").agg(
            (count("*") + length).alias("reach")
        )
        candidate_ranks = candidate_counts.select(
            "user_id", explode(sequence(lit(1), "reach")).alias("place")
        )
        self._popular = lookup_join(candidate_ranks, popularity, ["place"]).withColumn(
            "affinity", lit(0.0)
        )

    def by_popularity(self) -> DataFrame:
        """Recommend the categories with the most users, as a baseline."""
        return self._best_new(self._popular)

    def by_affinity(self) -> DataFrame:
        """Recommend the categories with the highest affinity to the user's history, backfilled by popularity."""
        seen = self._history.select("user_id", col("category_id").alias("known_id"))
        # A self-affinity of -inf keeps categories the user has already seen from taking top-N slots.
        exclusions = seen.select(
            "known_id", col("known_id").alias("category_id"), lit(-math.inf)
        ).distinct()
        related = repartition_for_compute(
            top_vote_sums(
                seen, materialize(self._affinities().union(exclusions)), self._length
            ),
            "user_id",
        )
        return self._best_new(
            self._popular.unionByName(related, allowMissingColumns=True)
        )

    def _affinities(self) -> DataFrame:
        """Compute distance-weighted category co-occurrence, normalized to sum to 1 per ``known_id``."""
        ordered_categories = sort_array(collect_list(struct("first", "category_id")))
        indexed_categories = transform(
            ordered_categories, lambda entry, i: struct(entry["category_id"], i)
        ).alias("found")
        sequences = self._history.groupBy("user_id").agg(indexed_categories)
        pair_weights = (
            explode_keeping_array(
                sequences, "user_id", "found", "known_id", "known_turn"
            )
            .select(
                "known_id", "known_turn", inline("found").alias("category_id", "turn")
            )
            .filter(col("turn") != col("known_turn"))
            .groupBy("known_id", "category_id")
            .agg(F.sum(1 / F.abs(col("turn") - col("known_turn"))).alias("tie"))
        )
        affinity = col("tie") / F.sum("tie").over(Window.partitionBy("known_id"))
        return pair_weights.select(
            "known_id", "category_id", affinity.alias("affinity")
        )

    def _best_new(self, candidates: DataFrame) -> DataFrame:
        seen = self._history.select("user_id", "category_id", lit(True).alias("known"))
        unseen = (
            candidates.unionByName(seen, allowMissingColumns=True)
            .groupBy("user_id", "category_id")
            .agg(
                F.sum("affinity").alias("affinity"),
                F.min("place").alias("place"),
                count("known").alias("known"),
            )
            .filter(col("known") == 0)
        )
        order_by = [desc("affinity"), asc_nulls_last("place"), "category_id"]
        ranked = top_n_per_group(
            unseen, ["user_id"], order_by, self._length, "recommendation_rank"
        )
        return ranked.select("user_id", "recommendation_rank", "category_id")


def count_hits(recommendations: DataFrame, holdout_interests: DataFrame) -> int:
    """Count the recommendations that the user later interacted with."""
    return recommendations.join(
        holdout_interests, ["user_id", "category_id"], "left_semi"
    ).count()
