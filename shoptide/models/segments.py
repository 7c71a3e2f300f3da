"""Behavioural segmentation: k-means over each user's share of clicks per category.

Vectors and centroids are stored as sparse rows in DataFrames. Initialization depends only on the data, so the same
log produces the same segments regardless of partitioning or row order, which MLlib's k-means does not guarantee.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from shoptide.operators.ranking import top_n
from shoptide.operators.skew import estimate_fixed_width_bytes, lookup_join
from shoptide.operators.visits import filter_clicks, filter_identified_users
from shoptide.workspace import materialize

_INITIAL_CENTROID_SHARE = 0.5
# Round distances to this many decimals so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 9


@dataclass(frozen=True)
class Segmentation:
    """The result of clustering.

    Attributes:
        members: Each user's ``click_count``, ``segment`` and ``distance`` to that segment's centroid.
        centres: Each segment's ``size`` and its mean click ``share`` for every category its users clicked.
    """

    members: DataFrame
    centres: DataFrame


def segment_users(
    visits: DataFrame,
    num_segments: int = 8,
    settled_share: float = 0.99,
    max_passes: int = 50,
) -> Segmentation:
    """Cluster users with clicks, iterating until at least ``settled_share`` of them keep their assigned segment."""
    shares = materialize(_compute_click_shares(visits))
    user_distances = materialize(
        _compute_distances(
            shares, materialize(_init_centroids(shares, num_segments)), num_segments
        )
    )
    for _ in range(max_passes):
        assignments = user_distances.select("user_id", col("nearest").alias("segment"))
        centroids = materialize(_compute_centroids(shares, assignments))
        user_distances = materialize(
            _compute_distances(shares, centroids, num_segments).join(
                assignments, "user_id"
            )
        )
        unchanged_fraction = user_distances.agg(
            avg((col("segment") == col("nearest")).cast("double"))
        ).first()[0]
        if unchanged_fraction is None or unchanged_fraction >= settled_share:
            break
    else:
        raise RuntimeError(f"the segments did not settle in {max_passes} passes")
    distance = sqrt(greatest(col("squared_distances")[col("segment")], lit(0.0)))
    return Segmentation(
        user_distances.select(
            "user_id", "click_count", "segment", distance.alias("distance")
        ),
        centroids,
    )


def _compute_click_shares(visits: DataFrame) -> DataFrame:
    counts = (
        filter_clicks(filter_identified_users(visits))
        .groupBy("user_id", "category_id")
        .count()
    )
    with_totals = counts.withColumn(
        "click_count", F.sum("count").over(Window.partitionBy("user_id"))
    )
    return with_totals.withColumn("share", col("count") / col("click_count")).drop(
        "count"
    )


def _init_centroids(shares: DataFrame, num_segments: int) -> DataFrame:
    """Initialize centroid 0 at the origin and the rest on the top categories by sum of squared click shares."""
    dominance = F.round(F.sum(col("share") ** 2), _DECIMALS).alias("dominance")
    order_by = [desc("dominance"), "category_id"]
    top_categories = top_n(
        shares.groupBy("category_id").agg(dominance),
        order_by,
        num_segments - 1,
        "segment",
    )
    return top_categories.select(
        "segment", "category_id", lit(_INITIAL_CENTROID_SHARE).alias("share")
    )


def _compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    sums = (
        shares.join(assignments, "user_id")
        .groupBy("segment", "category_id")
        .agg(F.sum("share").alias("share"))
    )
    # Each user's shares sum to 1, so a segment's shares sum to its user count.
    size = F.round(F.sum("share").over(Window.partitionBy("segment"))).cast("bigint")
    return sums.select(
        "segment",
        size.alias("size"),
        "category_id",
        (col("share") / size).alias("share"),
    )


def _compute_distances(
    shares: DataFrame, centroids: DataFrame, num_segments: int
) -> DataFrame:
    """Compute each user's ``squared_distances`` (|v|^2 - 2 dot(v, c) + |c|^2) and the ``nearest`` centroid."""
    centroid_columns = [f"centre_{segment}" for segment in range(num_segments)]
    coordinates = centroids.groupBy("category_id").agg(
        *[
            F.sum(when(col("segment") == segment, col("share"))).alias(name)
            for segment, name in enumerate(centroid_columns)
        ]
    )
    squared_norm_exprs = [
        zeroifnull(F.sum(col(name) ** 2)) for name in centroid_columns
    ]
    num_categories, *squared_norms = coordinates.agg(
        count("*"), *squared_norm_exprs
    ).first()

    share = col("share")
    distances = [
        F.round(F.sum(share * (share - 2 * zeroifnull(name))) + squared_norm, _DECIMALS)
        for name, squared_norm in zip(centroid_columns, squared_norms)
    ]
    nearest = array_position("squared_distances", array_min("squared_distances")) - 1
    return (
        lookup_join(
            shares,
            coordinates,
            ["category_id"],
            "left",
            estimate_fixed_width_bytes(num_categories, num_segments + 1),
        )
        .groupBy("user_id", "click_count")
        .agg(array(*distances).alias("squared_distances"))
        .withColumn("nearest", nearest.cast("int"))
    )
