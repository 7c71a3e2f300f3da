"""Audience size and overlap estimates, using bounded-size sketches that are merged before the shuffle."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from shoptide.functions.evaluation import evaluate_once
from shoptide.operators.skew import (
    lookup_join,
    materialize_measured,
    measure_bytes,
    repartition_for_compute,
    salted_join,
)
from shoptide.operators.touches import extract_interactions
from shoptide.operators.visits import (
    filter_clicks,
    filter_valid_dates,
    filter_identified_users,
    session_or_null,
)
from shoptide.workspace import materialize

# Log2 of the sketch sizes. Both give a standard error of about 1.6%, lower for small audiences.
_HLL_BITS = 12
_THETA_BITS = 12

# Two categories are a candidate pair if they match on two MinHash values in the same group. This recalls 99.9% of
# pairs with a Jaccard similarity of 0.2, and prunes 97% of those with a similarity of 0.01.
_HASH_GROUPS = 10
_HASHES_PER_GROUP = 8


def estimate_category_reach(visits: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per category and interaction type (click, order or payment)."""
    return (
        extract_interactions(visits, "user_id", "session_id")
        .groupBy("category_id", "kind")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_BITS)).alias(
                "user_estimate"
            ),
            hll_sketch_estimate(hll_sketch_agg(session_or_null(), _HLL_BITS)).alias(
                "session_estimate"
            ),
        )
    )


def daily_user_sketches(visits: DataFrame) -> DataFrame:
    """Aggregate each date's users into a HyperLogLog sketch of a few kilobytes."""
    sketch = hll_sketch_agg("user_id", _HLL_BITS + 2).alias("users")
    return filter_valid_dates(
        filter_identified_users(visits).groupBy("visit_date").agg(sketch)
    )


def estimate_active_users(
    sketches: DataFrame, range_days: Sequence[int] = (1, 4, 7)
) -> DataFrame:
    """Estimate distinct users over rolling windows of ``range_days`` ending on each date that has a daily sketch."""
    exploded = sketches.withColumn(
        "range_days", explode(lit(list(range_days)))
    ).withColumn("offset", explode(sequence(lit(0), col("range_days") - 1)))
    return (
        exploded.groupBy(
            date_add("visit_date", "offset").alias("end_date"), "range_days"
        )
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            (F.min("offset") == 0).alias("ends_on_log_date"),
        )
        .filter("ends_on_log_date")
        .drop("ends_on_log_date")
    )


def find_similar_categories(visits: DataFrame, min_overlap: float = 0.15) -> DataFrame:
    """Return category pairs whose click audiences have an estimated Jaccard similarity of at least ``min_overlap``.

    A single pass over the log builds a MinHash signature and a theta sketch per category. Locality-sensitive
    hashing (LSH) of the signatures generates candidate pairs, and only their sketches are compared. The LSH is
    tuned for similarities of 0.2 and above; recall declines below that.
    """
    min_hashes = ", ".join(
        f"min(xxhash64(user_id, {seed}))"
        for seed in range(_HASH_GROUPS * _HASHES_PER_GROUP)
    )
    audiences = materialize(
        filter_clicks(filter_identified_users(visits))
        .groupBy("category_id")
        .agg(
            theta_sketch_agg("user_id", _THETA_BITS).alias("sketch"),
            expr(f"array({min_hashes})").alias("signature"),
        )
    )
    sketches = audiences.select("category_id", "sketch")
    sketch_bytes = measure_bytes(sketches)
    pairs = materialize(
        repartition_for_compute(
            _find_candidate_pairs(audiences, min_overlap), "category_a", "category_b"
        )
    )
    for side in "ab":
        join_key = f"category_{side}"
        pairs = lookup_join(
            pairs,
            sketches.toDF(join_key, f"sketch_{side}"),
            [join_key],
            lookup_bytes=sketch_bytes,
        )

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _THETA_BITS + 1)
    )
    overlap = evaluate_once(least(intersection_size / union_size, lit(1.0))).alias(
        "overlap_estimate"
    )
    return pairs.select("category_a", "category_b", overlap).filter(
        col("overlap_estimate") >= min_overlap
    )


def _find_candidate_pairs(audiences: DataFrame, min_overlap: float) -> DataFrame:
    """Return category pairs that share an LSH band and have audience sizes close enough to reach ``min_overlap``.

    Categories with identical signatures (e.g. when one visitor clicked them all) are deduplicated into one
    equivalence class before banding.
    """
    audience_size = theta_sketch_estimate("sketch")
    classes, class_bytes = materialize_measured(
        audiences.groupBy("signature").agg(
            F.min("category_id").alias("class"),
            F.min(audience_size).alias("least"),
            F.max(audience_size).alias("most"),
        )
    )
    band_indices = [
        list(pair)
        for start in range(0, _HASH_GROUPS * _HASHES_PER_GROUP, _HASHES_PER_GROUP)
        for pair in combinations(range(start, start + _HASHES_PER_GROUP), 2)
    ]
    band_hash = xxhash64(*[col("signature")[col("places")[i]] for i in range(2)])
    exploded_indices = explode(from_json(lit(str(band_indices)), "array<array<int>>"))
    banded = classes.withColumn("places", exploded_indices).select(
        band_hash, "class", "least", "most"
    )
    join_sides = [
        banded.toDF("band", f"class_{side}", f"least_{side}", f"most_{side}")
        for side in "ab"
    ]
    pairs = materialize(
        salted_join(*join_sides, ["band"], "class_a")
        .filter(col("class_a") <= col("class_b"))
        .filter(
            least("most_a", "most_b") >= greatest("least_a", "least_b") * min_overlap
        )
        .select("class_a", "class_b")
        .distinct()
    )

    with_class = lookup_join(
        audiences.drop("sketch"), classes, ["signature"], lookup_bytes=class_bytes
    )
    members = materialize(with_class.select("class", "category_id"))
    for side in "ab":
        join_key = f"class_{side}"
        category_column = f"category_{side}"
        pairs = salted_join(
            members.toDF(join_key, category_column), pairs, [join_key], category_column
        )
    pair_columns = ("category_a", "category_b")
    unique_pairs = pairs.filter(
        (col("class_a") < col("class_b")) | (col("category_a") < col("category_b"))
    )
    return unique_pairs.select(least(*pair_columns), greatest(*pair_columns)).toDF(
        *pair_columns
    )
