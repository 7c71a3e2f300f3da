"""Market basket analysis of ordered categories."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    try_divide,
)

from shoptide.operators.skew import lookup_join, measure_bytes
from shoptide.operators.visits import parse_list_ids
from shoptide.workspace import materialize

_GIANT_FAMILY = 1000


def support_threshold(total: int, min_count: int, min_share: float) -> int:
    """Return the smallest count that satisfies both minimums, avoiding floating-point error."""
    return max(min_count, math.ceil(total * Fraction(str(min_share))))


def find_frequent_itemsets(
    visits: DataFrame, max_size: int = 4, min_baskets: int = 3, min_share: float = 0.001
) -> DataFrame:
    """Return the itemsets of up to ``max_size`` categories that meet the minimum support."""
    baskets, total = _weighted_baskets(visits)
    itemsets_by_size = _mine_itemsets_by_size(
        baskets, support_threshold(total, min_baskets, min_share), max_size
    )
    return reduce(DataFrame.union, itemsets_by_size).select(
        array_join(col("members").cast("array<string>"), ",").alias("category_ids"),
        F.size("members").alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(total)).alias("support"),
    )


def find_association_rules(visits: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return category pairs found in at least ``min_baskets`` orders, with confidence in both directions and lift."""
    baskets, total = _weighted_baskets(visits)
    item_counts, pair_counts = _mine_itemsets_by_size(baskets, min_baskets, max_size=2)
    itemset = col("members")
    item_counts = item_counts.select(itemset[0].alias("category_id"), "basket_count")
    item_counts_bytes = measure_bytes(item_counts)

    pairs = pair_counts.select(
        itemset[0].alias("category_a"), itemset[1].alias("category_b"), "basket_count"
    )
    for side in "ab":
        join_key = f"category_{side}"
        pairs = lookup_join(
            pairs,
            item_counts.toDF(join_key, f"baskets_{side}"),
            [join_key],
            lookup_bytes=item_counts_bytes,
        )
    joint_count = col("basket_count")
    return pairs.select(
        "category_a",
        "category_b",
        joint_count,
        (joint_count / col("baskets_a")).alias("confidence_a_b"),
        (joint_count / col("baskets_b")).alias("confidence_b_a"),
        (
            joint_count
            * float(total)
            / (col("baskets_a").cast("double") * col("baskets_b"))
        ).alias("lift"),
    )


def _weighted_baskets(visits: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct non-empty ``basket`` with its order count as ``weight``, and the total weight."""
    basket = sort_array(array_distinct(parse_list_ids("order_category_ids"))).alias(
        "basket"
    )
    basket_counts = (
        visits.filter(col("order_category_ids") != "")
        .groupBy(basket)
        .agg(count("*").alias("weight"))
    )
    materialized = materialize(
        basket_counts.withColumn("basket_no", monotonically_increasing_id())
    )
    baskets = materialized.filter(F.size("basket") > 0)
    return baskets, baskets.agg(F.sum("weight")).first()[0] or 0


def _mine_itemsets_by_size(
    baskets: DataFrame, min_count: int, max_size: int
) -> list[DataFrame]:
    """Mine itemsets in at least ``min_count`` baskets, as one DataFrame of ``members`` and ``basket_count`` per size.

    As in Apriori, only frequent itemsets are extended, one item at a time, so the cost of a large basket depends
    on its frequent itemsets rather than on all its subsets. MLlib's FP-growth has no maximum itemset size
    and never finishes when a large basket recurs.
    """
    basket_items = baskets.select(
        "basket_no", "weight", explode("basket").alias("member")
    )
    candidates = basket_items.select(
        "basket_no", "weight", array("member").alias("members")
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        counts = candidates.groupBy("members").agg(
            F.sum("weight").alias("basket_count")
        )
        frequent = materialize(counts.filter(col("basket_count") >= min_count))
        itemsets_by_size.append(frequent)
        if size < max_size:
            frequent_by_basket = lookup_join(
                candidates, frequent.select("members"), ["members"], "left_semi"
            )
            candidates = _generate_candidates(
                _group_by_prefix(frequent_by_basket, size), min_count
            )
    return itemsets_by_size


def _group_by_prefix(itemsets: DataFrame, size: int) -> DataFrame:
    """Group each basket's frequent itemsets by prefix (``stem``) and collect their last items (``endings``)."""
    return materialize(
        itemsets.groupBy(
            "basket_no", "weight", F.slice("members", 1, size - 1).alias("stem")
        )
        .agg(sort_array(collect_list(col("members")[size - 1])).alias("endings"))
        .filter(F.size("endings") > 1)
    )


def _generate_candidates(prefix_groups: DataFrame, min_count: int) -> DataFrame:
    """Generate each basket's candidates from a prefix and two suffix items, including all that could be frequent."""
    is_oversized = F.size("endings") > _GIANT_FAMILY
    later_suffixes = F.slice("endings", col("place") + 2, F.size("endings"))
    candidates = (
        prefix_groups.filter(~is_oversized)
        .select("*", posexplode("endings").alias("place", "ending"))
        .select(
            "basket_no",
            "weight",
            "stem",
            "ending",
            explode(later_suffixes).alias("added"),
        )
    )
    if not prefix_groups.filter(is_oversized).isEmpty():
        candidates = _add_oversized_baskets(
            candidates, prefix_groups.filter(is_oversized), min_count
        )
    return candidates.select(
        "basket_no", "weight", concat("stem", array("ending", "added")).alias("members")
    )


def _add_oversized_baskets(
    candidates: DataFrame, oversized_groups: DataFrame, min_count: int
) -> DataFrame:
    """Add candidates from oversized baskets without enumerating every combination.

    For each prefix and suffix, the largest baskets whose cumulative weight is below ``min_count`` can't make an
    itemset frequent on their own, so they are only checked against candidates generated from other baskets.
    """
    largest_first = Window.partitionBy("stem", "ending").orderBy(
        desc("length"), "basket_no"
    )
    suffixes = materialize(
        oversized_groups.select(
            "*", F.size("endings").alias("length"), explode("endings").alias("ending")
        )
        .withColumn("only_confirms", F.sum("weight").over(largest_first) < min_count)
        .drop("endings")
    )
    basket_items = suffixes.select("basket_no", "stem", col("ending").alias("added"))
    suffix_pairs = lookup_join(
        suffixes.filter(~col("only_confirms")), basket_items, ["basket_no", "stem"]
    )
    generated = candidates.union(
        suffix_pairs.filter(col("ending") < col("added")).select(*candidates.columns)
    )

    distinct_candidates = generated.select("stem", "ending", "added").distinct()
    to_check = lookup_join(
        distinct_candidates, suffixes.filter("only_confirms"), ["stem", "ending"]
    )
    matched = to_check.join(basket_items, ["basket_no", "stem", "added"], "left_semi")
    return generated.union(matched.select(*candidates.columns))
