"""Test that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    pmod,
    repeat,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptide.operators.cohorts import count_by_user_attributes
from shoptide.operators.ranking import with_global_row_number
from shoptide.operators.skew import (
    HotKeys,
    explode_keeping_array,
    flag_first,
    lookup_join,
    salted_join,
)
from shoptide.operators.timeline import (
    SPAN_SECONDS,
    with_asof_value,
    with_next_value,
    with_trailing_sum,
)
from shoptide.session import session_settings
from tests.support import get_query_plan, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: 50% of rows are exact duplicates with key 7, and another 10% have a null key."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, 7).when(col("id") % 10 != 1, col("id") % 1000)
    value = when(is_hot, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), value.alias("n")
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table covering half the keys, with two rows per key and a narrower join key type."""
    return spark.range(1000).select(
        (col("id") % 500).cast("int").alias("key"), col("id").alias("label")
    )


@pytest.fixture
def timeline(spark):
    """Return events around the epoch, with tied timestamps, span boundary values and multi-span gaps."""

    def random_int(seed, upper_bound):
        return pmod(xxhash64("id", lit(seed)), lit(upper_bound))

    second = (random_int(1, 40) - 20) * SPAN_SECONDS + random_int(2, 3) - 1
    df = spark.range(600).select(
        random_int(3, 6).alias("key"),
        second.alias("second"),
        random_int(4, 4).alias("value"),
    )
    return df.distinct()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how, no_broadcast):
    salted = lookup_join(skewed, lookup, ["key"], how)
    assert "_salt" in get_query_plan(salted) and "Broadcast" not in get_query_plan(
        salted
    )
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, skewed, lookup, no_broadcast
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = (
            lookup_join(skewed, lookup, ["key"])
            .select("key", spark_partition_id())
            .distinct()
        )
        assert (
            len(
                [
                    partition_id
                    for key, partition_id in collect_sorted_rows(key_partitions)
                    if key == 7
                ]
            )
            >= 4
        )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "_salt" not in get_query_plan(lookup_join(skewed, lookup, ["key"]))
        large_lookup = lookup.withColumn(
            "text", repeat(col("label").cast("string"), 100)
        )
        assert "_salt" in get_query_plan(lookup_join(skewed, large_lookup, ["key"]))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_user_skewed_on_both_sides_is_weighted_without_join_explosion(
    spark, broadcast_limit
):
    interactions = spark.range(300_000).selectExpr(
        "1L AS user_id", "'click' AS kind", "5L AS category_id"
    )
    user_attributes = spark.range(300_000).selectExpr(
        "1L AS user_id", "id % 3 = 0 AS trait"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        counts = collect_sorted_rows(
            count_by_user_attributes(interactions, user_attributes, "trait")
        )
    assert counts == [(False, 5, 60_000_000_000, 0, 0), (True, 5, 30_000_000_000, 0, 0)]


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(
    spark, no_broadcast
):
    left = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id AS member")
    right = spark.range(60).selectExpr(
        "if(id < 50, 0, 2000 + id) AS key", "id AS other"
    )
    joined = collect_sorted_rows(
        salted_join(left, right, ["key"], "member").withColumn(
            "task", spark_partition_id()
        )
    )
    assert [row[:3] for row in joined] == collect_sorted_rows(left.join(right, "key"))
    assert len({partition_id for key, *_, partition_id in joined if key == 0}) >= 4


def test_explode_spreads_large_array_across_partitions(spark):
    arrays = spark.range(1).selectExpr(
        "id", "transform(sequence(1, 2000), n -> struct(n)) AS items"
    )
    rows = collect_sorted_rows(
        explode_keeping_array(arrays, "id", "items", "item").select(
            "item", spark_partition_id()
        )
    )
    assert [item for item, _ in rows] == list(range(1, 2001)) and len(
        {partition_id for _, partition_id in rows}
    ) >= 4


def test_trailing_sum_spreads_hot_key_burst_across_partitions(spark, no_broadcast):
    click_burst = spark.range(6000).selectExpr(
        "1 AS key", "id * 10000 AS micros", "1 AS clicks"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        trailing_sums = with_trailing_sum(
            click_burst, "key", "micros", "clicks", 120_000_000, "load"
        )
        rows = collect_sorted_rows(trailing_sums.select("load", spark_partition_id()))
    assert [total for total, _ in rows] == list(range(1, 6001)) and len(
        {partition_id for _, partition_id in rows}
    ) >= 4


def test_uniform_and_empty_tables_have_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(NUM_ROWS), ["id"]).splits
    assert not HotKeys.find(spark.range(0), ["id"]).splits


def test_flag_first_marks_exactly_one_minimum_row_per_key(skewed):
    flagged = collect_sorted_rows(flag_first(skewed, ["key"], "n", "is_first"))
    assert len(flagged) == NUM_ROWS
    assert [
        (key, n) for key, n, is_first in flagged if is_first
    ] == collect_sorted_rows(skewed.groupBy("key").min("n"))


def test_global_row_number_matches_unpartitioned_window(spark, timeline):
    sort_cols = [desc("value"), "second", "key"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(timeline, sort_cols, "place")
    assert numbered.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        timeline.select(row_number().over(Window.orderBy(*sort_cols)), "*")
    )


def test_next_value_matches_lead_over_key_window(timeline):
    window = Window.partitionBy("key").orderBy("second", "value")
    expected = timeline.withColumn("next", lead("value").over(window))
    assert collect_sorted_rows(
        with_next_value(timeline, "key", "value", "next")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("later", [False, True])
def test_asof_value_excludes_equal_timestamps(timeline, later):
    sparse = timeline.withColumn(
        "value", when(F.hash("*") % 4 == 0, col("second") * 10 + col("value"))
    )
    rows = collect_sorted_rows(sparse)
    sign = 1 if later else -1

    def find_asof_value(key, second):
        candidates = [
            (sign * (row_second - second), value)
            for row_key, row_second, value in rows
            if row_key == key
        ]
        return min(
            (
                candidate
                for candidate in candidates
                if candidate[0] > 0 and candidate[1] is not None
            ),
            default=(0, None),
        )[1]

    expected = [
        (key, second, value, find_asof_value(key, second))
        for key, second, value in rows
    ]
    assert (
        collect_sorted_rows(
            with_asof_value(sparse, ["key"], "value", "closest", later=later)
        )
        == expected
    )


def test_trailing_sum_matches_range_window(timeline):
    window = Window.partitionBy("key").orderBy("second").rangeBetween(-SPAN_SECONDS, 0)
    expected = timeline.withColumn("total", F.sum("value").over(window))
    assert collect_sorted_rows(
        with_trailing_sum(timeline, "key", "second", "value", SPAN_SECONDS, "total")
    ) == collect_sorted_rows(expected)
