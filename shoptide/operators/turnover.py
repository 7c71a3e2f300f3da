"""Turnover per province. All amounts are decimals, so totals don't depend on summation order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptide.functions.numbers import PRICE_TYPE, TURNOVER_TYPE, format_amount
from shoptide.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_to,
    format_hour,
    format_epoch_second,
    interval_start,
)
from shoptide.operators.skew import repartition_for_compute
from shoptide.workspace import materialize

# Key of the hash that dashboards read turnover from, and the report line separator.
TURNOVER_HASH = "order:turnover:province"
REPORT_ARROW = "--->"

# A KLL sketch of this size has a rank error of about 0.07%.
_QUANTILE_SKETCH_SIZE = 4000


def turnover_aggregates() -> list[Column]:
    """Return aggregate expressions for ``order_count`` and ``turnover``."""
    return [count("*").alias("order_count"), F.sum("price").alias("turnover")]


def totals_by_province(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate orders by ``group_cols`` and province. Orders are not deduplicated."""
    return orders.groupBy(*group_cols, "province_id").agg(*turnover_aggregates())


def report_line() -> Column:
    return concat_ws(REPORT_ARROW, "province_id", format_amount(col("turnover"))).alias(
        "report_line"
    )


def hash_entries(
    province_totals: DataFrame, hash_key: str = TURNOVER_HASH
) -> DataFrame:
    """Convert totals to one hash field per province."""
    return province_totals.select(
        lit(hash_key).alias("hash_key"),
        col("province_id").cast("string").alias("hash_field"),
        format_amount(col("turnover")).alias("hash_value"),
    )


def hourly_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate by hour and province, then derive subtotals for each dimension and a grand total from the result."""
    hour = col("hour")
    province = col("province_id")
    hourly_totals = totals_by_province(
        orders, interval_start(col("received_at"), SECONDS_PER_HOUR).alias("hour")
    )
    cube = hourly_totals.cube("hour", "province_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("turnover").cast(TURNOVER_TYPE).alias("turnover"),
    )
    rollup_level = (
        when(hour.isNotNull() & province.isNotNull(), "hour_province")
        .when(hour.isNotNull(), "hour")
        .when(province.isNotNull(), "province")
        .otherwise("all")
    )
    return cube.select(
        rollup_level.alias("rollup_level"),
        format_hour(hour).alias("date_hour"),
        province,
        "order_count",
        "turnover",
    )


def detect_spikes(
    orders: DataFrame, baseline_minutes: int = 30, factor: int = 3, min_orders: int = 3
) -> DataFrame:
    """Find minutes in which a province's turnover exceeds ``factor`` times its trailing average.

    Minutes at the start of the data that lack a full baseline window are excluded.
    """
    baseline_seconds = baseline_minutes * SECONDS_PER_MINUTE
    minute = floor_to(unix_seconds("received_at"), SECONDS_PER_MINUTE).alias("minute")
    minute_totals = materialize(totals_by_province(orders, minute))
    first_minute = minute_totals.agg(F.min("minute")).scalar()

    baseline_window = (
        Window.partitionBy("province_id")
        .orderBy("minute")
        .rangeBetween(-baseline_seconds, -1)
    )
    baseline = zeroifnull(F.sum("turnover").over(baseline_window)).cast(TURNOVER_TYPE)
    return (
        minute_totals.withColumn("baseline_total", baseline)
        .filter(col("minute") >= first_minute + baseline_seconds)
        .filter(col("order_count") >= min_orders)
        .filter(col("turnover") * baseline_minutes > col("baseline_total") * factor)
        .withColumn("minute_start", timestamp_seconds("minute"))
        .select(
            "province_id", "minute_start", "order_count", "turnover", "baseline_total"
        )
    )


def running_report(orders: DataFrame) -> DataFrame:
    """Return the running total of every province seen so far, for each second with an order.

    Cumulative totals are computed by hour first. Each province-hour is then a single row holding its opening
    balance and arrays of at most 3,600 seconds, which are exploded only after the last shuffle.
    """
    hourly_totals = materialize(
        totals_by_province(orders, unix_seconds("received_at").alias("second"))
        .groupBy("province_id", floor_to(col("second"), SECONDS_PER_HOUR).alias("hour"))
        .agg(
            F.sum("turnover").alias("turnover"),
            collect_list(struct("second", "turnover")).alias("takings"),
        )
    )
    order_seconds = hourly_totals.select(
        "hour", explode("takings.second").alias("second")
    )
    report_times = order_seconds.groupBy("hour").agg(
        collect_set("second").alias("ticks")
    )
    province_hours = (
        _opening_balances(hourly_totals)
        .join(report_times, "hour")
        .join(hourly_totals.drop("turnover"), ["province_id", "hour"], "left")
    )

    cumulative_window = Window.partitionBy("province_id", "hour").orderBy("second")
    running_totals = (
        repartition_for_compute(province_hours, "province_id", "hour")
        .select(
            "province_id",
            "hour",
            "opening",
            _explode_with_report_times("takings", "ticks", "second"),
        )
        .withColumn("taken", F.sum("turnover").over(cumulative_window))
        .filter(col("turnover").isNull() & coalesce("opening", "taken").isNotNull())
        .withColumn("turnover", zeroifnull("opening") + zeroifnull("taken"))
    )
    return running_totals.select(
        format_epoch_second(col("second") + 1).alias("batch_time"),
        "province_id",
        report_line(),
    )


def price_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per province with a mergeable sketch. Each result is an observed price."""
    cents = (col("price") * 100).cast("bigint")
    sketches = orders.groupBy("province_id").agg(
        count("*").alias("order_count"),
        kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    quantile_rows = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "percent", "cents"
    )
    price = (col("cents").cast("decimal(20,0)") / 100).cast(PRICE_TYPE)
    return sketches.select("*", quantile_rows).select(
        "province_id", "percent", "order_count", price.alias("price")
    )


def _opening_balances(hourly_totals: DataFrame) -> DataFrame:
    """Return each province's cumulative total before every hour with any order, starting as null in its first hour."""
    preceding_window = (
        Window.partitionBy("province_id")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_totals.groupBy("province_id")
        .agg(
            F.min("hour").alias("first_hour"),
            collect_list(struct("hour", "turnover")).alias("takings"),
        )
        .withColumn("all_hours", hourly_totals.agg(collect_set("hour")).scalar())
        .select(
            "province_id",
            "first_hour",
            _explode_with_report_times("takings", "all_hours", "hour"),
        )
        .withColumn("opening", F.sum("turnover").over(preceding_window))
        .filter(col("turnover").isNull() & (col("hour") >= col("first_hour")))
        .select("province_id", "hour", "opening")
    )


def _explode_with_report_times(
    totals_col: str, report_times_col: str, time_col: str
) -> Column:
    """Explode an array of (time, turnover) structs, adding a marker row with null turnover for each report time."""
    markers = transform(
        report_times_col,
        lambda time: struct(time.alias(time_col), lit(None).alias("turnover")),
    )
    return inline(concat(coalesce(totals_col, array()), markers))
