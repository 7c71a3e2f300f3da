"""Streaming turnover deduplicated by order ID, keeping the first record however late its duplicates arrive.

Deduplication uses an aggregation rather than ``dropDuplicates`` because it deterministically picks the first record
within a micro-batch and pre-aggregates duplicates before the shuffle. Each batch's new orders are then merged
into a small state table with one row per province.

Records with the same order ID must arrive in order, as they do on a topic keyed by order ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from shoptide.functions.numbers import TURNOVER_TYPE
from shoptide.operators.orders import parse_orders
from shoptide.sinks.live_table import LiveTable
from shoptide.streaming.runtime import (
    BatchState,
    StreamJob,
    StreamSettings,
    start_foreach_batch,
)
from shoptide.streaming.turnover import TOTALS_SCHEMA

# "identified" counts the first record per order ID. "anonymous" counts orders with no ID, which aren't deduplicated.
_LEDGER_SCHEMA = (
    f"province_id int, identified bigint, identified_turnover {TURNOVER_TYPE}, "
    f"arrived bigint, anonymous bigint, anonymous_turnover {TURNOVER_TYPE}"
)
_CUMULATIVE_COLUMNS = ("arrived", "anonymous", "anonymous_turnover")


def deduplicated_totals_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of deduplicated order count, turnover and dropped duplicate count per province."""
    return LiveTable(
        spark, path, f"{TOTALS_SCHEMA}, dropped_count bigint", key=["province_id"]
    )


def start_deduplicated_turnover(
    messages: DataFrame, settings: StreamSettings, output: LiveTable
) -> StreamJob:
    """Maintain cumulative totals of deduplicated orders and overwrite the output after each micro-batch."""
    ledger = BatchState(messages.sparkSession, settings, "ledger", _LEDGER_SCHEMA)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        entries = ledger.added_to(_to_ledger_entries(updates_df), batch_id)
        output.replace(
            _with_deduplicated_totals(
                ledger.leave(_merge_ledger_entries(entries), batch_id)
            )
        )

    dedup_state_df = _aggregate_dedup_state(parse_orders(messages))
    return start_foreach_batch(
        dedup_state_df,
        settings,
        "order_ids",
        process_batch,
        "update",
        large_state=True,
        outputs=[output.path],
    )


def _aggregate_dedup_state(orders: DataFrame) -> DataFrame:
    """Aggregate by order ID and by province in a single pass using grouping sets.

    An order ID is new if it was first and last seen in the same micro-batch.
    """
    order_id = nullif("order_id", lit(""))
    anonymous_price = when(order_id.isNull(), col("price"))
    order_events = orders.select(
        order_id.alias("order_id"),
        "province_id",
        struct("received_at", "msg_id", "province_id", "price").alias("arrival"),
        anonymous_price.alias("anonymous_price"),
        current_timestamp().alias("batch_time"),
    )
    return order_events.groupingSets(
        [["order_id"], ["province_id"]], "order_id", "province_id"
    ).agg(
        F.min("arrival").alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        count("*").alias("arrived"),
        count("anonymous_price").alias("anonymous"),
        F.sum("anonymous_price").alias("anonymous_turnover"),
    )


def _to_ledger_entries(updates_df: DataFrame) -> DataFrame:
    """Build ledger entries: an increment per new order ID and cumulative totals per updated province."""
    is_province = col("province_id").isNotNull()
    is_new_order = col("order_id").isNotNull() & col("is_new")
    return updates_df.filter(is_province | is_new_order).select(
        "first.province_id",
        is_new_order.cast("bigint").alias("identified"),
        when(is_new_order, col("first.price")).alias("identified_turnover"),
        *[when(is_province, col(name)).alias(name) for name in _CUMULATIVE_COLUMNS],
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Sum the identified orders and take the latest cumulative totals for each province."""
    return entries.groupBy("province_id").agg(
        F.sum("identified").alias("identified"),
        F.sum("identified_turnover").cast(TURNOVER_TYPE).alias("identified_turnover"),
        *[max_by(name, "arrived").alias(name) for name in _CUMULATIVE_COLUMNS],
    )


def _with_deduplicated_totals(ledger_df: DataFrame) -> DataFrame:
    order_count = col("identified") + col("anonymous")
    turnover = zeroifnull("identified_turnover") + zeroifnull("anonymous_turnover")
    return ledger_df.withColumns(
        {
            "order_count": order_count,
            "turnover": turnover.cast(TURNOVER_TYPE),
            "dropped_count": col("arrived") - order_count,
        }
    )
