"""Load retained order messages into a typed orders table and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shoptide.operators import orders
from shoptide.sinks.tables import write_table
from shoptide.sources.schemas import MESSAGES, ORDERS, validate_schema
from shoptide.workspace import materialize


def load_orders(
    messages: DataFrame, orders_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write valid orders, quarantine the other messages, and return each message's outcome from the written tables.

    With ``strict``, any message that is not a valid order fails the job before anything is written.
    """
    decoded = orders.decode(
        validate_schema(messages, MESSAGES, "order messages"), strict
    )
    raw_if_rejected = {
        name: when(col("status") != "ok", col(name))
        for name in ("msg_key", "msg_value")
    }
    decoded = materialize(decoded.withColumns(raw_if_rejected))

    accepted = write_table(orders.filter_valid_orders(decoded), orders_path).withColumn(
        "status", lit("ok")
    )
    rejected = write_table(orders.filter_rejected_messages(decoded), quarantine_path)
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "msg_id", "status", *ORDERS
    )
