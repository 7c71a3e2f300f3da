"""Conversion between order rows and messages, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptide.functions.evaluation import expand_struct_once
from shoptide.functions.numbers import TURNOVER_TYPE, parse_integer, parse_price
from shoptide.functions.order_json import parse_order_fields, to_order_json
from shoptide.functions.text import is_empty
from shoptide.sources.schemas import ORDERS, validate_schema


def encode(orders: DataFrame) -> DataFrame:
    """Serialize orders to JSON messages keyed by order id."""
    validate_schema(orders, ORDERS, "orders")
    value = to_order_json(col("order_id"), col("province_id"), col("price"))
    return orders.select(col("order_id").alias("msg_key"), value.alias("msg_value"))


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse messages, adding ``status``, ``order_id``, ``province_id`` and ``price`` columns.

    The status is ``ok``, ``empty``, ``malformed`` (not exactly one JSON object) or ``bad_field``; the order fields
    are null unless it is ``ok``. Numbers may be quoted and default to 0 when missing. With ``strict``, an invalid
    message fails the job.
    """
    message = col("msg_value")
    province_id = parse_integer(coalesce("provinceId", lit("0")), "int")
    price = parse_price(coalesce("price", lit("0")))
    numeric_fields = struct(province_id.alias("province_id"), price.alias("price"))
    parsed = messages.select(
        "*", expand_struct_once(parse_order_fields(message))
    ).select(
        *messages.columns,
        "unparsed",
        col("orderId").alias("order_id"),
        expand_struct_once(numeric_fields)
    )

    status = (
        when(is_empty(message), "empty")
        .when(col("unparsed").isNotNull(), "malformed")
        .when(col("province_id").isNull() | col("price").isNull(), "bad_field")
        .otherwise("ok")
    )
    if strict:
        error_message = concat_ws(": ", lit("message is not an order"), status, message)
        parsed = parsed.filter(assert_true(status == "ok", error_message).isNull())
    order_columns = [when(status == "ok", col(name)).alias(name) for name in ORDERS]
    return parsed.select(*messages.columns, status.alias("status"), *order_columns)


def filter_valid_orders(decoded: DataFrame) -> DataFrame:
    """Return the valid orders from decoded messages, dropping the status and raw message columns."""
    return decoded.filter(col("status") == "ok").drop("status", "msg_key", "msg_value")


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed to decode, with their status."""
    return decoded.filter(col("status") != "ok").drop(*ORDERS)


def parse_orders(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode messages and return the valid orders."""
    return filter_valid_orders(decode(messages, strict))


def reconcile(booked: DataFrame, sent: DataFrame) -> DataFrame:
    """Reconcile two sets of orders by id as ``missing``, ``unbooked``, ``conflict``, ``repeated`` or ``matched``.

    Both sides are unioned and aggregated instead of joined, so the cost stays linear in the row count even
    when an id is heavily duplicated on both sides.
    """
    is_booked = col("is_booked")
    price = col("price")
    all_orders = booked.select(*ORDERS, lit(True).alias("is_booked")).union(
        sent.select(*ORDERS, lit(False))
    )
    has_conflict = (
        (F.min("province_id") != F.max("province_id"))
        | (F.min(price) != F.max(price))
        | bool_or(col("province_id").isNull() | price.isNull())
    )
    totals = (
        all_orders.filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(
            has_conflict.alias("differs"),
            count_if(is_booked).alias("booked_count"),
            count_if(~is_booked).alias("sent_count"),
            zeroifnull(F.sum(when(is_booked, price)))
            .cast(TURNOVER_TYPE)
            .alias("booked_total"),
            zeroifnull(F.sum(when(~is_booked, price)))
            .cast(TURNOVER_TYPE)
            .alias("sent_total"),
        )
    )
    status = (
        when(col("sent_count") == 0, "missing")
        .when(col("booked_count") == 0, "unbooked")
        .when(col("differs"), "conflict")
        .when(greatest("booked_count", "sent_count") > 1, "repeated")
        .otherwise("matched")
    )
    return totals.select(
        "order_id",
        status.alias("status"),
        "booked_count",
        "sent_count",
        "booked_total",
        "sent_total",
    )
