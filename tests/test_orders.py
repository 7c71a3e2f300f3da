from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shoptide.jobs.order_load import load_orders
from shoptide.operators import orders, turnover
from shoptide.sources.schemas import InputError
from tests.support import (
    make_dataframe,
    sort_rows,
    make_message,
    make_order_message,
    collect_sorted_rows,
)

# Synthetic messages, most of them deliberately invalid.
VALID_ORDERS = {
    '{"orderId":"x","provinceId":7,"price":100.5}': ("x", 7, "100.50"),
    ' {\n"price" : "1.005", "provinceId" : "-3" }\r\n': (None, -3, "1.01"),
    "{}": (None, 0, "0.00"),
    '{"orderId":null,"provinceId":null,"price":null}': (None, 0, "0.00"),
    '{"OrderId":"x","ProvinceId":7,"PRICE":1}': (None, 0, "0.00"),
    '{"orderId":1.50,"price":1234567890123456.785}': ("1.50", 0, "1234567890123456.79"),
    '{"orderId":"\\"price\\":1}","price":-2e-2}': ('"price":1}', 0, "-0.02"),
    '{"coupon":{"price":5,"tags":["}"]},"price":3,"unparsed":"x"}': (None, 0, "3.00"),
    '{"\\u006FrderId":1.50,"pric\\u0065":1234567890123456.78}': (
        "1.50",
        0,
        "1234567890123456.78",
    ),
    '{"provinceId":-2147483648}': (None, -(2**31), "0.00"),
}
INVALID_ORDERS_BY_REASON = {
    "empty": [None, ""],
    "malformed": [
        *[
            " ",
            "null",
            "7",
            '"{}"',
            "[{}]",
            "{'price':1}",
            '{"price":1',
            '{"price":1,}',
            "{price:1}",
        ],
        *[
            '{"price":01}',
            '{"price":1.}',
            '{"price":+1}',
            '{"price":NaN}',
            '{"orderId":"a\nb"}',
            '{"a":"\\x"}',
        ],
        *[
            "{} x",
            "{}{}",
            "{}}",
            '{"a":{}} {"b":1}',
            '{"a":1} /* c */',
            '{"a":{"b":1}',
            '{"a":"\t"}',
        ],
    ],
    "bad_field": [
        *[
            '{"provinceId":7.0}',
            '{"provinceId":1e1}',
            '{"provinceId":2147483648}',
            '{"provinceId":""}',
        ],
        *[
            '{"provinceId":true}',
            '{"provinceId":[1]}',
            '{"price":"free"}',
            '{"price":{}}',
            '{"price":1e16}',
        ],
    ],
}


def test_decode_sets_status_and_populates_fields_only_for_valid_orders(spark):
    expected = {
        payload: ("ok", order_id, province, Decimal(price))
        for payload, (order_id, province, price) in VALID_ORDERS.items()
    }
    expected |= {
        payload: (status, None, None, None)
        for status, payloads in INVALID_ORDERS_BY_REASON.items()
        for payload in payloads
    }
    messages = make_dataframe(
        spark,
        "order_messages",
        [make_message(n, 0, payload, "key") for n, payload in enumerate(expected)],
    )
    decoded_df = orders.decode(messages).select(
        "msg_value", "status", "order_id", "province_id", "price"
    )
    assert {
        payload: tuple(fields) for payload, *fields in collect_sorted_rows(decoded_df)
    } == expected


def test_encode_decode_round_trip(spark):
    order_rows = [
        ('q"\\\n\x01}é😀', 7, Decimal("120.00")),
        (None, -1, Decimal("-0.05")),
        ("", 0, Decimal("9999999999999999.99")),
    ]
    orders_df = make_dataframe(
        spark,
        "order_events",
        [dict(zip(("order_id", "province_id", "price"), row)) for row in order_rows],
    )
    assert collect_sorted_rows(
        orders.parse_orders(orders.encode(orders_df), strict=True)
    ) == sort_rows(order_rows)


def test_encode_writes_nulls_and_at_least_one_decimal_place(spark):
    orders_df = make_dataframe(
        spark,
        "order_events",
        [{}, {"order_id": "é", "province_id": 7, "price": Decimal("100")}],
    )
    assert collect_sorted_rows(orders.encode(orders_df)) == [
        (None, '{"orderId":null,"provinceId":null,"price":null}'),
        ("é", '{"orderId":"é","provinceId":7,"price":100.0}'),
    ]


def test_encode_rejects_mismatched_schema(spark):
    with pytest.raises(InputError, match="price is double, expected decimal"):
        orders.encode(
            spark.createDataFrame([], "order_id string, province_id int, price double")
        )


def test_load_orders_quarantines_invalid_messages_or_fails_when_strict(spark, tmp_path):
    messages = make_dataframe(
        spark,
        "order_messages",
        [make_order_message(1, 0, "a", 1, "2"), make_message(2, 0, "{", "b")],
    )
    load_orders(messages, f"{tmp_path}/orders", f"{tmp_path}/bad")
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").drop("received_at")
    assert collect_sorted_rows(quarantined_df) == [(2, "b", "{", "malformed")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/orders").drop("received_at")
    ) == [(1, "a", 1, Decimal(2))]

    with pytest.raises(PySparkException, match="not an order: malformed"):
        load_orders(
            messages, f"{tmp_path}/strict", f"{tmp_path}/strict_bad", strict=True
        )
    assert not (tmp_path / "strict").exists()


def test_price_quantiles_preserve_decimals_beyond_double_precision(spark):
    price = Decimal("9999999999999999.99")
    orders_df = make_dataframe(
        spark, "order_events", [{"province_id": 1, "price": price}]
    )
    assert collect_sorted_rows(turnover.price_quantiles(orders_df, [50])) == [
        (1, 50, 1, price)
    ]
