"""Schemas of the shop's tables and topics, as mappings from column name to Spark type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

VISITS: Schema = {
    "visit_date": "string",
    "user_id": "bigint",
    "session_id": "string",
    "page_id": "bigint",
    "action_time": "string",
    "search_keyword": "string",
    "click_category_id": "bigint",
    "click_product_id": "bigint",
    "order_category_ids": "string",
    "order_product_ids": "string",
    "pay_category_ids": "string",
    "pay_product_ids": "string",
    "received_at": "timestamp",
}
USERS: Schema = {
    "user_id": "bigint",
    "username": "string",
    "display_name": "string",
    "age": "int",
    "profession": "string",
    "city": "string",
    "sex": "string",
}
ORDERS: Schema = {"order_id": "string", "province_id": "int", "price": "decimal(18,2)"}
MESSAGES: Schema = {
    "msg_id": "bigint",
    "received_at": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}
LINES: Schema = {"line_id": "bigint", "received_at": "timestamp", "line_text": "string"}
PACKED_RECORDS: Schema = {
    "record_id": "bigint",
    "run_date": "string",
    "record": "string",
}
HASH_ENTRIES: Schema = {
    "hash_key": "string",
    "hash_field": "string",
    "hash_value": "string",
}

TABLES: Mapping[str, Schema] = {
    "user_visits": VISITS,
    "user_info": USERS,
    "order_events": ORDERS,
    "order_messages": MESSAGES,
    "text_messages": MESSAGES,
    "text_lines": LINES,
    "packed_records": PACKED_RECORDS,
    "hash_entries": HASH_ENTRIES,
}


class InputError(ValueError):
    """Raised when a job receives an invalid table, value or directory."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def validate_schema(
    df: DataFrame, expected_schema: Schema, description: str
) -> DataFrame:
    """Return ``df`` after checking that it has the expected columns and types. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise InputError(f"{description}: {'; '.join(errors)}")
    return df
