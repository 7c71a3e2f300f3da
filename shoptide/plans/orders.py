"""Order and turnover reports built from order events and retained order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.numbers import format_amount
from shoptide.functions.text import pad_code
from shoptide.jobs.order_load import load_orders
from shoptide.operators import orders, turnover
from shoptide.plans import sql_terms as sql
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_with_inferred_schema, load_table
from shoptide.sources.topics import FolderTopic
from shoptide.workspace import run_folder


def encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode order events as keyed JSON messages without publishing them."""
    return orders.encode(load_table(spark, data_dir, "order_events"))


ENCODE_ORDERS_SQL = """
    SELECT order_id AS msg_key,
           '{"orderId":' || coalesce(to_json(order_id)::VARCHAR, 'null')
           || ',"provinceId":' || coalesce(province_id::VARCHAR, 'null')
           || ',"price":' || CASE WHEN price IS NULL THEN 'null'
                                  WHEN price = round(price, 1) THEN round(price, 1)::VARCHAR
                                  ELSE price::VARCHAR END || '}' AS msg_value
    FROM order_events"""


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order events to a file-backed topic and return the messages read back from it."""
    topic = FolderTopic("orders", run_folder(spark, "order_topic"))
    topic.publish(
        orders.encode(load_with_inferred_schema(spark, data_dir, "order_events"))
    )
    return topic.read(spark).select("msg_key", "msg_value")


PUBLISH_ORDERS_SQL = ENCODE_ORDERS_SQL


def decode_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode raw order messages into a typed table, quarantining invalid messages with a failure reason."""
    run_dir = run_folder(spark, "decoded_orders")
    messages = load_table(spark, data_dir, "order_messages")
    return load_orders(messages, f"{run_dir}/orders", f"{run_dir}/quarantine", strict)


DECODE_ORDERS_SQL = f"""
    SELECT msg_id, status, order_id, province_id, price
    FROM (SELECT msg_id, status FROM {sql.DECODED_MESSAGES}) LEFT JOIN {sql.SENT_ORDERS} USING (msg_id, status)"""


def pad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-padded province code to each order for export."""
    province_code = pad_code(col("province_id")).alias("province_code")
    return load_table(spark, data_dir, "order_events").select(
        "order_id", "province_id", province_code
    )


PAD_CODES_SQL = """
    SELECT order_id, province_id,
           CASE WHEN length(province_id::VARCHAR) = 2 THEN '' ELSE '0' END || province_id AS province_code
    FROM order_events"""


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's price for display in reports."""
    price_text = format_amount(col("price")).alias("price_text")
    return load_table(spark, data_dir, "order_events").select(
        "order_id", "price", price_text
    )


FORMAT_AMOUNTS_SQL = f"SELECT order_id, price, {sql.amount_text('price')} AS price_text FROM order_events"


def province_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and turnover per province from order events."""
    return turnover.totals_by_province(load_table(spark, data_dir, "order_events"))


PROVINCE_TURNOVER_SQL = f"SELECT province_id, {sql.TURNOVER_AGGREGATES} FROM order_events GROUP BY province_id"


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order events with the topic to find missing, unbooked, conflicting and duplicate orders."""
    return orders.reconcile(
        load_table(spark, data_dir, "order_events"), _load_sent_orders(spark, data_dir)
    )


ORDER_RECONCILIATION_SQL = f"""
    WITH sides AS (
        SELECT order_id, province_id, price, true AS booked FROM order_events
        UNION ALL SELECT order_id, province_id, price, false FROM {sql.SENT_ORDERS}
    ), compared AS (
        SELECT order_id, count(DISTINCT (province_id, price)) AS versions,
               count(*) FILTER (booked) AS booked_count, count(*) FILTER (NOT booked) AS sent_count,
               coalesce(sum(price) FILTER (booked), 0)::DECIMAL(28, 2) AS booked_total,
               coalesce(sum(price) FILTER (NOT booked), 0)::DECIMAL(28, 2) AS sent_total
        FROM sides WHERE order_id <> '' GROUP BY order_id
    )
    SELECT order_id,
           CASE WHEN sent_count = 0 THEN 'missing' WHEN booked_count = 0 THEN 'unbooked'
                WHEN versions > 1 THEN 'conflict' WHEN booked_count + sent_count > 2 THEN 'repeated'
                ELSE 'matched' END AS status,
           booked_count, sent_count, booked_total, sent_total
    FROM compared"""


def turnover_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute order counts and turnover by hour and province, with subtotals and a grand total."""
    return turnover.hourly_rollup(_load_sent_orders(spark, data_dir))


TURNOVER_HOURLY_ROLLUP_SQL = f"""
    SELECT ['hour_province', 'hour', 'province', 'all'][grouping(date_hour, province_id) + 1] AS rollup_level,
           date_hour, province_id, {sql.TURNOVER_AGGREGATES}
    FROM (SELECT *, {sql.format_hour(sql.ARRIVAL)} AS date_hour FROM {sql.SENT_ORDERS})
    GROUP BY CUBE (date_hour, province_id) HAVING count(*) > 0"""


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a province's turnover exceeds three times its trailing 30-minute average."""
    return turnover.detect_spikes(_load_sent_orders(spark, data_dir))


TURNOVER_SPIKES_SQL = f"""
    WITH per_minute AS (
        SELECT province_id, {sql.arrival_interval(60)} AS minute_start, {sql.TURNOVER_AGGREGATES}
        FROM {sql.SENT_ORDERS} GROUP BY ALL
    ), compared AS (
        SELECT m.*, coalesce(sum(b.turnover), 0)::DECIMAL(28, 2) AS baseline_total
        FROM per_minute m LEFT JOIN per_minute b ON b.province_id = m.province_id
         AND b.minute_start >= m.minute_start - INTERVAL 30 MINUTE AND b.minute_start < m.minute_start
        GROUP BY ALL
    )
    SELECT * FROM compared
    WHERE order_count >= 3 AND turnover * 10 > baseline_total
      AND minute_start >= (SELECT min(minute_start) FROM per_minute) + INTERVAL 30 MINUTE"""


def turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-second report of running turnover by province and write it to a run directory."""
    report = turnover.running_report(_load_sent_orders(spark, data_dir))
    return write_table(report, run_folder(spark, "turnover_report"))


TURNOVER_REPORT_SQL = f"""
    WITH running AS (
        SELECT province_id, tick, sum(sum(price)) OVER so_far AS total, lead(tick) OVER so_far AS next_tick
        FROM (SELECT *, {sql.arrival_interval(1)} + INTERVAL 1 SECOND AS tick FROM {sql.SENT_ORDERS})
        GROUP BY province_id, tick WINDOW so_far AS (PARTITION BY province_id ORDER BY tick)
    )
    SELECT {sql.format_time("batch_end")} AS batch_time, province_id,
           province_id || '--->' || {sql.amount_text("total")} AS report_line
    FROM (SELECT DISTINCT tick AS batch_end FROM running)
    JOIN running ON tick <= batch_end AND batch_end < coalesce(next_tick, 'infinity')"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of order prices in each province."""
    return turnover.price_quantiles(_load_sent_orders(spark, data_dir))


def _load_sent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.parse_orders(load_table(spark, data_dir, "order_messages"))
