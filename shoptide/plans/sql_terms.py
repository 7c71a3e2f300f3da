"""Business definitions as DuckDB SQL fragments, shared by the reports' reference queries."""

from shoptide.plans.periods import FIRST_REPORT_DATE, LAST_REPORT_DATE


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def parse_list_ids(column: str) -> str:
    parsed_ids = f"list_transform(string_split(coalesce({column}, ''), ','), lambda piece: {parse_integer('piece')})"
    return f"list_filter({parsed_ids}, lambda number: number IS NOT NULL)"


def split_list(text: str, delimiter: str) -> str:
    trimmed = f"rtrim({text}, '{delimiter}')"
    return f"CASE WHEN {trimmed} <> '' THEN string_split({trimmed}, '{delimiter}') ELSE [] END"


def words(text: str) -> str:
    return f"CASE WHEN {text} = '' THEN [''] ELSE {split_list(text, ' ')} END"


def format_time(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def format_hour(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d_%H')"


def arrival_interval(seconds: int) -> str:
    return f"make_timestamp(epoch_us(received_at) // {seconds}000000 * {seconds}000000)"


def amount_text(amount: str) -> str:
    sign = f"CASE WHEN {amount} < 0 THEN '-' ELSE '' END"
    integer_part = f"format('{{:,}}', floor(abs({amount}))::HUGEINT)"
    fractional_part = (
        f"rtrim(rtrim('.' || split_part({amount}::VARCHAR, '.', 2), '0'), '.')"
    )
    return f"{sign} || {integer_part} || {fractional_part}"


def interactions(visits: str, item_type: str = "category") -> str:
    return f"""(
        SELECT *, 'click' AS kind, click_{item_type}_id AS {item_type}_id FROM {visits} WHERE click_{item_type}_id <> 0
        UNION ALL SELECT *, 'order', unnest({parse_list_ids(f"order_{item_type}_ids")}) FROM {visits}
        UNION ALL SELECT *, 'pay', unnest({parse_list_ids(f"pay_{item_type}_ids")}) FROM {visits}
    )"""


def category_counts(visits: str, *keys: str) -> str:
    return f"(SELECT {', '.join([*keys, 'category_id'])}, {COUNT_AGGREGATES} FROM {interactions(visits)} GROUP BY ALL)"


def top_ten(counts: str, *keys: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    rank = f"row_number() OVER ({partition_clause} ORDER BY {POPULARITY_ORDER}, category_id)::INTEGER AS category_rank"
    columns = ", ".join(
        [*keys, rank, "category_id, click_count, order_count, pay_count"]
    )
    return f"(SELECT {columns} FROM {counts} QUALIFY category_rank <= 10)"


ARRIVAL = "make_timestamp(epoch_us(received_at))"
SESSION = "nullif(nullif(session_id, ''), 'null')"
KEYWORD = "nullif(nullif(trim(lower(search_keyword), ' '), ''), 'null')"
STOP_TOKENS = "('.', '?', '@', '#', '$', '!', ',', '=', '*', '%')"
IN_COHORT = "age BETWEEN 20 AND 40"
IN_REPORT_RANGE = f"visit_date BETWEEN '{FIRST_REPORT_DATE}' AND '{LAST_REPORT_DATE}'"
POPULARITY_ORDER = "click_count DESC, order_count DESC, pay_count DESC"
COUNT_AGGREGATES = """
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count"""
PACKED_RECORD = """
    'categoryid=' || category_id || '|clickCount=' || click_count
    || '|orderCount=' || order_count || '|payCount=' || pay_count"""
ACTION_TS = """
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
         AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END"""

VALID_DATE_VISITS = """(
    SELECT *, try_cast(visit_date AS DATE) AS log_date FROM user_visits
    WHERE regexp_full_match(visit_date, '[0-9]{4}(-[0-9]{2}){2}') AND visit_date >= '0001'
      AND log_date IS NOT NULL
)"""
VALID_TIME_VISITS = (
    f"(SELECT *, {ACTION_TS} AS ts FROM user_visits WHERE ts IS NOT NULL)"
)
SESSION_VISITS = f"(SELECT * FROM {VALID_TIME_VISITS} WHERE {SESSION} IS NOT NULL)"
ON_TIME_VISITS = f"(SELECT * FROM {VALID_TIME_VISITS} WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000)"
ON_TIME_SESSION_VISITS = f"(SELECT * FROM {ON_TIME_VISITS} WHERE {SESSION} IS NOT NULL)"
COHORT_VISITS = f"(SELECT user_visits.* FROM user_visits JOIN user_info USING (user_id) WHERE {IN_COHORT})"
REPORT_VISITS = f"(SELECT * FROM {COHORT_VISITS} WHERE {IN_REPORT_RANGE})"

# DuckDB parses unquoted JSON numbers as doubles, so quote the price to preserve its precision.
_PRICE_QUOTED = r"""regexp_replace(msg_value, '("price"\s*:\s*)([-0-9][-+0-9.eE]*)', '\1"\2"', 'g')"""
DECODED_MESSAGES = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(msg_value) THEN {_PRICE_QUOTED}::JSON END AS body FROM order_messages
    ), typed AS (
        SELECT *, json_extract_string(body, '$.orderId') AS order_id,
               coalesce(json_extract_string(body, '$.provinceId'), '0') AS province_text,
               {parse_integer("province_text", "INTEGER")} AS province_id,
               try_cast(coalesce(json_extract_string(body, '$.price'), '0') AS DECIMAL(18, 2)) AS price
        FROM parsed
    )
    SELECT msg_id, received_at, order_id, province_id, price,
           CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN province_id IS NULL OR price IS NULL THEN 'bad_field'
                ELSE 'ok' END AS status
    FROM typed
)"""
SENT_ORDERS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE status = 'ok')"
TURNOVER_AGGREGATES = "count(*) AS order_count, sum(price)::DECIMAL(28, 2) AS turnover"
