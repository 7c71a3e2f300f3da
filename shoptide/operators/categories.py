"""Rankings and breakdowns of categories and products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    first,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from shoptide.functions.packed import CATEGORY_FIELDS, pack_fields
from shoptide.functions.text import is_populated, populated_or_null
from shoptide.operators.cohorts import AgeRange, count_by_user_attributes
from shoptide.operators.ranking import with_global_row_number, top_n, top_n_per_group
from shoptide.operators.skew import estimate_fixed_width_bytes, lookup_join
from shoptide.operators.touches import (
    count_touches,
    popularity_order,
    summed_counts,
    extract_interactions,
)
from shoptide.operators.visits import (
    filter_clicks,
    filter_valid_dates,
    filter_valid_sessions,
    parse_list_ids,
)


def get_top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most popular categories in ``counts``, with their ``category_rank``."""
    return top_n(counts, popularity_order(), n, "category_rank")


def with_category_rank(counts: DataFrame) -> DataFrame:
    """Add a ``category_rank`` column that ranks all categories by popularity."""
    return with_global_row_number(counts, popularity_order(), "category_rank")


def with_packed_record(counts: DataFrame) -> DataFrame:
    """Add a ``record`` column with each category's packed report fields."""
    return counts.withColumn("record", pack_fields(CATEGORY_FIELDS))


def count_list_categories(
    visits: DataFrame, list_column: str, count_column: str
) -> DataFrame:
    """Count occurrences of each category in ``list_column``, reading only that column."""
    exploded = visits.filter(col(list_column) != "").select(
        explode(parse_list_ids(list_column)).alias("category_id")
    )
    return exploded.groupBy("category_id").agg(count("*").alias(count_column))


def leading_by_age_band(
    visits: DataFrame, users: DataFrame, age_range: AgeRange, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories per age band: below, within or above the range, or unknown."""
    counts = count_by_user_attributes(
        extract_interactions(visits, "user_id"),
        users,
        age_range.band().alias("age_band"),
    )
    return top_n_per_group(counts, ["age_band"], popularity_order(), n, "category_rank")


def leading_products_by_city(
    visits: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per city, excluding users without a city."""
    users_with_city = users.filter(is_populated(col("city")))
    counts = count_by_user_attributes(
        extract_interactions(visits, "user_id", item="product"), users_with_city, "city"
    )
    return top_n_per_group(
        counts, ["city"], popularity_order("product"), n, "product_rank"
    )


def rolling_leaders(visits: DataFrame, window_days: int = 4, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories in a rolling window ending on each log date, with the previous day's rank."""
    daily_counts = filter_valid_dates(count_touches(visits, "visit_date"))
    offset = explode(sequence(lit(0), lit(window_days - 1)))
    rolling_counts = (
        daily_counts.withColumn("offset", offset)
        .groupBy(date_add("visit_date", "offset").alias("end_date"), "category_id")
        .agg(*summed_counts())
    )
    log_dates = filter_valid_dates(visits.select("visit_date").distinct()).toDF(
        "end_date"
    )
    top_categories = top_n_per_group(
        rolling_counts, ["end_date"], popularity_order(), n, "category_rank"
    )

    previous_day_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("end_date"))
        .rangeBetween(-1, -1)
    )
    previous_rank = first("category_rank").over(previous_day_window)
    return top_categories.join(log_dates, "end_date", "left_semi").withColumn(
        "previous_rank", previous_rank
    )


def cube_by_city_and_sex(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Count interactions per category, cubed by city and sex. Subtotals are rolled up from the finest grain."""
    dimensions = [
        coalesce(populated_or_null(col(name)), lit("unknown")).alias(name)
        for name in ("city", "sex")
    ]
    base_counts = count_by_user_attributes(
        extract_interactions(visits, "user_id"), users, *dimensions
    )
    grouping_sets = [
        ["category_id", *columns]
        for columns in (["city", "sex"], ["city"], ["sex"], [])
    ]
    return base_counts.groupingSets(grouping_sets, "category_id", "city", "sex").agg(
        *summed_counts()
    )


def top_sessions_by_category(
    visits: DataFrame, num_categories: int = 10, num_sessions: int = 10
) -> DataFrame:
    """Return the sessions with the most clicks in each of the top categories."""
    top_categories = get_top_categories(count_touches(visits), num_categories).select(
        "category_id", "category_rank"
    )
    session_clicks = (
        filter_clicks(visits)
        .filter(is_populated(col("session_id")))
        .select("category_id", "session_id")
    )
    counts = (
        lookup_join(
            session_clicks,
            top_categories,
            ["category_id"],
            lookup_bytes=estimate_fixed_width_bytes(num_categories, 2),
        )
        .groupBy("category_rank", "category_id", "session_id")
        .agg(count("*").alias("session_clicks"))
    )
    sort_order = [desc("session_clicks"), "session_id"]
    return top_n_per_group(
        counts,
        ["category_rank", "category_id"],
        sort_order,
        num_sessions,
        "session_rank",
    )


def conversion_funnel(visits: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage of the click, order, payment funnel, per category.

    An order is in sequence if it falls between the session's first click and last payment. So before the join,
    clicks and payments are aggregated to one row per session and category, and orders deduplicated per second.
    """
    join_keys = ["session_id", "category_id"]
    kind, event_time = col("kind"), col("second")
    time_bounds = (
        extract_interactions(filter_valid_sessions(visits), "session_id", "second")
        .filter(kind != "order")
        .groupBy(*join_keys)
        .agg(
            F.min(when(kind == "click", event_time)).alias("first_click"),
            F.max(when(kind == "pay", event_time)).alias("last_payment"),
        )
        .filter(col("first_click").isNotNull())
    )
    orders = (
        filter_valid_sessions(visits.filter(col("order_category_ids") != ""))
        .select(
            "session_id",
            explode(parse_list_ids("order_category_ids")).alias("category_id"),
            "second",
        )
        .distinct()
    )
    first_order = F.min(when(event_time >= col("first_click"), event_time)).alias(
        "first_order"
    )
    session_stages = (
        time_bounds.join(orders, join_keys, "left")
        .groupBy(*join_keys, "last_payment")
        .agg(first_order)
    )
    counts = session_stages.groupBy("category_id").agg(
        count("*").alias("clicked_sessions"),
        count("first_order").alias("ordered_sessions"),
        count_if(col("last_payment") >= col("first_order")).alias("paid_sessions"),
    )
    return counts.withColumns(
        {
            "order_rate": try_divide("ordered_sessions", "clicked_sessions"),
            "pay_rate": try_divide("paid_sessions", "ordered_sessions"),
        }
    )
