"""Report the top categories for a date range and age cohort, and preview the input table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.operators.categories import with_packed_record
from shoptide.operators.cohorts import AgeRange, UserDimension, filter_cohort
from shoptide.operators.touches import explode_actions, popularity_order
from shoptide.operators.visits import filter_date_range
from shoptide.sinks.console import print_rows
from shoptide.sources.schemas import USERS, VISITS, InputError
from shoptide.sources.tables import open_table

_VISIT_COLUMNS = (
    "visit_date",
    "user_id",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)
_USER_COLUMNS = ("user_id", "age")
_PREVIEW_ROWS = 10


def preview_table(
    spark: SparkSession, visits_table: str, row_count: int = 20
) -> DataFrame:
    """Validate the visit log's schema, then print and return sample rows."""
    preview_df = open_table(spark, visits_table, VISITS).limit(row_count)
    print_rows(preview_df, f"Rows of {visits_table}", row_count)
    return preview_df


def report_top_categories(
    spark: SparkSession,
    visits_table: str,
    users_table: str,
    first_date: str,
    last_date: str,
    age_range: AgeRange = AgeRange(),
    length: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Print and return the cohort's top categories, ranked by clicks, then orders, then payments.

    Invalid entries in the id lists are counted in the same pass and reported. With ``strict``, they fail the job.
    """
    visits = open_table(
        spark, visits_table, {name: VISITS[name] for name in _VISIT_COLUMNS}
    )
    users = open_table(
        spark, users_table, {name: USERS[name] for name in _USER_COLUMNS}
    )
    visits = filter_date_range(visits, first_date, last_date)
    cohort = UserDimension(filter_cohort(users, age_range))
    title = f"Actions of ages {age_range.youngest} to {age_range.oldest} from {first_date} to {last_date}"
    print_rows(cohort.some_actions(visits, _PREVIEW_ROWS), title, _PREVIEW_ROWS)

    # Invalid ids are counted under the null category, which is collected along with the top categories.
    counts = cohort.count_touches(
        explode_actions(visits, "user_id").select("user_id", "kind", "category_id")
    )
    top_counts = counts.orderBy(
        col("category_id").isNotNull(), *popularity_order()
    ).limit(length + 1)
    arrow_table = with_packed_record(top_counts).toArrow()
    _report_invalid_ids(arrow_table.to_pylist(), strict)

    top_categories = arrow_table.drop_null()[:length]
    print(f"Top {length} categories", *top_categories["record"], sep="\n")
    ranks = pa.array(range(1, len(top_categories) + 1), pa.int32())
    return spark.createDataFrame(top_categories.add_column(0, "category_rank", ranks))


def _report_invalid_ids(counts: list[dict], strict: bool) -> None:
    if invalid_count := sum(
        row["order_count"] + row["pay_count"]
        for row in counts
        if row["category_id"] is None
    ):
        message = f"{invalid_count} list pieces that are no ids; the report explode_id_list shows them"
        if strict:
            raise InputError(f"the cohort's visits have {message}")
        print(f"Skipped {message}")
