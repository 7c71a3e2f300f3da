"""Extract and count category or product interactions ("touches"): clicks, orders and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    assert_true,
    col,
    concat,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    when,
)

from shoptide.functions.numbers import parse_integer
from shoptide.functions.text import split_literal
from shoptide.operators.visits import Item, clicked_id

INTERACTION_KINDS = ("click", "order", "pay")
COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def explode_actions(
    visits: DataFrame, *keep_cols: str, item: Item = "category", strict: bool = False
) -> DataFrame:
    """Return one row per click and per token in the order and payment lists, in a single pass.

    Each row has ``keep_cols``, ``kind``, ``list_position`` and either the item ID or, for an invalid token,
    its raw text in ``bad_piece``. With ``strict``, an invalid token fails the job.
    """
    tokenized = visits.select(
        *keep_cols,
        clicked_id(item).alias("_clicked"),
        split_literal(col(f"order_{item}_ids"), ",").alias("_ordered"),
        split_literal(col(f"pay_{item}_ids"), ",").alias("_paid"),
    )
    click_placeholder = array(lit(None).cast("string"))
    exploded = tokenized.withColumn("_order_slots", size("_ordered")).select(
        *keep_cols,
        "_clicked",
        "_order_slots",
        posexplode(concat(click_placeholder, "_ordered", "_paid")).alias(
            "_slot", "_piece"
        ),
    )

    index, token = col("_slot"), col("_piece")
    is_click = index == 0
    is_payment = index > col("_order_slots")
    item_id = when(is_click, col("_clicked")).otherwise(parse_integer(token))
    actions = exploded.filter(~is_click | col("_clicked").isNotNull())
    if strict:
        error_message = concat(
            lit(f"piece of a {item} list is not an id: '"), token, lit("'")
        )
        actions = actions.filter(
            assert_true(is_click | item_id.isNotNull(), error_message).isNull()
        )

    position = (
        when(is_click, 1).when(is_payment, index - col("_order_slots")).otherwise(index)
    )
    return actions.select(
        *keep_cols,
        when(is_click, "click")
        .when(is_payment, "pay")
        .otherwise("order")
        .alias("kind"),
        position.alias("list_position"),
        item_id.alias(f"{item}_id"),
        when(item_id.isNull(), token).alias("bad_piece"),
    )


def extract_interactions(
    visits: DataFrame, *keep_cols: str, item: Item = "category"
) -> DataFrame:
    """Return ``keep_cols``, ``kind`` and the item ID for each click and each valid ordered or paid ID."""
    id_col = f"{item}_id"
    return (
        explode_actions(visits, *keep_cols, item=item)
        .filter(col(id_col).isNotNull())
        .select(*keep_cols, "kind", id_col)
    )


def count_touches(
    visits: DataFrame, *group_cols: str, item: Item = "category"
) -> DataFrame:
    """Count clicks, orders and payments per group and item, with one scan and one pre-aggregated shuffle."""
    return (
        extract_interactions(visits, *group_cols, item=item)
        .groupBy(*group_cols, f"{item}_id")
        .agg(*counts_by_kind())
    )


def counts_by_kind() -> list[Column]:
    """Return aggregate expressions that count clicks, orders and payments."""
    return [
        count_if(col("kind") == kind).alias(column)
        for kind, column in zip(INTERACTION_KINDS, COUNT_COLUMNS)
    ]


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum the click, order and payment counts."""
    return [F.sum(column).alias(column) for column in COUNT_COLUMNS]


def popularity_order(item: Item = "category") -> list[Column]:
    """Return sort expressions for clicks, orders and payments descending, with ascending ID as the tiebreaker."""
    return [*map(desc, COUNT_COLUMNS), asc(f"{item}_id")]
