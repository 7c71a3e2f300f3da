"""Market basket analysis of categories that are ordered together."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.baskets import find_frequent_itemsets, find_association_rules
from shoptide.plans import sql_terms as sql
from shoptide.sources.tables import load_table

_BASKET_ITEMS = f"""(
    SELECT basket_no, unnest(list_distinct({sql.parse_list_ids("order_category_ids")})) AS category
    FROM (SELECT order_category_ids, row_number() OVER () AS basket_no FROM user_visits)
)"""


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs that are ordered together, with confidence and lift, for cross-selling."""
    return find_association_rules(load_table(spark, data_dir, "user_visits"))


CATEGORY_PAIRS_SQL = f"""
    WITH items AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY category) AS baskets FROM {_BASKET_ITEMS})
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS basket_count,
           count(*) / a.baskets AS confidence_a_b, count(*) / b.baskets AS confidence_b_a,
           count(*) * (SELECT count(DISTINCT basket_no) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.basket_no = b.basket_no AND a.category < b.category
    GROUP BY a.category, b.category, a.baskets, b.baskets HAVING count(*) >= 3"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine orders for frequent itemsets of up to four categories, as candidates for bundles."""
    return find_frequent_itemsets(load_table(spark, data_dir, "user_visits"))


FREQUENT_CATEGORY_SETS_SQL = f"""
    WITH RECURSIVE items AS MATERIALIZED (
        SELECT *, count(DISTINCT basket_no) OVER () AS total FROM {_BASKET_ITEMS}
    ), found AS (
        SELECT basket_no, total, [category] AS members FROM items
        QUALIFY count(*) OVER (PARTITION BY category) >= greatest(3, (total + 999) // 1000)
        UNION ALL
        SELECT basket_no, total, list_append(members, category)
        FROM found JOIN items USING (basket_no, total) WHERE category > members[-1] AND len(members) < 4
        QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(3, (total + 999) // 1000)
    )
    SELECT array_to_string(members, ',') AS category_ids, len(members)::INTEGER AS set_size,
           count(*) AS basket_count, count(*) / total AS support
    FROM found GROUP BY members, total"""
