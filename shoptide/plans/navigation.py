"""Navigation path analysis across pages, products and categories."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import navigation
from shoptide.operators.click_paths import frequent_paths
from shoptide.plans import sql_terms as sql
from shoptide.sources.tables import load_table

_PAGE_STEPS = f"""(
    SELECT page_id, bool_or(len({sql.parse_list_ids("pay_category_ids")}) > 0) AS paid,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page
    FROM {sql.SESSION_VISITS} WHERE page_id IS NOT NULL GROUP BY session_id, ts, page_id
)"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions, with the conversion rate of each."""
    return navigation.transition_rates(load_table(spark, data_dir, "user_visits"))


PAGE_TRANSITIONS_SQL = f"""
    SELECT page_id AS from_page, next_page AS to_page, count(*) AS move_count,
           count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS move_rate
    FROM {_PAGE_STEPS} GROUP BY page_id, next_page QUALIFY next_page IS NOT NULL"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the most visited page, using observed transitions."""
    return navigation.click_depths(load_table(spark, data_dir, "user_visits"))


PAGE_CLICK_DEPTH_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED {_PAGE_STEPS},
    levels AS (
        (SELECT 0 AS depth, [page_id] AS seen FROM steps GROUP BY page_id ORDER BY count(*) DESC, page_id LIMIT 1)
        UNION ALL
        SELECT depth + 1, list_distinct(list_concat(list(DISTINCT page_id), list(DISTINCT next_page))) AS wider
        FROM (SELECT depth, unnest(seen) AS page_id FROM levels) JOIN steps USING (page_id)
        GROUP BY depth HAVING len(wider) > count(DISTINCT page_id)
    )
    SELECT page_id, min(depth) AS depth
    FROM (SELECT DISTINCT page_id FROM steps)
    LEFT JOIN (SELECT depth, unnest(seen) AS page_id FROM levels) USING (page_id) GROUP BY page_id"""


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of payment within ten steps of each page, based on observed transitions."""
    return navigation.payment_probabilities(load_table(spark, data_dir, "user_visits"))


PAGE_PAYMENT_PROBABILITY_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED {_PAGE_STEPS},
    chances AS (
        SELECT 0 AS moves, page_id, count(*) AS step_count, 0::DOUBLE AS probability FROM steps GROUP BY page_id
        UNION ALL
        SELECT moves + 1, steps.page_id, count(*),
               avg(CASE WHEN paid THEN 1 WHEN next_page IS NULL THEN 0 ELSE probability END)
        FROM steps JOIN chances ON chances.page_id = coalesce(next_page, steps.page_id)
        WHERE moves < 10 GROUP BY moves, steps.page_id
    )
    SELECT page_id, step_count, probability FROM chances WHERE moves = 10"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank to capture browsing patterns that raw click counts miss."""
    return navigation.product_scores(load_table(spark, data_dir, "user_visits"))


def frequent_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sessions for frequent click sequences of two or three categories."""
    return frequent_paths(load_table(spark, data_dir, "user_visits"))


FREQUENT_CLICK_SEQUENCES_SQL = f"""
    WITH clicks AS (
        SELECT DISTINCT session_id, click_category_id AS category, ts FROM {sql.SESSION_VISITS}
        WHERE click_category_id <> 0
    ), enough AS (
        SELECT greatest(3, (count(DISTINCT session_id) + 199) // 200) FROM clicks
    ), singles AS (
        SELECT session_id, category::VARCHAR AS path, min(ts) AS done FROM clicks GROUP BY ALL
    ), doubles AS (
        SELECT session_id, singles.path || '>' || category AS path, min(ts) AS done
        FROM singles JOIN clicks USING (session_id) WHERE ts > singles.done
        GROUP BY session_id, singles.path, category
        QUALIFY count(*) OVER (PARTITION BY singles.path, category) >= (FROM enough)
    ), triples AS (
        SELECT DISTINCT session_id, path || '>' || category AS path
        FROM doubles JOIN clicks USING (session_id) WHERE ts > done
    )
    SELECT path AS category_path, path_length, count(*) AS session_count
    FROM (SELECT path, 2 AS path_length FROM doubles UNION ALL SELECT path, 3 FROM triples)
    GROUP BY path, path_length HAVING count(*) >= (FROM enough)"""
