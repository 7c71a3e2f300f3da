"""Optimizer barriers that prevent repeated evaluation of expensive expressions.

Predicate pushdown inlines a column's expression into every downstream filter on it, and moves such filters
ahead of aggregations. Neither applies to generator output, so these helpers use single-row generators.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row."""
    return explode(array(expr))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row."""
    return inline(array(struct))
