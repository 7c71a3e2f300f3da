"""Discovery and lookup of the built-in reports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptide.plans import (
    audiences,
    baskets,
    categories,
    navigation,
    order_streams,
    orders,
    predictions,
    records,
    sessions,
    users,
    visit_log,
    visit_streams,
    word_streams,
    words,
)

Report = Callable[..., DataFrame]

_REPORT_MODULES = (
    visit_log,
    categories,
    users,
    sessions,
    navigation,
    baskets,
    audiences,
    orders,
    records,
    words,
    order_streams,
    word_streams,
    visit_streams,
    predictions,
)


def discover_reports() -> dict[str, Report]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: member
        for module in _REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(report: Report) -> str | None:
    """Return the report's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)
