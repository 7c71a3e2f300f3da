"""Console output for monitoring jobs."""

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, title: str, max_rows: int = 10) -> None:
    """Print a title and up to ``max_rows`` rows."""
    print(title)
    df.show(max_rows, truncate=40)


def print_metric(title: str, value: float | None) -> None:
    """Print an evaluation metric, or "not measurable" if the value is None."""
    print(f"{title}: {'not measurable' if value is None else format(value, '.3f')}")
