"""Incremental loads into the daily category counts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptide.folders import Folder, PartFolder
from shoptide.operators.touches import count_touches, summed_counts
from shoptide.operators.visits import filter_valid_dates
from shoptide.sinks.tables import replace_partitions
from shoptide.sources.tables import read_table
from shoptide.workspace import materialize

_SCHEMA = "visit_date date, category_id bigint, click_count bigint, order_count bigint, pay_count bigint, last_load int"


class DailyCounts:
    """Counts per ``visit_date`` and category, partitioned by date. Late-arriving rows update earlier partitions.

    Each load stages the new contents of the affected partitions, publishes them to the table, and is then
    marked as applied. Publishing is idempotent, so a load that fails at any point can be retried, and an
    already applied load is skipped. Loads must be merged one at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = f"{path}/counts"
        self._staged = PartFolder(spark, f"{path}/staged")
        self._applied = Folder(spark, f"{path}/applied")

    def read(self) -> DataFrame:
        return read_table(self._spark, self._table, _SCHEMA)

    def merge(self, new_visits: DataFrame, load_no: int) -> None:
        """Merge new visits into the counts, unless ``load_no`` has already been applied."""
        for pending_load in sorted(
            set(self._staged.names()) - set(self._applied.names())
        ):
            if self._staged.is_complete(pending_load):
                self._publish(pending_load)
        load_name = f"load-{load_no:09d}"
        if not self._applied.contains(load_name):
            self._staged.write_part(load_name, self._merged(new_visits, load_no))
            self._publish(load_name)
            self._staged.discard_own_parts()

    def _merged(self, new_visits: DataFrame, load_no: int) -> DataFrame:
        new_counts = materialize(
            filter_valid_dates(count_touches(new_visits, "visit_date"))
        ).withColumn("last_load", lit(load_no))
        date_str = col("visit_date").cast("string")
        affected_dates = [
            row[0] for row in new_counts.select(date_str).distinct().collect()
        ]
        return (
            self.read()
            .filter(date_str.isin(affected_dates))
            .unionByName(new_counts)
            .groupBy("visit_date", "category_id")
            .agg(*summed_counts(), F.max("last_load").alias("last_load"))
        )

    def _publish(self, load_name: str) -> None:
        replace_partitions(
            read_table(self._spark, self._staged.child(load_name), _SCHEMA),
            self._table,
            "visit_date",
        )
        Folder(self._spark, self._applied.child(load_name)).create()
