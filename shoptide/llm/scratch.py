"""Checkpoint intermediate tables so that long jobs survive executor loss and free disk space as they run."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.folders import PartFolder
from shoptide.session import session_settings
from shoptide.workspace import run_folder, unique_name

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be several megabytes, and by default Parquet only checks the row group size every 100 rows.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A temporary directory in the shared workspace. Its tables are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._spark = spark
        self._folder = PartFolder(spark, run_folder(spark, job_name))
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard_own_parts()

    def store(self, df: DataFrame) -> DataFrame:
        name = unique_name("step")
        with session_settings(self._spark, _MATERIALIZE_CONF):
            self._folder.write_part(name, df)
        self._tables[name] = self._spark.read.schema(df.schema).parquet(
            self._folder.child(name)
        )
        return self._tables[name]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given stored tables. Later steps must not read them."""
        self._tables = {
            name: df
            for name, df in self._tables.items()
            if all(df is not released for released in tables)
        }
        self._folder.discard_own_parts(keep=self._tables)
