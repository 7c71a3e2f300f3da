"""Batch readers that load tables by path or catalog name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide.folders import Folder
from shoptide.sources.schemas import TABLES, InputError, Schema, to_ddl, validate_schema
from shoptide.workspace import unique_name


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its predefined schema to avoid schema inference."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(_table_path(data_dir, name))


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema from its files."""
    return spark.read.parquet(_table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet output with columns in schema order. Return an empty DataFrame if ``path`` is missing."""
    struct_type = StructType.fromDDL(schema)
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(struct_type).parquet(*paths).select(*struct_type.names)


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a Parquet table as a session-scoped temporary view and return the view name."""
    view_name = unique_name(name)
    load_with_inferred_schema(spark, data_dir, name).createTempView(view_name)
    return view_name


def open_table(spark: SparkSession, name: str, expected_schema: Schema) -> DataFrame:
    """Read a catalog table, raising ``InputError`` if it is missing or fails schema validation."""
    if not spark.catalog.tableExists(name):
        raise InputError(f"table {name} is not in the catalog")
    return validate_schema(spark.table(name), expected_schema, f"table {name}")


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
