"""Load the raw visit log into a clean catalog table and a quarantine table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from shoptide.functions.times import parse_date, utc_date
from shoptide.operators.cleaning import flag_duplicates, with_validation_status
from shoptide.session import session_settings
from shoptide.sources.schemas import VISITS, validate_schema
from shoptide.workspace import materialize

_UNDATED_PARTITION = "undated"


def load_visits(
    raw_visits: DataFrame,
    clean_table: str,
    quarantine_table: str,
    base_path: str | None = None,
) -> DataFrame:
    """Write valid visits, quarantine invalid and duplicate ones with their ``status``, and return both tables' row counts.

    The clean table is partitioned by ``visit_date`` and the quarantine table by ``log_date`` (the visit date, or
    ``undated``). Each run takes the full log and overwrites only the dates where the combined tables differ from
    it, so the job is idempotent and can be rerun after a failure or when new rows arrive. New tables are created
    under ``base_path`` if given, otherwise in the warehouse directory.
    """
    spark = raw_visits.sparkSession
    visits = validate_schema(raw_visits, VISITS, "raw visit log")
    if existing_tables := [
        spark.table(name)
        for name in (clean_table, quarantine_table)
        if spark.catalog.tableExists(name)
    ]:
        visits = visits.filter(
            _partition_date().isin(_find_changed_dates(visits, existing_tables))
        )

    validated = with_validation_status(visits)
    valid_visits = materialize(
        flag_duplicates(validated.filter(col("status").isNull()))
    )
    rejected = validated.filter(col("status").isNotNull()).union(
        valid_visits.filter(col("status") == "repeat")
    )
    clean = _overwrite_partitions(
        valid_visits.filter(col("status") == "loaded").drop("status"),
        clean_table,
        "visit_date",
        base_path,
    )
    quarantined = _overwrite_partitions(
        rejected.withColumn("log_date", _partition_date()),
        quarantine_table,
        "log_date",
        base_path,
    )

    written = clean.withColumn("status", lit("loaded")).unionByName(
        quarantined.drop("log_date")
    )
    arrival_date = utc_date(col("received_at")).alias("arrival_date")
    return written.groupBy(arrival_date, "status").agg(count("*").alias("row_count"))


def _partition_date() -> Column:
    return when(parse_date(col("visit_date")).isNotNull(), col("visit_date")).otherwise(
        _UNDATED_PARTITION
    )


def _find_changed_dates(
    visits: DataFrame, existing_tables: list[DataFrame]
) -> list[str]:
    """Return the dates where the log and the tables differ. Only per-date checksums (sums of row hashes) are shuffled."""
    row_hash = xxhash64(*VISITS, *map(isnull, VISITS)).cast("decimal(20,0)")
    hashes = visits.select(_partition_date().alias("log_date"), row_hash.alias("hash"))
    for table in existing_tables:
        hashes = hashes.union(table.select(_partition_date(), -row_hash))
    checksum_diffs = hashes.groupBy("log_date").agg(F.sum("hash").alias("balance"))
    return [
        row.log_date for row in checksum_diffs.filter(col("balance") != 0).collect()
    ]


def _overwrite_partitions(
    df: DataFrame, table: str, partition_column: str, base_path: str | None
) -> DataFrame:
    """Overwrite the partitions present in ``df``. Rebalancing avoids small files while still splitting large partitions."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        writer = (
            df.select(*spark.table(table).columns)
            .hint("rebalance", partition_column)
            .write
        )
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            writer.insertInto(table, overwrite=True)
    else:
        options = {"path": f"{base_path}/{table}"} if base_path else {}
        writer = df.hint("rebalance", partition_column).write
        writer.saveAsTable(
            table, format="parquet", partitionBy=partition_column, **options
        )
    return spark.table(table)
