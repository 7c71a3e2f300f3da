"""Join and window operators for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from shoptide.session import broadcast_limit, shuffle_partitions
from shoptide.workspace import materialize

_SALT = "_salt"
_HASH_BUCKETS = 65_536
_MAX_HOT_BUCKETS = 256
_MIN_ROWS_PER_SPLIT = 2_000
_SPLITS_PER_TASK = 4
_WORD_BYTES = 8
_ROWS_PER_TILE = 128


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, with the number of tasks to spread each across.

    Keys are counted in a fixed number of hash buckets, so detection reads only the key columns and
    shuffles very little data, regardless of key cardinality.
    """

    key_types: Mapping[str, str]
    splits: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        key_types = dict(df.select(*keys).dtypes)
        bucket_counts = df.groupBy(_hash_bucket(key_types).alias("bucket")).count()
        with_total = bucket_counts.rollup("bucket").agg(F.sum("count").alias("size"))
        top_buckets = dict(
            with_total.orderBy(desc("size"), "bucket").take(_MAX_HOT_BUCKETS + 1)
        )
        total_rows = top_buckets.pop(None, 0)
        target_splits = min(
            shuffle_partitions(df.sparkSession) * _SPLITS_PER_TASK,
            _HASH_BUCKETS // _SPLITS_PER_TASK,
        )
        split_size = max(total_rows / target_splits, _MIN_ROWS_PER_SPLIT)
        splits = {
            bucket: math.ceil(size / split_size)
            for bucket, size in top_buckets.items()
            if size > split_size
        }
        return cls(key_types, splits)

    def salt(self) -> Column:
        """Return a salt for hot keys, derived from each row's partition ID.

        Unlike a row hash, it separates exact duplicates; unlike a random salt, it is stable across task retries.
        """
        return pmod(spark_partition_id(), self._split_count())

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, salting hot keys in ``df`` and replicating the matching ``lookup`` rows."""
        if not self.splits:
            return df.join(lookup, list(self.key_types), how)
        replicated = lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._split_count() - 1))
        )
        return (
            df.withColumn(_SALT, self.salt())
            .join(replicated, [*self.key_types, _SALT], how)
            .drop(_SALT)
        )

    def _split_count(self) -> Column:
        splits = create_map(
            *[lit(number) for entry in self.splits.items() for number in entry]
        )
        return coalesce(try_element_at(splits, _hash_bucket(self.key_types)), lit(1))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join (inner, left, semi or anti) a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is measured unless ``lookup_bytes`` gives an upper bound, and is broadcast only if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a shuffle join is used, with hot keys salted.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return df.join(broadcast(lookup), list(keys), how)
    return HotKeys.find(df, keys).join(df, lookup, how)


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits the session's broadcast threshold, measuring it unless a size bound is given."""
    threshold = broadcast_limit(df.sparkSession)
    return (
        threshold >= 0
        and (measure_bytes(df) if known_bytes is None else known_bytes) <= threshold
    )


def measure_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes. Triggers a Spark job."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def materialize_measured(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its size in bytes in the same job."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.sum(row_bytes(df)).alias("bytes"))
    )
    return materialized, observation.get["bytes"] or 0


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes: one word per row and per column, plus variable-length data."""
    size = lit(estimate_fixed_width_bytes(1, len(df.columns))).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # The JSON length of a nested value is an upper bound on its size in words.
            size += (
                zeroifnull(octet_length(to_json(field.name))).cast("bigint")
                * _WORD_BYTES
            )
    return size


def estimate_fixed_width_bytes(row_count: int, column_count: int) -> int:
    """Estimate the size in bytes of rows with only fixed-width columns."""
    return row_count * (column_count + 1) * _WORD_BYTES


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, which adaptive query execution (AQE) would coalesce by size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a subsequent join to a DataFrame that may be skewed on that key.

    AQE splits a skewed partition only if both sides are shuffled for the join. A plain aggregate would reuse its
    partitioning, so the key also goes through an aggregate function to hide that partitioning from the planner.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(first(key).alias(key), *aggregates)
        .drop("_key")
    )


def salt_and_replicate(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hash_col: str, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides, targeting at most ``_ROWS_PER_TILE`` rows of ``left`` per key and salt.

    ``left`` is salted by a hash of ``hash_col``. Each ``right`` row is replicated for every salt of its key.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_TILE).alias("_tiles")
    )
    hot_keys, hot_key_bytes = materialize_measured(
        salt_counts.filter(col("_tiles") > 1)
    )
    left, right = (
        lookup_join(side, hot_keys, keys, "left", hot_key_bytes)
        for side in (left, right)
    )
    num_salts = coalesce("_tiles", lit(1))
    return (
        left.withColumn(salt_col, pmod(xxhash64(hash_col), num_salts)).drop("_tiles"),
        right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))).drop(
            "_tiles"
        ),
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys by ``hash_col`` to spread them across tasks."""
    salted, replicated = (
        repartition_for_compute(side, *keys, "_tile")
        for side in salt_and_replicate(left, right, keys, hash_col, "_tile")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_tile"]).drop("_tile")


def explode_keeping_array(
    df: DataFrame, key: str, array_col: str, *field_names: str
) -> DataFrame:
    """Explode the structs in ``array_col`` into columns named ``field_names``, keeping the full array on each row.

    This is the first step in generating element pairs. Long arrays are first distributed across tasks in chunks.
    """
    chunked = df.withColumn(
        "_first", explode(sequence(lit(1), F.size(array_col), lit(_ROWS_PER_TILE)))
    )
    chunk_items = inline(F.slice(array_col, col("_first"), _ROWS_PER_TILE)).alias(
        *field_names
    )
    return repartition_for_compute(chunked, key, "_first").select(
        *df.columns, chunk_items
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for exactly one row per key: one with the smallest ``order_col``.

    Hot keys are ranked in two stages: within each salt, then across the first rows of all salts.
    """

    def is_first_within(*partition_cols: Column | str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
            )
            == 1
        )

    hot_keys = HotKeys.find(df, keys)
    if not hot_keys.splits:
        return df.withColumn(flag_col, is_first_within())
    flagged = df.withColumn(_SALT, hot_keys.salt()).withColumn(
        flag_col, is_first_within(_SALT)
    )
    salt_if_unflagged = when(~col(flag_col), col(_SALT))
    return flagged.withColumn(
        flag_col, col(flag_col) & is_first_within(salt_if_unflagged)
    ).drop(_SALT)


def _hash_bucket(key_types: Mapping[str, str]) -> Column:
    keys = [col(name).try_cast(data_type) for name, data_type in key_types.items()]
    return pmod(xxhash64(*keys), lit(_HASH_BUCKETS)).cast("int")
