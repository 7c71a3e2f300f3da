"""A keyed Parquet table that supports streaming upserts."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from shoptide.folders import PartFolder

_WRITE_NO = "write_no"
_PART_NAME = re.compile(r"writes-(\d+)-(\d+)")


class _Part(NamedTuple):
    """A table part covering an inclusive range of write numbers."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"writes-{self.first:010d}-{self.last:010d}"


class LiveTable:
    """A single-writer, merge-on-read Parquet table that supports upserts without a full rewrite per batch.

    Each write adds a part, and readers merge the committed parts. Compaction is tiered: every ``fan_in``-th
    write compacts the parts added since the last compaction, every ``fan_in``-th compaction also compacts the
    next tier, and so on. Part count and write amplification both grow logarithmically with the number of batches.
    Rows hold absolute values rather than deltas, so writes are idempotent.

    By default, the latest row per key is retained. ``combine`` overrides this merge logic. It must return one row
    per key and, like ``min`` and ``max``, be insensitive to row order and duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 8,
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = PartFolder(spark, path)
        self._stored_schema = f"{schema}, {_WRITE_NO} bigint"
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._combine = combine or self._newest_per_key
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        parts = _list_active_parts(self._folder)
        stored_df = self._read_parts(self._spark, parts)
        return (self._combine(stored_df) if len(parts) > 1 else stored_df).select(
            *self._columns
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        parts = _list_active_parts(self._folder)
        self._write(df, _Part(1, _next_write_no(parts)), parts)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. Keys must be unique within ``df``."""
        parts = _list_active_parts(self._folder)
        write_no, compaction_span = _next_write_no(parts), 1
        while write_no % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        parts_to_compact = [
            part for part in parts if part.first > write_no - compaction_span
        ]
        if parts_to_compact:
            stored_df = self._read_parts(df.sparkSession, parts_to_compact)
            df = self._combine(stored_df.unionByName(self._numbered(df, write_no)))
        self._write(
            df,
            _Part(
                parts_to_compact[0].first if parts_to_compact else write_no, write_no
            ),
            parts,
        )

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, _WRITE_NO).alias(name)
            for name in self._columns
            if name not in self._key
        ]
        return df.groupBy(*self._key).agg(*latest_values)

    def _read_parts(self, spark: SparkSession, parts: list[_Part]) -> DataFrame:
        return spark.read.schema(self._stored_schema).parquet(
            *[self._folder.child(part.name) for part in parts]
        )

    def _numbered(self, df: DataFrame, write_no: int) -> DataFrame:
        return df.select(*self._columns, lit(write_no).cast("bigint").alias(_WRITE_NO))

    def _write(
        self, df: DataFrame, new_part: _Part, previous_parts: list[_Part]
    ) -> None:
        self._folder.write_part(new_part.name, self._numbered(df, new_part.last))
        # Retain the previous snapshot for one more batch so that in-flight reads can finish.
        self._folder.discard_own_parts(
            keep=[part.name for part in (*previous_parts, new_part)]
        )


def list_superseded_parts(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of superseded live table parts, which new readers no longer open.

    A writer only deletes its own parts, so each restart leaves a few orphans. They are safe to delete once
    in-flight reads have finished.
    """
    folder = PartFolder(spark, path)
    active_parts = _list_active_parts(folder)
    candidate_parts = [
        part
        for part in _list_stored_parts(folder)
        if part.last < _next_write_no(active_parts)
    ]
    return [
        folder.child(part.name) for part in candidate_parts if part not in active_parts
    ]


def _list_stored_parts(folder: PartFolder) -> list[_Part]:
    matches = filter(None, map(_PART_NAME.fullmatch, folder.names()))
    return [_Part(int(match[1]), int(match[2])) for match in matches]


def _list_active_parts(folder: PartFolder) -> list[_Part]:
    """List the committed parts that have not been superseded, oldest first."""
    active_parts: list[_Part] = []
    for part in sorted(_list_stored_parts(folder), key=lambda part: -part.last):
        if (
            not active_parts or part.last < active_parts[0].first
        ) and folder.is_complete(part.name):
            active_parts.insert(0, part)
    return active_parts


def _next_write_no(parts: list[_Part]) -> int:
    return parts[-1].last + 1 if parts else 1
