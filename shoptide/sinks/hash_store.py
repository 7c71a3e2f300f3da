"""Key-value hashes, written as rows of ``hash_key``, ``hash_field`` and ``hash_value``."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from shoptide.sinks.live_table import LiveTable
from shoptide.sources.schemas import HASH_ENTRIES, to_ddl


class HashStore(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Upsert the given hash fields, leaving all other fields unchanged."""


def open_folder_hash_store(spark: SparkSession, path: str) -> LiveTable:
    """Open a hash store backed by the directory at ``path``."""
    return LiveTable(spark, path, to_ddl(HASH_ENTRIES), key=["hash_key", "hash_field"])


@dataclass(frozen=True)
class RedisHashStore:
    """Redis-backed hash store. Tasks write in parallel, each using one connection opened by ``connect``.

    Fields are set, never incremented, so task retries and batch replays are idempotent.
    """

    connect: Callable[[], Any]
    fields_per_request: int = 1000

    @classmethod
    def from_url(cls, url: str) -> "RedisHashStore":
        """Create a store from a Redis URL. Requires the optional ``redis`` package on the executors."""

        def connect() -> Any:
            try:
                import redis
            except ImportError as error:
                raise ImportError(
                    "writing to Redis needs the 'redis' package on the executors"
                ) from error
            return redis.Redis.from_url(url)

        return cls(connect)

    def upsert(self, df: DataFrame) -> None:
        connect = self.connect
        batch_size = self.fields_per_request

        def write_partition(rows: Iterator[Row]) -> None:
            batch = list(islice(rows, batch_size))
            if not batch:
                return
            with connect() as client:
                while batch:
                    pipeline = client.pipeline(transaction=False)
                    for key, field, value in batch:
                        pipeline.hset(key, field, value)
                    pipeline.execute()
                    batch = list(islice(rows, batch_size))

        df.select(*HASH_ENTRIES).foreachPartition(write_partition)
