"""Virtual slot sharding: each record hashes to a fixed slot, and a persisted map assigns slots to shards.

Rebalancing or changing the shard count writes a new version of the map. Only records in reassigned slots move to a
different shard.
"""

import bisect
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from shoptide.folders import PartFolder
from shoptide.workspace import unique_name

SLOT_COUNT = 8192
_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: slot ``i`` belongs to shard ``shards[i]``."""

    version: int
    shard_count: int
    shards: tuple[int, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> "SlotMap":
        table = (
            spark.read.parquet(f"{folder}/{_VERSION_PREFIX}{version}")
            .toArrow()
            .sort_by("virtual_slot")
        )
        return cls(
            version, table["shard_count"][0].as_py(), tuple(table["shard"].to_pylist())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version. Fails if it already exists, so concurrent writers can't overwrite each other."""
        slots_df = spark.createDataFrame(
            pa.table({"virtual_slot": range(len(self.shards)), "shard": self.shards})
        )
        slot_map_df = slots_df.withColumn("shard_count", lit(self.shard_count))
        slot_map_df.coalesce(1).write.parquet(
            f"{folder}/{_VERSION_PREFIX}{self.version}"
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], shard_count: int, tolerance: float
    ) -> tuple[int, ...]:
        """Move slots from the largest shard to the smallest until they differ by at most ``tolerance`` of the mean.

        Slots of removed shards are reassigned first. Stops early if no single move reduces the imbalance.
        """
        _validate_shard_count(shard_count, len(self.shards))
        shards = list(self.shards)
        loads = np.zeros(shard_count, np.int64)
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shard_count)]

        def assign_slot(size: int, slot: int, shard: int) -> None:
            shards[slot] = shard
            loads[shard] += size
            if size:
                bisect.insort(slots_by_shard[shard], (size, slot))

        for slot in sorted(
            range(len(shards)),
            key=lambda slot: (shards[slot] >= shard_count, -slot_bytes[slot]),
        ):
            fallback_shard = (
                int(loads.argmin()) if slot_bytes[slot] else slot % shard_count
            )
            assign_slot(
                slot_bytes[slot],
                slot,
                shards[slot] if shards[slot] < shard_count else fallback_shard,
            )

        while (imbalance := loads.max() - loads.min()) > tolerance * loads.mean():
            source_shard = int(loads.argmax())
            target_shard = int(loads.argmin())
            candidate_idx = max(
                bisect.bisect(
                    slots_by_shard[source_shard], (imbalance // 2, len(shards))
                )
                - 1,
                0,
            )
            if slots_by_shard[source_shard][candidate_idx][0] >= imbalance:
                break
            size, slot = slots_by_shard[source_shard].pop(candidate_idx)
            loads[source_shard] -= size
            assign_slot(size, slot, target_shard)
        return tuple(shards)


def list_map_versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Return each slot map version in ``folder`` and whether its write completed."""
    parts = PartFolder(spark, folder)
    names = [name for name in parts.names() if name.startswith(_VERSION_PREFIX)]
    return {
        int(name.removeprefix(_VERSION_PREFIX)): parts.is_complete(name)
        for name in names
    }


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    map_folder: str,
    slot_count: int = SLOT_COUNT,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` in the shard (contiguous from 0) and ``map_version``.

    A record's size is its text length in bytes plus one for a separator, so a null text has size 1. The latest map in
    ``map_folder`` is rebalanced using the current slot sizes and saved as a new version if it changed.
    ``slot_count`` only applies to the initial map. Each slot is sorted by a single task, so choose the count for the
    largest expected corpus.

    The slot is a hash of id and text. This spreads duplicate texts and null or duplicate ids across slots, while
    rows with the same id and text are colocated at consecutive positions.
    """
    spark = docs.sparkSession
    slot_map = _load_or_create_slot_map(spark, map_folder, shard_count, slot_count)
    slot = pmod(xxhash64("doc_id", "text"), lit(len(slot_map.shards)))
    size = zeroifnull(octet_length("text")).cast("bigint") + 1
    slot_bytes, row_counts = _compute_slot_loads(docs, slot, size, len(slot_map.shards))

    shards = slot_map.rebalanced(slot_bytes.tolist(), shard_count, tolerance)
    if (shard_count, shards) != (slot_map.shard_count, slot_map.shards):
        slot_map = SlotMap(
            max(list_map_versions(spark, map_folder)) + 1, shard_count, shards
        )
        slot_map.save(spark, map_folder)

    slot_col, shard_col, offset_col, tiebreak_col = (
        unique_name(stem) for stem in ("slot", "shard", "first", "tie")
    )
    lookup = pa.table(
        {
            slot_col: range(len(shards)),
            shard_col: shards,
            offset_col: _compute_slot_offsets(shards, row_counts),
        }
    )
    keyed_df = docs.withColumns(
        {slot_col: slot, tiebreak_col: xxhash64("text"), "size": size}
    )
    output_cols = {
        "virtual_slot": col(slot_col).cast("int"),
        "shard": col(shard_col).cast("int"),
        "position": col(offset_col)
        + row_number().over(
            Window.partitionBy(slot_col).orderBy("doc_id", tiebreak_col)
        )
        - 1,
        "map_version": lit(slot_map.version),
    }
    return (
        keyed_df.join(broadcast(spark.createDataFrame(lookup)), slot_col)
        .withColumns(output_cols)
        .drop(slot_col, shard_col, offset_col, tiebreak_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path, partitioned by shard. Many tasks write to each shard."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _load_or_create_slot_map(
    spark: SparkSession, folder: str, shard_count: int, slot_count: int
) -> SlotMap:
    """Load the latest complete version, or save an initial round-robin map if there is none."""
    versions = list_map_versions(spark, folder)
    if complete_versions := [
        version for version, is_complete in versions.items() if is_complete
    ]:
        return SlotMap.load(spark, folder, max(complete_versions))
    _validate_shard_count(shard_count, slot_count)
    initial_map = SlotMap(
        max(versions, default=-1) + 1,
        shard_count,
        tuple(slot % shard_count for slot in range(slot_count)),
    )
    initial_map.save(spark, folder)
    return initial_map


def _compute_slot_loads(
    docs: DataFrame, slot: Column, size: Column, slot_count: int
) -> np.ndarray:
    """Return the total bytes and row count of each slot."""
    loads = np.zeros((2, slot_count), np.int64)
    for slot_id, *load in docs.groupBy(slot).agg(F.sum(size), count("*")).collect():
        loads[:, slot_id] = load
    return loads


def _compute_slot_offsets(shards: Sequence[int], row_counts: np.ndarray) -> list[int]:
    """Return the starting row offset of each slot within its shard."""
    offsets = []
    next_offset = dict.fromkeys(shards, 0)
    for shard, row_count in zip(shards, row_counts.tolist()):
        offsets.append(next_offset[shard])
        next_offset[shard] += row_count
    return offsets


def _validate_shard_count(shard_count: int, slot_count: int) -> None:
    if not 1 <= shard_count <= slot_count:
        raise ValueError(
            f"the number of shards must be from 1 to {slot_count}, not {shard_count}"
        )
