"""Aggregations over high fan-out joins, computed as matrix blocks of bounded size.

Each key appears once per block, so its data is shuffled once per block and frequent keys don't cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from shoptide.session import shuffle_partitions

_SUMS_PER_BLOCK = 1 << 21


def assign_block(column: str, num_blocks: int) -> Column:
    """Hash a column's values evenly into blocks."""
    return pmod(xxhash64(column), lit(max(num_blocks, 1))).alias("block")


def group_by_block(rows: DataFrame, num_blocks: int) -> GroupedData:
    """Group by ``block``, scaling the partition count with the number of blocks to keep task size bounded."""
    return rows.repartition(
        max(num_blocks, shuffle_partitions(rows.sparkSession)), "block"
    ).groupBy("block")


def dictionary_encode_values(
    seen: pa.Array | None, values: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``seen`` dictionary extended with any new ``values``, and each value's index in it."""
    seen = pc.unique(values if seen is None else pa.concat_arrays([seen, values]))
    return seen, pc.index_in(values, seen).to_numpy()


def top_vote_sums(owner_keys: DataFrame, votes: DataFrame, length: int) -> DataFrame:
    """Sum item weights over each owner's keys and keep its top ``length`` positive sums, including ties.

    ``owner_keys`` has distinct (owner, key) rows. ``votes`` has (key, item, weight) rows, unique by key and item.
    Both inputs are scanned twice. The result has (owner, item, summed weight) rows with the input column names.
    """
    (owner, key), (_, item, weight) = owner_keys.columns, votes.columns

    def aggregate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, items, sums = None, None, np.zeros((0, 0))
        for batch in batches:
            owners, rows = dictionary_encode_values(owners, batch["owners"].flatten())
            items, columns = dictionary_encode_values(items, batch[item].flatten())
            sums = np.pad(
                sums,
                [(0, len(owners) - sums.shape[0]), (0, len(items) - sums.shape[1])],
            )
            weights = batch[weight].flatten().to_numpy()
            for owner_slice, item_slice in zip(
                _iter_list_slices(batch["owners"]), _iter_list_slices(batch[item])
            ):
                sums[rows[owner_slice, None], columns[item_slice]] += weights[
                    item_slice
                ]
        cutoff_index = max(len(items) - length, 0)
        rows, columns = np.nonzero(
            (sums >= np.partition(sums, cutoff_index, axis=1)[:, [cutoff_index]])
            & (sums > 0)
        )
        yield pa.record_batch(
            {
                owner: owners.take(rows),
                item: items.take(columns),
                weight: sums[rows, columns],
            }
        )

    num_cells = (
        owner_keys.select(owner).distinct().count()
        * votes.select(item).distinct().count()
    )
    num_blocks = math.ceil(num_cells / _SUMS_PER_BLOCK)
    owners_by_key = owner_keys.groupBy(assign_block(owner, num_blocks), key).agg(
        collect_list(owner).alias("owners")
    )
    votes_by_key = votes.groupBy(key).agg(
        collect_list(struct(item, weight)).alias("offers")
    )
    joined = owners_by_key.join(
        votes_by_key.select(key, f"offers.{item}", f"offers.{weight}").hint("merge"),
        key,
    )
    schema = StructType(
        [owner_keys.schema[owner], votes.schema[item], votes.schema[weight]]
    ).toNullable()
    return group_by_block(joined, num_blocks).applyInArrow(aggregate_block, schema)


def _iter_list_slices(lists: pa.ListArray) -> Iterator[slice]:
    """Return each list's slice into the flattened values."""
    offsets = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
    return map(slice, offsets, offsets[1:])
