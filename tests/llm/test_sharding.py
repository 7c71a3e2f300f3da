import random
from collections import Counter

import pytest

from shoptide.llm.sharding import (
    SlotMap,
    assign_shards,
    list_map_versions,
    write_shards,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    documents_from_texts,
    random_text,
)
from tests.support import collect_sorted_rows

TEXTS = [
    random_text(n, 1 + n % 50) if n % 3 else "a third are copies" for n in range(1200)
] + [None, "", "é"]


def compute_shard_sizes(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += row["size"]
    return totals


def test_shards_round_trip_with_balanced_sizes_and_contiguous_positions(
    spark, tmp_path
):
    rows = [*enumerate(TEXTS), (None, "no id"), (7, "twice"), (7, "twice")]
    write_shards(
        assign_shards(make_documents(spark, rows), 4, f"{tmp_path}/maps"),
        f"{tmp_path}/shards",
    )
    stored = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in stored)
    assert max(compute_shard_sizes(stored).values()) <= 1.003 * min(
        compute_shard_sizes(stored).values()
    )
    for shard, count in Counter(row.shard for row in stored).items():
        assert sorted(row.position for row in stored if row.shard == shard) == list(
            range(count)
        )


def test_rerun_reuses_slot_map_and_adding_a_shard_moves_minimal_data(spark, tmp_path):
    docs = documents_from_texts(spark, TEXTS)
    map_dir = str(tmp_path)
    initial_df = assign_shards(docs, 4, map_dir)
    assert collect_sorted_rows(
        assign_shards(docs.repartition(3), 4, map_dir)
    ) == collect_sorted_rows(initial_df)

    (tmp_path / "version=2").mkdir()
    before = collect_by_doc_id(initial_df)
    after = collect_by_doc_id(assign_shards(docs, 5, map_dir))
    moved = [
        row for doc_id, row in after.items() if row["shard"] != before[doc_id]["shard"]
    ]
    assert all(
        row["virtual_slot"] == before[doc_id]["virtual_slot"]
        for doc_id, row in after.items()
    )
    assert compute_shard_sizes(moved).total() == pytest.approx(
        compute_shard_sizes(after.values()).total() / 5, rel=0.05
    )
    assert list_map_versions(spark, map_dir) == {0: True, 1: True, 2: False, 3: True}
    previous_map = SlotMap.load(spark, map_dir, 1)
    assert all(
        previous_map.shards[row["virtual_slot"]] == row["shard"]
        for row in before.values()
    )


def test_reducing_shard_count_reassigns_slots_and_isolates_oversized_slot():
    sizes = [10**6, 0, 0, 0, 0, *random.Random(0).choices(range(100), k=195)]
    shards = SlotMap(0, 5, tuple(slot % 5 for slot in range(200))).rebalanced(
        sizes, 3, 0.0
    )
    assert set(shards) == {0, 1, 2}
    assert [
        size for size, shard in zip(sizes, shards) if shard == shards[0] and size
    ] == [10**6]
    with pytest.raises(ValueError, match="from 1 to 2"):
        SlotMap(0, 1, (0, 0)).rebalanced([1, 1], 3, 0.0)
