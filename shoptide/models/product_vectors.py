"""Product embeddings learned from click sequences, and approximate nearest neighbour search over them.

The vectors are stored in a DataFrame and computed with joins. MLlib's Word2Vec holds all vectors in one process and
broadcasts them, which does not scale to large catalogues. A vector is far larger than an id, so edges and candidate
groups are partitioned into blocks, and each vector is shuffled once per block that needs it.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from shoptide.functions.evaluation import evaluate_once
from shoptide.operators.blocks import (
    assign_block,
    group_by_block,
    dictionary_encode_values,
)
from shoptide.operators.navigation import product_transition_edges
from shoptide.operators.ranking import with_global_row_number
from shoptide.operators.skew import salt_and_replicate
from shoptide.workspace import materialize

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

DIMENSIONS = 64

_DIRECTIONS_PER_CODE = 3
_GRID = 2.0**20
_PRODUCTS_PER_BLOCK = 1 << 16
_LINKS_PER_BLOCK = 1 << 22
_NEIGHBOURHOODS_PER_BLOCK = 1 << 14
_MEMBERS_AT_ONCE = 1 << 14
# Distance is the negated cosine similarity, so matches sort best first, with ties broken by id.
_MATCHES = "array<struct<distance:double,id:bigint>>"


def learn_vectors(visits: DataFrame, steps: int = 4) -> DataFrame:
    """Learn a unit ``vector`` per clicked product, so that products clicked in similar contexts are close together.

    Each vector is initialized from the bits of the product's hash. Every step averages it with the vectors of
    products clicked immediately before or after it (fast random projection; Chen et al., 2019).
    """
    endpoints = stack(
        lit(3), "source", "target", "target", "source", "source", "source"
    ).alias("source", "target")
    weight = (
        when(col("source") == col("target"), 1)
        .otherwise(F.sum("weight"))
        .alias("weight")
    )
    edges = materialize(
        product_transition_edges(visits)
        .select(endpoints, "weight")
        .dropna()
        .groupBy("source", "target")
        .agg(weight)
    )
    num_edges, num_products = edges.agg(
        F.count("*"), count_if(col("source") == col("target"))
    ).first()
    num_blocks = math.ceil(
        max(num_products / _PRODUCTS_PER_BLOCK, num_edges / _LINKS_PER_BLOCK)
    )
    out_edges = collect_list(struct("target", "weight")).alias("onward")
    grouped_edges = edges.groupBy(
        assign_block("target", num_blocks), col("source").alias("node")
    ).agg(out_edges)
    adjacency = materialize(
        grouped_edges.select("block", "node", "onward.target", "onward.weight")
    )

    initial_vector_sql = f"transform(sequence(0, {DIMENSIONS - 1}), bit -> getbit(xxhash64(source), bit) - 0.5d) as vector"
    vectors = _normalize_vectors(
        edges.filter("source = target").selectExpr("source as node", initial_vector_sql)
    )
    for _ in range(steps):
        block_vectors = group_by_block(
            adjacency.join(vectors.hint("merge"), "node"), num_blocks
        )
        vectors = _normalize_vectors(
            block_vectors.applyInArrow(
                _sum_weighted_vectors, "node bigint, vector array<double>"
            )
        )
    return vectors.withColumnRenamed("node", "product_id")


def nearest_products(
    vectors: DataFrame,
    count: int = 10,
    orderings: int = 12,
    block_rows: int = 1024,
    settled_share: float = 0.99,
) -> DataFrame:
    """Return each product's ``count`` nearest neighbours by cosine ``similarity``, breaking ties by smallest id.

    To initialize the neighbour lists, products are sorted several times, each time by their closest few directions
    in a new random set, and compared within contiguous ranges of that order. The lists are then refined by comparing
    each product's neighbours with one another (NN-descent; Dong, Charikar and Li, 2011), until an iteration leaves
    at least ``settled_share`` of the entries unchanged. Larger catalogues need more iterations. The result is
    independent of partitioning and row order.
    """
    product_vectors = materialize(vectors.select("product_id", "vector"))
    length = count + math.ceil(count / 2)
    num_products = max(product_vectors.count(), 1)
    positions = _compute_sort_positions(product_vectors, orderings)
    locality_keys = positions.filter(col("ordering") == 0).select(
        "product_id", col("place").alias("home")
    )
    empty_neighbours = product_vectors.join(locality_keys, "product_id").withColumn(
        "matches", array().cast(_MATCHES)
    )
    neighbours = _refine_neighbours(
        empty_neighbours,
        *_group_by_sort_position(positions, num_products, block_rows, orderings),
        length,
    )

    is_new = ~array_contains("earlier_ids", col("similar_product_id"))
    while True:
        neighbours = _refine_neighbours(
            neighbours, *_group_by_neighbourhood(neighbours), length
        )
        top_matches = posexplode(F.slice("matches", 1, count)).alias("place", "match")
        ranked = neighbours.select("*", top_matches).withColumn(
            "similar_product_id", col("match.id")
        )
        if (
            ranked.agg(zeroifnull(avg(is_new.cast("double")))).first()[0]
            <= 1 - settled_share
        ):
            similarity = greatest(
                least(-col("match.distance"), lit(1.0)), lit(-1.0)
            ).alias("similarity")
            rank = (col("place") + 1).alias("similarity_rank")
            return ranked.select("product_id", rank, "similar_product_id", similarity)


def _sum_weighted_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of source vectors for each ``target`` in a block."""
    nodes, sums = None, np.zeros((DIMENSIONS, 0))
    for batch in batches:
        nodes, target_indices = dictionary_encode_values(
            nodes, batch["target"].flatten()
        )
        sums = np.pad(sums, [(0, 0), (0, len(nodes) - sums.shape[1])])
        source_indices = pc.list_parent_indices(batch["target"]).to_numpy()
        weights = batch["weight"].flatten().to_numpy()
        for total, values in zip(
            sums, batch["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS).T
        ):
            total += np.bincount(
                target_indices, values[source_indices] * weights, len(nodes)
            )
    vectors = pa.FixedSizeListArray.from_arrays(sums.T.ravel(), DIMENSIONS).cast(
        pa.list_(pa.float64())
    )
    yield pa.record_batch({"node": nodes, "vector": vectors})


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors and quantize them so sums and dot products are exact regardless of summation order."""
    norm = sqrt(aggregate("vector", lit(1e-24), lambda acc, x: acc + x * x))
    with_norm = vectors.select("node", "vector", evaluate_once(norm).alias("length"))
    normalized = transform(
        "vector", lambda x: (rint(x / col("length") * _GRID) / _GRID).cast("float")
    )
    return with_norm.select("node", normalized.alias("vector"))


def _compute_sort_positions(vectors: DataFrame, orderings: int) -> DataFrame:
    """Compute each product's exact position (``place``) per ``ordering``, numbered consecutively across orderings."""
    sort_keys = materialize(
        vectors.mapInArrow(
            _make_sort_key_encoder(orderings),
            "ordering int, code int, product_id bigint",
        )
    )
    return with_global_row_number(sort_keys, sort_keys.columns, "place")


def _group_by_sort_position(
    positions: DataFrame, num_products: int, group_size: int, orderings: int
) -> tuple[DataFrame, int]:
    """Split each ordering into contiguous groups. Return the (``block``, ``members``) rows and the block count."""
    groups_per_ordering = max(num_products // group_size, 1)
    groups_per_block = math.ceil(_PRODUCTS_PER_BLOCK / group_size)
    group_id = floor((col("place") - 0.5) / num_products * groups_per_ordering).alias(
        "run"
    )
    groups = positions.groupBy(group_id).agg(
        collect_list("product_id").alias("members")
    )
    block = floor(col("run") / groups_per_block).alias("block")
    return materialize(groups.select(block, "members")), math.ceil(
        groups_per_ordering * orderings / groups_per_block
    )


def _group_by_neighbourhood(neighbours: DataFrame) -> tuple[DataFrame, int]:
    """Group each product with its forward and reverse neighbours, in the format of ``_group_by_sort_position``.

    High-degree products are salted into several groups. Groups with nearby locality keys (``home``) share a block
    and have many members in common.
    """
    edges = neighbours.select("product_id", explode("matches.id").alias("listed"))
    forward_neighbours = neighbours.select(
        "product_id", "home", array_append("matches.id", col("product_id"))
    )
    salted_edges, replicated = salt_and_replicate(
        edges,
        forward_neighbours.toDF("listed", "home", "own"),
        ["listed"],
        "product_id",
        "tile",
    )
    grouped_edges = salted_edges.repartition("listed", "tile").groupBy("listed", "tile")
    joined = replicated.join(
        grouped_edges.agg(collect_list("product_id").alias("listing")),
        ["listed", "tile"],
        "left",
    )
    members = array_union("own", coalesce("listing", array())).alias("members")
    groups = with_global_row_number(
        joined.select("home", "tile", members), ["home", "tile"], "place"
    )
    num_groups = max(groups.count(), 1)
    num_blocks = math.ceil(num_groups / _NEIGHBOURHOODS_PER_BLOCK)
    return (
        groups.select(
            floor((col("place") - 0.5) / num_groups * num_blocks).alias("block"),
            "members",
        ),
        num_blocks,
    )


def _refine_neighbours(
    neighbours: DataFrame, groups: DataFrame, num_blocks: int, length: int
) -> DataFrame:
    """Compare products within each group and materialize the top ``matches``, with prior ids in ``earlier_ids``."""
    threshold = coalesce(get("matches", length - 1)["distance"], lit(math.inf)).alias(
        "bar"
    )
    products = neighbours.select(
        "product_id", "vector", col("matches.id").alias("known"), threshold
    )
    block_members = groups.select(
        col("block").alias("block"), explode("members").alias("product_id")
    ).distinct()
    block_products = group_by_block(
        block_members.join(products.hint("merge"), "product_id"), num_blocks
    )
    block_candidates = (
        group_by_block(groups, num_blocks)
        .cogroup(block_products)
        .applyInArrow(
            _make_group_searcher(length), f"product_id bigint, matches {_MATCHES}"
        )
    )
    candidates = block_candidates.groupBy("product_id").agg(
        flatten(collect_list("matches")).alias("offered")
    )
    sorted_matches = evaluate_once(
        sort_array(concat("matches", coalesce("offered", array())))
    ).alias("pool")
    deduplicated = F.filter(
        "pool", lambda match, i: ~get("pool", i - 1)["id"].eqNullSafe(match["id"])
    )
    with_candidates = neighbours.join(candidates, "product_id", "left").select(
        "*", sorted_matches
    )
    updated_columns = {
        "earlier_ids": col("matches.id"),
        "matches": F.slice(deduplicated, 1, length),
    }
    return materialize(
        with_candidates.withColumns(updated_columns).select(
            "product_id", "vector", "home", *updated_columns
        )
    )


def _make_sort_key_encoder(orderings: int) -> BatchMapper:
    """Build a batch mapper that emits one row per product and ordering, with a random-projection sort key."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for ordering in range(orderings):
                directions = np.rint(
                    np.random.default_rng(ordering).normal(
                        0, 1000, (matrix.shape[1], DIMENSIONS)
                    )
                )
                projections = matrix @ np.hstack([directions, -directions])
                sort_keys = np.zeros(batch.num_rows, dtype=np.int32)
                for _ in range(_DIRECTIONS_PER_CODE):
                    closest = projections.argmax(axis=1).astype(np.int32)
                    projections[np.arange(batch.num_rows), closest] = -np.inf
                    sort_keys = sort_keys * projections.shape[1] + closest
                columns = [
                    np.full_like(sort_keys, ordering),
                    sort_keys,
                    batch["product_id"],
                ]
                yield pa.record_batch(columns, names=["ordering", "code", "product_id"])

    return encode


def _make_group_searcher(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a k-NN search over a block's groups that returns new matches below the distance threshold (``bar``)."""

    def search(groups: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("product_id")
        ids = products["product_id"].to_numpy()
        thresholds = products["bar"].to_numpy()
        matrix = pc.list_flatten(products["vector"]).to_numpy().reshape(len(ids), -1)
        neighbour_ids = np.repeat(ids[:, None], length, axis=1)
        is_filled = (
            np.arange(length)
            < pc.list_value_length(products["known"]).to_numpy()[:, None]
        )
        neighbour_ids[is_filled] = pc.list_flatten(products["known"]).to_numpy()

        def find_candidates(members: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
            """Return the new candidate pairs in a chunk of groups, each encoded as one integer, and their distances."""
            rows = np.searchsorted(ids, members.flatten().to_numpy())
            sizes = members.value_lengths().to_numpy()
            distances = np.full((len(rows), length), np.inf)
            neighbour_rows = np.zeros((len(rows), length), np.int64)
            for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
                group = slice(end - size, end)
                k = min(length, size - 1)
                indices = np.arange(size)
                rows[group].sort()
                vectors = matrix[rows[group]].astype(np.float64)
                distance_matrix = -vectors @ vectors.T
                distance_matrix[indices, indices] = np.inf
                top_k = np.argpartition(
                    distance_matrix + indices / size / _GRID**2, k, axis=1
                )[:, :k]
                distances[group, :k], neighbour_rows[group, :k] = (
                    distance_matrix[indices[:, None], top_k],
                    rows[group][top_k],
                )
            below_threshold = np.nonzero(distances < thresholds[rows, None])
            pairs, unique_indices = np.unique(
                rows[below_threshold[0]] * len(ids) + neighbour_rows[below_threshold],
                return_index=True,
            )
            is_new = (
                neighbour_ids[pairs // len(ids)] != ids[pairs % len(ids), None]
            ).all(axis=1)
            return pairs[is_new], distances[below_threshold][unique_indices[is_new]]

        members = groups["members"].combine_chunks()
        chunk_size = math.ceil(_MEMBERS_AT_ONCE * len(members) / len(members.flatten()))
        candidates = [
            find_candidates(members[start : start + chunk_size])
            for start in range(0, len(members), chunk_size)
        ]
        pairs, distances = map(np.concatenate, zip(*candidates))
        pairs, unique_indices = np.unique(pairs, return_index=True)
        product_rows, offsets = np.unique(pairs // len(ids), return_index=True)
        entries = pa.StructArray.from_arrays(
            [distances[unique_indices], ids[pairs % len(ids)]], ["distance", "id"]
        )
        matches = pa.ListArray.from_arrays(
            np.append(offsets, len(pairs)).astype(np.int32), entries
        )
        return pa.table({"product_id": ids[product_rows], "matches": matches})

    return search
