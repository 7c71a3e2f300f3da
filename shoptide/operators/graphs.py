"""Graph algorithms implemented as iterative joins, on nodes with ``bigint`` ids.

Each loop truncates its lineage using the shared checkpoint directory, so a lost executor costs at most one pass.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from shoptide.operators.skew import (
    HotKeys,
    estimate_fixed_width_bytes,
    lookup_join,
    materialize_measured,
)
from shoptide.workspace import materialize

_RANK_STEPS_PER_PASS = 6
_RANK_HISTORY_SIZE = 4
_INITIAL_HOPS_PER_PASS = 4
_MAX_HOPS_PER_PASS = 16


class AdjacencyList:
    """Edges from ``source`` to ``target``, materialized for reuse. High-degree nodes are split across tasks."""

    def __init__(self, edges: DataFrame) -> None:
        self.table = materialize(edges)
        self._hubs = HotKeys.find(self.table, ["source"])

    def send(self, state: DataFrame) -> GroupedData:
        """Join the state of each ``node`` to its outgoing edges and group by the target ``node``."""
        source_state = state.withColumnRenamed("node", "source").hint("shuffle_hash")
        return self._hubs.join(self.table, source_state).groupBy(
            col("target").alias("node")
        )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_passes: int = 100,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Dangling nodes distribute their score to all nodes.

    ``edges`` has ``source``, ``target`` and ``weight``, and no self-loops. Every node must appear as a source,
    with a null target if it has no outgoing edges.

    The scores are the solution of ``x = 1 + damping * P^T x``, normalized to sum to 1, which handles dangling
    nodes without a global sum in every step. Each pass runs several steps, and the next starts from the best
    linear combination of the last few results (Anderson acceleration), which halves the number of shuffles.
    Iteration stops when no score's relative change over a pass exceeds ``tolerance``.
    """
    adjacency = AdjacencyList(_transition_probabilities(materialize(edges)))
    rank_update = (1 + damping * F.sum(col("share") * col("x"))).alias("x")
    history_columns = [
        F.slice(array_prepend(name, latest), 1, _RANK_HISTORY_SIZE).alias(name)
        for name, latest in (
            ("results", col("result")),
            ("changes", col("result") - col("x")),
        )
    ]
    nodes = adjacency.table.filter("source = target")
    state = nodes.selectExpr(
        "source AS node", "1d AS x", "array() AS results", "array() AS changes"
    )

    for pass_number in range(1, max_passes + 1):
        ranks = state.select("node", "x")
        for _ in range(_RANK_STEPS_PER_PASS):
            ranks = adjacency.send(ranks).agg(rank_update)
        joined = state.hint("shuffle_hash").join(ranks.toDF("node", "result"), "node")
        history = materialize(joined.select("node", *history_columns))

        total, max_residual, gram = _convergence_metrics(
            history, min(pass_number, _RANK_HISTORY_SIZE)
        )
        if total is None or max_residual <= tolerance:
            return history.select(
                "node", (col("results")[0] / (total or 1.0)).alias("score")
            )
        next_estimate = sum(
            col("results")[lag] * weight
            for lag, weight in enumerate(_mixing_weights(gram))
        )
        state = history.withColumn("x", next_estimate)
    raise RuntimeError(
        f"PageRank did not converge to {tolerance} in {max_passes} passes"
    )


def hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the shortest path length, as ``depth``, from any ``node`` in ``start_nodes`` to each reachable node.

    Every node must appear as a ``source``, with a null ``target`` if it has no outgoing edges.
    """
    self_and_target = explode(array_compact(array("source", "target"))).alias("target")
    adjacency = AdjacencyList(edges.select("source", self_and_target).distinct())
    min_depth = F.min(
        col("depth") + (col("source") != col("target")).cast("int")
    ).alias("depth")

    distances = start_nodes.select("node", lit(0).alias("depth"))
    total_hops = 0
    hops_per_pass = _INITIAL_HOPS_PER_PASS
    while True:
        for _ in range(hops_per_pass):
            distances = adjacency.send(distances).agg(min_depth)
        distances = materialize(distances)
        total_hops += hops_per_pass
        if distances.filter(col("depth") == total_hops).isEmpty():
            return distances
        hops_per_pass = min(total_hops, _MAX_HOPS_PER_PASS)


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    Each pass finds the components within each partition, merges every node into the lowest-hash node it is connected
    to in any partition, and keeps the edges between the merged nodes. The graph shrinks by at least a constant
    fraction per pass, regardless of its diameter (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    contractions = []
    remaining = edges.filter(col("a") != col("b")).select("a", "b")
    for seed in itertools.count():
        remaining, size_bytes = materialize_measured(remaining)
        num_partitions = max(
            math.ceil(size_bytes / estimate_fixed_width_bytes(edges_per_task, 2)), 1
        )
        roots = materialize(
            _local_component_roots(remaining.repartition(num_partitions), seed)
        )
        contractions.append((roots, 2 * size_bytes))
        if num_partitions == 1:
            break
        remaining = _contract_edges(remaining, roots, 2 * size_bytes)

    labels, labels_bytes = contractions.pop()
    for roots, size_bytes in reversed(contractions):
        joined = lookup_join(
            roots, labels.toDF("leader", "component"), ["leader"], "left", labels_bytes
        )
        labels = materialize(joined.select("node", coalesce("component", "leader")))
        labels_bytes = size_bytes
    return labels.toDF("node", "component")


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source into ``share``, and add a zero-probability self-loop to each node."""
    has_target = col("target").isNotNull()
    out_weights = edges.groupBy("source").agg(
        F.sum(when(has_target, col("weight"))).alias("outflow")
    )
    probabilities = lookup_join(
        edges.filter(has_target), out_weights, ["source"]
    ).select("source", "target", (col("weight") / col("outflow")).alias("share"))
    return probabilities.union(
        out_weights.select("source", col("source").alias("target"), lit(0.0))
    )


def _convergence_metrics(
    history: DataFrame, history_size: int
) -> tuple[float | None, float | None, np.ndarray]:
    """Return the latest result's sum and maximum relative residual, and the Gram matrix of the stored residuals."""
    scale = "greatest(results[0], 1d)"
    rows, columns = np.triu_indices(history_size)
    total, max_residual, *inner_products = history.selectExpr(
        "sum(results[0])",
        f"max(abs(changes[0]) / {scale})",
        *[
            f"sum(changes[{row}] * changes[{column}] / {scale})"
            for row, column in zip(rows, columns)
        ],
    ).first()
    gram = np.zeros((history_size, history_size))
    gram[rows, columns] = gram[columns, rows] = np.array(inner_products, dtype=float)
    return total, max_residual, gram


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Solve for the weights that sum to 1 and minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram))
    correlations = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _local_component_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hash node it is connected to within any single partition."""

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack(batch.columns) for batch in batches]
        endpoints, hashes = np.hstack(
            [np.zeros((4, 0), np.int64), *edge_arrays]
        ).reshape(2, -1)
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        local_edges = np.argsort(hash_order)[node_indices].reshape(2, -1)
        roots = np.arange(len(nodes))
        while local_edges.size:
            np.minimum.at(roots, local_edges.max(axis=0), local_edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            local_edges = roots[
                local_edges[:, roots[local_edges[0]] != roots[local_edges[1]]]
            ]
        root_indices = hash_order[roots]
        yield pa.record_batch(
            {
                "node": nodes[hash_order],
                "hash": hashes[first_indices][root_indices],
                "leader": nodes[root_indices],
            }
        )

    hashed = edges.selectExpr(
        "bigint(a)", "bigint(b)", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    partition_roots = hashed.mapInArrow(
        find_partition_roots, "node bigint, hash bigint, leader bigint"
    )
    return partition_roots.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _contract_edges(edges: DataFrame, roots: DataFrame, roots_bytes: int) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges,
            roots.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            lookup_bytes=roots_bytes,
        )
    cross_edges = edges.filter(col("a_leader") != col("b_leader"))
    endpoints = ("a_leader", "b_leader")
    return cross_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
