"""Group near-duplicate documents: generate candidates with circulant MinHash, then verify on full shingle sets.

The result matches an all-pairs comparison within every bucket, but avoids self-joining the buckets.

1. Collapse documents with identical shingle sets into one *node*.
2. Compare each bucket's nodes with a single pivot, and merge the verified edges into connected components.
3. In buckets that still span multiple components, prune nodes that provably have no edge to another component.
4. Sample pivots from the remaining nodes and compare them with the others in fixed-size tiles. Each task emits only
   edges that merge components. Repeat with more pivots until every node outside its bucket's largest component has
   been a pivot.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from shoptide.llm.documents import (
    join_lookup,
    document_key,
    doc_id_from_key,
    apply_text_udf,
    with_struct_fields,
)
from shoptide.llm.minhash import CirculantMinHash
from shoptide.llm.scratch import Scratch
from shoptide.llm.texts import expand_counts
from shoptide.operators.graphs import connected_components
from shoptide.operators.skew import aggregate_for_skew_join
from shoptide.session import shuffle_partitions
from shoptide.workspace import materialize, unique_name

THRESHOLD = Fraction(3, 4)
_FIRST_PIVOTS = 1024
_PIVOT_GROWTH = 32
# At this tile size, shuffling a grid cell takes about as long as comparing its shingle sets.
_SHINGLES_PER_TILE = 1 << 14
_LINK = "a bigint, b bigint"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles, or its whole
    word sequence if that is shorter than one shingle. Documents match if the Jaccard similarity of their sets is at
    least ``threshold``, and matches are grouped transitively. Null or blank text never matches.

    The first document in each group is kept, ordered by id ascending with nulls last, then by text hash.
    Rows with the same id and text get the same result. Other columns are not returned.
    """
    groups = _compute_duplicate_groups(docs, threshold, minhash)
    output_cols = {
        "doc_id": doc_id_from_key("doc"),
        "component_id": doc_id_from_key("keeper"),
        "kept": col("doc") == col("keeper"),
    }
    return groups.withColumns(output_cols).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicate_groups`` group, also deduplicating rows with the same id and text."""
    doc_counts = (
        _compute_duplicate_groups(docs, threshold, minhash)
        .groupBy("doc", (col("doc") == col("keeper")).alias("kept"))
        .count()
    )
    duplicates = materialize(doc_counts.filter(~col("kept") | (col("count") > 1)))
    lookup_col = unique_name("surplus")
    unique_docs = join_lookup(
        docs, document_key(), duplicates.select("doc"), lookup_col, "anti"
    )
    repeated_keys = duplicates.filter("kept").select("doc")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        join_lookup(docs, document_key(), repeated_keys, lookup_col, "inner")
        .dropDuplicates([lookup_col])
        .drop(lookup_col)
    )


def _compute_duplicate_groups(
    docs: DataFrame, threshold: Fraction, minhash: CirculantMinHash
) -> DataFrame:
    """Return each row's key (``doc``), its ``n_shingles`` and the key of its group's first document (``keeper``)."""
    with Scratch(docs.sparkSession, "near_duplicates") as scratch:
        sketch = apply_text_udf(
            minhash.sketches, "n_shingles bigint, digest binary, buckets array<bigint>"
        )
        sketched = with_struct_fields(docs.select(document_key(), "text"), sketch).drop(
            "text"
        )
        sketches = scratch.store(
            sketched.withColumn("node", monotonically_increasing_id())
        )
        doc_digests = scratch.store(sketches.drop("buckets"))
        first_doc = F.min(struct("doc", "node")).alias("first")
        nodes = scratch.store(
            doc_digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        collisions = scratch.store(
            _find_bucket_collisions(sketches.join(nodes.select("node"), "node"))
        )
        scratch.release(sketches)

        shingle_sets = scratch.store(
            _load_shingle_sets(
                docs, nodes.join(collisions.select("node").distinct(), "node"), minhash
            )
        )
        labels = _ComponentFinder(shingle_sets, threshold, scratch).components(
            collisions
        )
        labelled = nodes.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        canonical_keys = labelled.join(
            aggregate_for_skew_join(
                labelled, "component", F.min("doc").alias("keeper")
            ),
            "component",
        )
        resolved = doc_digests.join(
            canonical_keys.select("digest", "keeper"), "digest", "left"
        )
        return materialize(
            resolved.select(
                "doc", "n_shingles", coalesce("keeper", "doc").alias("keeper")
            )
        )


class _ComponentFinder:
    """Find connected components of similar nodes. Spark can split every join on a potentially skewed key."""

    def __init__(
        self, shingle_sets: DataFrame, threshold: Fraction, scratch: Scratch
    ) -> None:
        self._sets = shingle_sets
        self._threshold = threshold
        self._store = scratch.store

    def components(self, collisions: DataFrame) -> DataFrame:
        """Label each ``node`` with the representative node of its ``component``. Unlabelled nodes represent themselves."""
        initial_pairs = (
            collisions.filter("node != pivot").select("node", "pivot").distinct()
        )
        labels = connected_components(self._confirmed(initial_pairs).toDF("a", "b"))
        candidates = self._hopeful(collisions, labels)
        n_pivots = _FIRST_PIVOTS
        while not candidates.isEmpty():
            with_stats = self._store(self._contenders(candidates))
            merged = connected_components(self._links_of_pivots(with_stats, n_pivots))
            labels = materialize(
                merged.union(
                    _relabel_components(labels.filter("node != component"), merged)
                )
            )
            candidates = _relabel_components(
                with_stats.filter(col("outsiders") > n_pivots).select(
                    candidates.columns
                ),
                merged,
            )
            n_pivots *= _PIVOT_GROWTH
        return labels

    def _surplus(self, overlap: Column, *sizes: Column) -> Column:
        """Return a margin that is non-negative if two sets with these ``sizes`` and ``overlap`` meet the threshold."""
        numerator, denominator = (
            lit(part).cast("bigint") for part in self._threshold.as_integer_ratio()
        )
        return (denominator + numerator) * overlap - numerator * sum(sizes)

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep the (``node``, ``pivot``) pairs whose full shingle sets meet the Jaccard threshold."""
        with_shingles = pairs.join(self._sets, "node").join(
            self._sets.toDF("pivot", "others"), "pivot"
        )
        overlap = size(array_intersect("shingles", "others"))
        return with_shingles.filter(
            self._surplus(overlap, size("shingles"), size("others")) >= 0
        ).select(pairs.columns)

    def _hopeful(self, collisions: DataFrame, labels: DataFrame) -> DataFrame:
        """Return nodes that could still match another component, with their count of cross-component ``shared`` shingles.

        That count is an upper bound on the overlap with any node in another component, so nodes with too few are
        pruned. This rules out any number of documents that only quote the same passage.
        """
        component = coalesce("component", "node").alias("component")
        labelled = collisions.join(labels, "node", "left").select(
            "bucket", "node", component
        )
        unresolved = self._store(_filter_multi_component_keys(labelled, "bucket"))
        nodes = (
            unresolved.groupBy("node")
            .agg(first("component").alias("component"))
            .join(self._sets, "node")
        )
        with_sizes = nodes.withColumn("n_shingles", size("shingles"))
        postings = with_sizes.select(
            "node", "component", "n_shingles", explode("shingles").alias("shingle")
        )
        shared_postings = _filter_multi_component_keys(postings, "shingle")
        bounds = shared_postings.groupBy("node").agg(
            first("n_shingles").alias("n_shingles"), count("*").alias("shared")
        )
        can_match = self._surplus(col("shared"), col("n_shingles"), col("shared")) >= 0
        return self._store(unresolved.join(bounds.filter(can_match), "node"))

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Keep buckets that span multiple components, and add bucket statistics to each candidate.

        The statistics are the ``largest`` component, the number of nodes outside it (``outsiders``), the minimum set
        size (``smallest_set``) and the node whose shared shingles give the highest similarity margin (``champion``).
        """
        margin = self._surplus(col("shared"), col("n_shingles"))
        component_stats = candidates.groupBy("bucket", "component").agg(
            count("*").alias("size"),
            F.min("n_shingles").alias("least"),
            F.max(struct(margin, "node")).alias("best"),
        )
        bucket_stats = aggregate_for_skew_join(
            component_stats,
            "bucket",
            max_by("component", "size").alias("largest"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            F.min("least").alias("smallest_set"),
            F.max("best")["node"].alias("champion"),
        )
        return candidates.join(bucket_stats.filter("outsiders > 0"), "bucket")

    def _links_of_pivots(self, candidates: DataFrame, n_pivots: int) -> DataFrame:
        """Find cross-component edges, pivoting on each bucket's ``champion`` and up to about ``n_pivots`` ``outsiders``.

        Near duplicates share dozens of buckets, so buckets with the same largest component are searched together. Their
        pivots are hashed to the rows of a grid and all their nodes to the columns; each cell is compared independently.
        """
        node_hash = shiftrightunsigned(xxhash64("node"), 11)
        is_sampled = (col("component") != col("largest")) & (
            node_hash / 2**53 * col("outsiders") <= n_pivots
        )
        eligible = candidates.filter(
            self._surplus(col("shared"), col("n_shingles"), col("smallest_set")) >= 0
        )
        nodes = eligible.groupBy("largest", "node", "component", "n_shingles").agg(
            bool_or(is_sampled | (col("node") == col("champion"))).alias("is_pivot")
        )
        tile_fraction = least(col("n_shingles") / _SHINGLES_PER_TILE, lit(1))
        grid_shapes = aggregate_for_skew_join(
            nodes,
            "largest",
            ceil(F.sum(when(col("is_pivot"), tile_fraction))).alias("rows"),
            ceil(F.sum(tile_fraction)).alias("columns"),
        )
        n_rows = col("rows")
        n_cols = col("columns")
        replica = col("copy")
        replicas = explode(
            sequence(when(col("is_pivot"), -n_cols).otherwise(0), n_rows - 1)
        )
        cell = when(replica < 0, node_hash % n_rows * n_cols - replica - 1).otherwise(
            replica * n_cols + node_hash % n_cols
        )
        replicated = (
            nodes.join(grid_shapes.dropna(), "largest")
            .join(self._sets, "node")
            .withColumn("copy", replicas)
        )
        cells = replicated.select(
            "largest",
            cell.alias("cell"),
            (replica < 0).alias("is_pivot"),
            "component",
            "shingles",
        )

        # Cells are few and expensive, so partition them round-robin; hash partitioning would put several in one task.
        n_partitions = shuffle_partitions(cells.sparkSession)
        threshold = self._threshold
        partition_id = pmod(F.hash("largest") + col("cell"), lit(n_partitions)).cast(
            "int"
        )
        grouped = (
            cells.withColumn("task", partition_id)
            .repartitionById(n_partitions, "task")
            .groupBy("task", "largest", "cell")
        )
        return grouped.applyInArrow(
            lambda table: _find_spanning_edges(table, threshold), _LINK
        )


def _find_spanning_edges(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each pivot with every non-pivot row in a cell. Return only edges that merge separate components."""
    is_pivot = cell["is_pivot"].to_numpy()
    labels = cell["component"].to_numpy().copy()
    shingle_sets = cell["shingles"].to_numpy()
    sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
    row_ids = np.repeat(np.arange(len(cell)), sizes)
    shingles = np.concatenate(shingle_sets)
    postings = np.flatnonzero(~is_pivot[row_ids])
    postings = postings[np.argsort(shingles[postings])]
    row_ids = row_ids[postings]
    shingles = shingles[postings]
    edges = []
    for pivot in np.flatnonzero(is_pivot):
        starts = np.searchsorted(shingles, shingle_sets[pivot])
        shingle_indices, offsets = expand_counts(
            np.searchsorted(shingles, shingle_sets[pivot], "right") - starts
        )
        overlap = np.bincount(
            row_ids[starts[shingle_indices] + offsets], minlength=len(cell)
        )
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            sizes + sizes[pivot] - overlap
        )
        matched_labels = np.setdiff1d(labels[is_similar], labels[pivot])
        edges += [(labels[pivot], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[pivot]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the smallest node id as the bucket's ``pivot``."""
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    node_bounds = aggregate_for_skew_join(
        entries, "bucket", F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return entries.join(node_bounds.filter("pivot < last").drop("last"), "bucket")


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Reread the text of the given nodes and return their full shingle sets."""
    texts = docs.select(document_key(), "text").join(
        nodes.select("doc", "node").hint("shuffle_hash"), "doc"
    )
    return texts.dropDuplicates(["node"]).select(
        "node", apply_text_udf(minhash.shingles, "array<bigint>").alias("shingles")
    )


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    is_multi_component = (F.min("component") < F.max("component")).alias("several")
    return rows.join(
        aggregate_for_skew_join(rows, key, is_multi_component)
        .filter("several")
        .select(key),
        key,
    )


def _relabel_components(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Update each row's ``component`` label after components have been merged."""
    joined = rows.join(merged.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        rows.columns
    )
