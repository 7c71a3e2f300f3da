"""Topic modelling for text messages, using a mixture of unigrams fitted by expectation-maximisation.

Messages are too short to cover several topics, so each is assigned one (Nigam et al., 2000). On short texts this
finds far more coherent topics than MLlib's LDA. The model is a table with one row of weights per word, with no
frequency cutoffs. Messages are partitioned into blocks, and each iteration joins the model to each block's distinct
words rather than to every occurrence.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    zeroifnull,
    zip_with,
)

from shoptide.operators.blocks import (
    assign_block,
    group_by_block,
    dictionary_encode_values,
)
from shoptide.operators.ranking import top_n_per_group
from shoptide.workspace import materialize

_TERM = r"[\p{L}\p{M}\p{N}]+"
# Initialization uses this many words with the highest document frequency. Fitting then uses the full vocabulary.
_STARTING_WORDS = 768
_MESSAGES_AT_ONCE = 2048
# Smoothing: each word gets a background pseudo-count equal to its observed count plus this constant.
_EVERYDAY_USES = 5
_USES_PER_BLOCK = 1 << 20
_FITTED = "msg_id bigint, topic int, topic_probability double, node string, uses bigint, masses array<double>"


def assign_topics(
    messages: DataFrame,
    topics: int = 12,
    num_top_words: int = 10,
    settled_share: float = 0.99,
    max_passes: int = 200,
) -> DataFrame:
    """Return each message's most likely ``topic``, with its ``topic_probability`` and ``topic_words``.

    All three are null only for messages with no words. The fit converges when an iteration leaves at least
    ``settled_share`` of the topic assignments unchanged.
    """
    terms = regexp_extract_all(lower("msg_value"), lit(_TERM), 0)
    texts = materialize(messages.select("msg_id", terms.alias("terms")))
    num_blocks = math.ceil(
        texts.agg(zeroifnull(F.sum(array_size("terms")))).first()[0] / _USES_PER_BLOCK
    )
    occurrences = texts.dropna().select(
        assign_block("msg_id", num_blocks), "msg_id", explode("terms").alias("node")
    )
    postings = materialize(
        occurrences.groupBy("block", "node").agg(
            collect_list("msg_id").alias("msg_ids")
        )
    )

    model = _init_word_weights(texts, postings, topics)
    assignments = None
    for _ in range(max_passes):
        weighted_postings = postings.join(
            model.select("node", "weights").hint("merge"), "node"
        )
        fitted = materialize(
            group_by_block(weighted_postings, num_blocks).applyInArrow(
                _fit_block, _FITTED
            )
        )
        previous = assignments
        assignments = fitted.filter(col("node").isNull()).select(
            "msg_id", "topic", "topic_probability"
        )
        model = _compute_word_weights(fitted.filter(col("node").isNotNull()), topics)
        if (
            previous is not None
            and _unchanged_fraction(previous, assignments) >= settled_share
        ):
            break
    else:
        raise RuntimeError(f"the topics did not settle in {max_passes} passes")

    topic_words = get(lit(_get_top_words(model, topics, num_top_words)), "topic")
    return (
        texts.select("msg_id")
        .join(assignments, "msg_id", "left")
        .withColumn("topic_words", topic_words)
    )


def _fit_block(words: pa.Table) -> pa.Table:
    """Run the E-step on one block: compute topic posteriors from each word's ``weights`` and ``msg_ids``.

    Return one row per message with its most likely ``topic``, and one per word with its expected counts (``masses``).
    """
    postings = words["msg_ids"].combine_chunks()
    msg_ids, message_indices = dictionary_encode_values(
        None, postings.flatten().cast(pa.int64())
    )
    word_indices = pc.list_parent_indices(postings).to_numpy()
    weights = pc.list_flatten(words["weights"]).to_numpy().reshape(len(words), -1)
    scores = np.column_stack(
        [
            np.bincount(message_indices, topic_weights[word_indices])
            for topic_weights in weights.T
        ]
    )
    likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
    posteriors = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    expected_counts = np.column_stack(
        [
            np.bincount(word_indices, posterior[message_indices])
            for posterior in posteriors.T
        ]
    )

    assignments = {
        "msg_id": msg_ids,
        "topic": likelihoods.argmax(axis=1).astype(np.int32),
        "topic_probability": posteriors.max(axis=1),
    }
    word_stats = {
        "node": words["node"],
        "uses": np.bincount(word_indices),
        "masses": pa.FixedSizeListArray.from_arrays(
            expected_counts.ravel(), expected_counts.shape[1]
        ).cast(pa.list_(pa.float64())),
    }
    return pa.concat_tables(
        [pa.table(assignments), pa.table(word_stats)], promote_options="default"
    )


def _compute_word_weights(block_stats: DataFrame, topics: int) -> DataFrame:
    """Run the M-step: compute per-topic expected counts (``masses``) and log-lift ``weights`` per word (``node``).

    Weights are near 0 for very rare words, and for words used equally by all topics regardless of frequency.
    """
    expected_counts = expr(
        f"array({', '.join(f'zeroifnull(sum(masses[{topic}]))' for topic in range(topics))})"
    )
    topic_sizes = block_stats.agg(expected_counts).first()[0]
    word_stats = block_stats.groupBy("node").agg(
        F.sum("uses").alias("uses"), expected_counts.alias("masses")
    )
    topic_shares = lit(
        [(size + 1) / (sum(topic_sizes) + len(topic_sizes)) for size in topic_sizes]
    )
    pseudo_count = col("uses") + _EVERYDAY_USES
    smoothed_total = col("uses") + pseudo_count
    weights = zip_with(
        "masses",
        topic_shares,
        lambda count, share: log((count / share + pseudo_count) / smoothed_total),
    )
    return word_stats.withColumn("weights", weights)


def _unchanged_fraction(previous: DataFrame, current: DataFrame) -> float:
    joined = current.join(
        previous.select("msg_id", col("topic").alias("earlier")), "msg_id"
    )
    return joined.agg(
        coalesce(avg((col("topic") == col("earlier")).cast("double")), lit(1.0))
    ).first()[0]


def _get_top_words(model: DataFrame, topics: int, length: int) -> list[str]:
    word_scores = model.select(
        "node",
        posexplode(zip_with("masses", "weights", lambda count, weight: count * weight)),
    )
    top_words = sorted(
        top_n_per_group(
            word_scores, ["pos"], [desc("col"), "node"], length, "place"
        ).collect()
    )
    return [
        " ".join(row.node for row in top_words if row.pos == topic)
        for topic in range(topics)
    ]


def _init_word_weights(texts: DataFrame, postings: DataFrame, topics: int) -> DataFrame:
    """Initialize ``weights`` by spectral clustering for the top words by document frequency, and to 0 for the rest.

    Random initialization often merges two subjects into one topic and splits another across two.
    """
    doc_frequencies = postings.groupBy("node").agg(
        F.sum(F.size(array_distinct("msg_ids"))).alias("count")
    )
    words = (
        doc_frequencies.orderBy(desc("count"), "node")
        .limit(_STARTING_WORDS)
        .toArrow()["node"]
        .combine_chunks()
    )
    weights = pa.array(
        _spectral_clusters(_compute_cooccurrences(texts, words), topics).tolist(),
        pa.list_(pa.float64()),
    )
    seed_weights = texts.sparkSession.createDataFrame(
        pa.table({"node": words, "weights": weights})
    )
    weights_or_zeros = coalesce("weights", lit([0.0] * topics))
    return doc_frequencies.join(broadcast(seed_weights), "node", "left").withColumn(
        "weights", weights_or_zeros
    )


def _compute_cooccurrences(texts: DataFrame, words: pa.Array) -> np.ndarray:
    """Build the co-occurrence matrix of ``words``, weighting each message by 1 / the number of them it contains."""

    def sum_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(words), len(words)))
        for batch in batches:
            for start in range(0, len(batch), _MESSAGES_AT_ONCE):
                terms = batch["terms"][start : start + _MESSAGES_AT_ONCE]
                word_indices = pc.index_in(terms.flatten(), words)
                doc_term_matrix = np.zeros((len(terms), len(words)), np.float32)
                doc_term_matrix[
                    pc.list_parent_indices(terms).filter(word_indices.is_valid()),
                    word_indices.drop_null(),
                ] = 1
                sums += doc_term_matrix.T @ (
                    doc_term_matrix
                    / np.maximum(doc_term_matrix.sum(axis=1, keepdims=True), 1)
                )
        flat_indices = np.flatnonzero(np.triu(sums, 1))
        yield pa.record_batch({"cell": flat_indices, "mass": sums.flat[flat_indices]})

    totals = (
        texts.select("terms")
        .mapInArrow(sum_cooccurrences, "cell bigint, mass double")
        .groupBy("cell")
        .sum("mass")
        .toArrow()
    )
    upper_triangle = np.zeros((len(words), len(words)))
    upper_triangle.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return upper_triangle + upper_triangle.T


def _spectral_clusters(affinity: np.ndarray, num_clusters: int) -> np.ndarray:
    """Compute each word's soft cluster memberships deterministically (Damle, Minden and Ying, 2019).

    The leading eigenvectors are rotated to align their axes with the pivot words, those furthest from each other.
    """
    memberships = np.zeros((len(affinity), num_clusters))
    if affinity.any():
        inv_sqrt_degree = (
            affinity.sum(axis=0) + affinity.sum() / len(affinity)
        ) ** -0.5
        embedding = np.linalg.eigh(
            affinity * np.outer(inv_sqrt_degree, inv_sqrt_degree)
        )[1][:, -num_clusters:]
        pivots, residual = [], embedding
        for _ in range(embedding.shape[1]):
            pivots.append(np.argmax((residual**2).sum(axis=1)))
            direction = residual[pivots[-1]] / np.linalg.norm(residual[pivots[-1]])
            residual = residual - np.outer(residual @ direction, direction)
        u, _, vt = np.linalg.svd(embedding[pivots].T)
        scores = (embedding @ u @ vt).clip(0) ** 2
        memberships[:, : len(pivots)] = scores / (
            scores.sum(axis=1, keepdims=True) + 1e-12
        )
    return memberships
