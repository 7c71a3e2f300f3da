"""Deterministic, size-bounded training samples for the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shoptide.llm.documents import join_lookup
from shoptide.workspace import materialize, unique_name

_LEVELS_PER_DOUBLING = 32


def bounded_sample(
    df: DataFrame, key: Column, size: Column, budget: int, stratum: Column
) -> DataFrame:
    """Sample the rows with the lowest ``key`` hashes, up to a total size of ``budget``.

    Each ``stratum`` gets an equal share of the budget and is kept in full if it fits. Sizes are aggregated into
    log-scale hash buckets. This gives about 2,000 buckets per stratum, which put the cutoff within 2% of the
    stratum's budget regardless of table size, without sorting the input rows.
    """
    level = floor(
        log2(shiftrightunsigned(xxhash64(key), 1) + 1.0) * _LEVELS_PER_DOUBLING
    )
    bucket_key = struct(stratum.alias("stratum"), level.alias("level"))
    bucket_sizes = materialize(
        df.groupBy(bucket_key.alias("place")).agg(F.sum(size).alias("size"))
    )
    stratum_budget = budget // max(
        bucket_sizes.select("place.stratum").distinct().count(), 1
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("place.stratum").orderBy("place.level")
    )
    eligible_buckets = bucket_sizes.filter(col("size") <= stratum_budget).select(
        "place", cumulative_size.alias("size")
    )
    selected_buckets = materialize(
        eligible_buckets.filter(col("size") <= stratum_budget).select("place")
    )
    return join_lookup(df, bucket_key, selected_buckets, unique_name("level"), "semi")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` (boolean) and ``text`` for at most ``max_examples`` labelled documents.

    Null ids, null labels and ids with conflicting labels are excluded. If an id has multiple texts, the
    first in code point order is used.
    """
    label = col(label_col).cast("boolean")
    label_bounds = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
    )
    consistent_labels = label_bounds.filter(col("label") == col("highest")).select(
        "doc_id", "label"
    )
    sampled_labels = bounded_sample(
        consistent_labels, col("doc_id"), lit(1), max_examples, stratum=lit("all")
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
