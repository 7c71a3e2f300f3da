"""Mix corpus sources to target weights using only built-in DataFrame functions.

Each source's documents are read in hash order for as many epochs as its word budget allows,
and the final epoch is truncated at the exact word that exhausts the budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.llm.documents import join_lookup, flatten_struct
from shoptide.session import shuffle_partitions
from shoptide.workspace import materialize, unique_name

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_RANGES_PER_TASK = 8

WeightFunction = Callable[[Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name, using ``default`` for unlisted ones. A None key matches a null source."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(lit(name)), float(value))
            for name, value in weights.items()
        ]
        return coalesce(*cases, lit(float(default)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(value) for value in weights])[source_index % len(weights)]

    return get_weight


@dataclass(frozen=True)
class MixtureConfig:
    """A budget of ``scale`` times the corpus word count, split by weight and capped at ``max_epochs`` per source."""

    weights: WeightFunction
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def word_count(text: Column) -> Column:
    return zeroifnull(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "bigint"
    )


def allocate_word_budget(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size``, its source's ``target`` and the words ``taken``.

    For each source, ``taken`` sums to the rounded target. A null ``source`` is treated as a separate source. Null
    or blank text has size 0 and contributes no words. Duplicate rows are counted separately. The result is
    deterministic for the given rows and seed, regardless of partitioning or row order.
    """
    allocation_col = unique_name("share")
    return flatten_struct(
        _with_allocation(docs, config, allocation_col), allocation_col
    )


def mix(docs: DataFrame, config: MixtureConfig, epoch_col: str = "epoch") -> DataFrame:
    """Return one row per document for each zero-based epoch it is in. See ``allocate_word_budget`` for edge cases.

    In each source, the document that exhausts the budget has its ``text`` truncated after the last allocated word.
    """
    allocation_col = unique_name("share")
    size = col(allocation_col)["size"]
    taken = col(allocation_col)["taken"]
    remaining = taken - col(epoch_col) * size
    tokens = split(
        "text",
        lit(f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
        (remaining + 1).cast("int"),
    )
    text = when(remaining >= size, col("text")).otherwise(
        array_join(F.slice(tokens, 1, remaining.cast("int")), "")
    )
    epochs = explode(sequence(lit(0), _safe_int_divide(taken - 1, size).cast("int")))
    allocated = _with_allocation(docs, config, allocation_col).filter(taken > 0)
    return (
        allocated.withColumn(epoch_col, epochs)
        .withColumn("text", text)
        .drop(allocation_col)
    )


def _with_allocation(
    docs: DataFrame, config: MixtureConfig, output_col: str
) -> DataFrame:
    """Add the ``allocate_word_budget`` columns as a single struct.

    The sort keys are hashes, so equal-width key ranges split a source evenly, however large it is. Each range
    is sorted independently, and its running sum is offset by the total of the preceding ranges.
    """
    range_col, size_col, hash_col, offset_col = (
        unique_name(prefix) for prefix in ("place", "size", "key", "start")
    )
    range_bits = (shuffle_partitions(docs.sparkSession) * _RANGES_PER_TASK).bit_length()
    hashed = docs.withColumns(
        {
            size_col: word_count(col("text")),
            hash_col: xxhash64(lit(config.seed), "doc_id", "text"),
        }
    )
    bucketed = hashed.withColumn(
        range_col,
        struct("source", shiftright(hash_col, 64 - range_bits).alias("range")),
    )

    range_sizes = materialize(
        bucketed.groupBy(col(range_col).alias("place")).agg(
            F.sum(size_col).alias("size")
        )
    )
    with_offsets = join_lookup(
        bucketed,
        range_col,
        materialize(_compute_range_offsets(range_sizes, config)),
        offset_col,
    )

    range_window = (
        Window.partitionBy(range_col)
        .orderBy(hash_col, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    words_before = (
        col(offset_col)["words_before"]
        + F.sum(size_col).over(range_window)
        - col(size_col)
    )
    source_size = col(offset_col)["source_size"]
    target = col(offset_col)["target"]
    budget = F.round(target).cast("bigint")
    full_epochs = _safe_int_divide(budget, source_size)
    partial_epoch_words = least(
        greatest(budget - full_epochs * source_size - words_before, lit(0)), size_col
    )
    allocation = struct(
        col(size_col).alias("size"),
        source_size.alias("source_size"),
        target.alias("target"),
        (full_epochs * col(size_col) + partial_epoch_words).alias("taken"),
    )
    return with_offsets.withColumn(output_col, allocation).drop(
        range_col, size_col, hash_col, offset_col
    )


def _compute_range_offsets(range_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each range's offset within its source (``words_before``), along with the source's size and target."""
    sources = range_sizes.groupBy(col("place.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("place.source").orderBy("place.range")
    )
    offsets = range_sizes.select(
        "place", (running_total - col("size")).alias("words_before")
    )
    return offsets.join(
        _compute_source_targets(sources, config),
        col("place.source").eqNullSafe(col("source")),
    ).drop("source")


def _compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split the budget by weight, redistributing whatever exceeds a source's capacity. Expects one row per source.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that only the preceding ones
    are exhausted gives a lower bound on the words per unit weight. One of these bounds is exact, so the maximum is used.
    """
    weighted = sources.withColumn("weight", config.weights(col("source")))
    capacity = when(
        col("weight") > 0, col("source_size") * config.max_epochs
    ).otherwise(0)
    asc_window = Window.orderBy(try_divide(capacity, "weight"), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_capacity = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = Window.orderBy(try_divide(capacity, "weight").desc(), desc("source"))
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_words = (
        F.sum("source_size").over(full_window) * float(config.scale)
        - preceding_capacity
    )
    with_rates = weighted.withColumn(
        "rate", zeroifnull(try_divide(remaining_words, remaining_weight))
    )
    target = least(
        capacity.cast("double"), col("weight") * F.max("rate").over(full_window)
    )
    return with_rates.select("source", "source_size", target.alias("target"))


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, greatest(divisor, lit(1)))
