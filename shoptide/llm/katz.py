"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987), trained on a full corpus.

Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. A model is a directory of Parquet
tables that represent each token by its 64-bit hash. The tables are never pruned or collected to the driver.

- ``ngrams_<n>``: the tokens ``w1`` to ``w<n>``, and their ``count``. ``ngrams_1`` is the vocabulary.
- ``contexts_<n>``: the first n - 1 tokens, the ``total`` that normalizes discounted counts, and the ``backoff`` weight.

Documents are batched into blocks. N-grams are deduplicated within each block, so frequent ones do not become hot keys.
Spark aggregates and joins n-grams as rows. Pass-through data, such as a block's tokens, is stored as NumPy vectors in
binary columns, because array columns would be converted element by element on every Parquet or Arrow read and write.
"""

import functools
import itertools
import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    first,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shoptide.llm.documents import BATCH_BYTES, valid_text
from shoptide.llm.scratch import Scratch, materialize_table
from shoptide.llm.texts import TextBatch, iter_cache_slices, slice_by_bytes
from shoptide.session import session_settings, shuffle_partitions
from shoptide.workspace import materialize

# Counts above this threshold are not discounted.
_HIGHEST_DISCOUNTED = 5
_END_HASH, _START_HASH = 0, 1
_CONTEXT_VALUES = ["total", "backoff"]
_TOKENS_PER_BLOCK = 1 << 22
_TOKENS_PER_PART = 1 << 20
# Shuffled n-grams are several times larger than the text. Process them in passes, freeing disk space after each.
_TOKENS_PER_PASS = 1 << 24
_MOST_PASSES = 2
# Lookups for n > 1 shuffle more than twice as much data as any other step.
_MOST_LOOKUP_PASSES = 4
_BUCKETS_PER_PART = 8
_VECTOR_TYPES = {
    "tokens": "<i4",
    "words": "<i8",
    "word_uses": "<i4",
    "number": "<i4",
    "count": "<i8",
    "total": "<i8",
    "backoff": "<f8",
}
# Hashes and indices gain little from higher compression levels.
_FAST_COMPRESSION = {"parquet.compression.codec.zstd.level": "1"}

# Unless the byte limit is disabled, Spark checks the Arrow batch size after every row, which is slow for narrow rows.
# Limit those batches by row count instead, and block batches by task input: at most three files of one block each.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(1 << 16),
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.openCostInBytes": "8m",
}

Block = dict[str, Any]


@dataclass(frozen=True)
class KatzModel:
    """Storage location and metadata of a trained model.

    ``discounts[n - 1][r]`` is the discount ratio for an n-gram with count ``r``. ``unigram_total`` normalizes the
    discounted unigram counts, and ``unknown_probability`` is the remaining mass, used for out-of-vocabulary tokens.
    ``passes`` is the number of counting passes. The tables are partitioned by the pass index, ``turn``.
    """

    folder: str
    train_tokens: int
    vocabulary_size: int
    unigram_total: int
    unknown_probability: float
    discounts: list[list[float]]
    passes: int = 1

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[n - 1], counts, mode="clip")


def train_katz_model(docs: DataFrame, folder: str, order: int = 2) -> KatzModel:
    """Count all n-grams up to ``order`` in ``text`` and write the model to a new directory on shared storage.

    Null text is treated as empty and contributes only an end token. Rows are not deduplicated. With empty input, every
    token is unknown and has probability 1. In any context, probabilities sum to 1, including the unknown token.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    spark = docs.sparkSession
    with Scratch(spark, "katz_training") as scratch:
        blocks, token_count = _materialize_token_blocks(docs, scratch)
        passes = _pass_count(token_count)
        with _scoped_spark_conf(spark, token_count // passes):
            for n in range(1, order + 1):
                for turn in range(passes):
                    block_ngrams = _distinct_ngrams(blocks, n, turn, passes, "uses")
                    counts = block_ngrams.groupBy("bucket", *_ngram_key_columns(n)).agg(
                        F.sum("uses").alias("count")
                    )
                    materialize_table(
                        counts.drop("bucket"), f"{folder}/ngrams_{n}/turn={turn}"
                    )

    histograms = [
        _counts_of_counts(_table(spark, folder, f"ngrams_{n}"))
        for n in range(1, order + 1)
    ]
    discounts = [good_turing_discounts(histogram) for histogram in histograms]
    reserved_count = sum(
        count * (1 - discounts[0][count]) * num_types
        for count, num_types in histograms[0].items()
    )
    total, unknown_prob = _reserve_backoff_mass(
        token_count, reserved_count, int(reserved_count == 0)
    )
    model = KatzModel(
        folder,
        token_count,
        sum(histograms[0].values()),
        total,
        unknown_prob,
        discounts,
        passes,
    )
    for n in range(2, order + 1):
        _write_backoff_weights(spark, model, n, sum(histograms[n - 1].values()))
    metadata = lit(json.dumps(asdict(model))).alias("json")
    materialize_table(
        spark.range(1, numPartitions=1).select(metadata), f"{folder}/model"
    )
    return model


def load_katz_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model saved by a completed ``train_katz_model`` run."""
    return KatzModel(
        **json.loads(spark.read.parquet(f"{folder}/model").first()[0])
        | {"folder": folder}
    )


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, and two log10 probabilities per row.

    ``score`` comes from the Katz model. ``base_score`` is a unigram baseline with add-0.5 smoothing.
    Null or blank text consists of only the end token. Other input columns are dropped.
    """
    spark = docs.sparkSession
    orders = range(1, model.order + 1)
    start_contexts = {n: _compute_start_context(spark, model, n) for n in orders[1:]}

    def score_block(block_row: pa.Table, lookups: pa.Table) -> pa.Table:
        (block,), vectors = _decode_rows(block_row), list(_decode_rows(lookups))
        values = {
            n: _gather_window_values(
                block, vectors, n, _lookup_pass_count(max_tokens, n)
            )
            for n in orders
        }
        tokens = block["tokens"]
        lengths = block["lengths"].to_numpy()
        unigram_counts = values[1]["count"].take(tokens)
        doc_starts = np.cumsum(lengths) - lengths
        context_indices, weights = {}, {}
        for n, start_context in start_contexts.items():
            context_indices[n] = _lag_token_values(
                block, tokens if n == 2 else np.arange(len(tokens)), -1
            )
            weights[n] = [
                np.append(values[n - 1].pop(name), start_context[name])
                for name in _CONTEXT_VALUES
            ]

        def compute_katz_probs(chunk: slice, n: int = model.order) -> np.ndarray:
            counts = (unigram_counts if n == 1 else values[n]["count"])[chunk]
            discounted = model.discounted(n, counts)
            if n == 1:
                return np.where(
                    counts > 0,
                    discounted / model.unigram_total,
                    model.unknown_probability,
                )
            totals, backoffs = (
                column.take(context_indices[n][chunk]) for column in weights[n]
            )
            lower_probs = compute_katz_probs(chunk, n - 1)
            return np.where(
                counts > 0,
                discounted / np.maximum(totals, 1),
                np.where(totals > 0, backoffs, 1.0) * lower_probs,
            )

        def compute_baseline_probs(chunk: slice) -> np.ndarray:
            return (unigram_counts[chunk] + 0.5) / (
                model.train_tokens + 0.5 * (model.vocabulary_size + 1)
            )

        def sum_log_probs(prob_fn: Callable[[slice], np.ndarray]) -> np.ndarray:
            log_probs = np.concatenate(
                [
                    np.log10(prob_fn(chunk))
                    for chunk in iter_cache_slices(len(unigram_counts))
                ]
            )
            return np.add.reduceat(log_probs, doc_starts)

        return pa.table(
            {
                "doc_id": block["doc_ids"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    unigram_counts > 0, doc_starts, dtype=np.int64
                ),
                "base_score": sum_log_probs(compute_baseline_probs),
                "score": sum_log_probs(compute_katz_probs),
            }
        )

    with Scratch(spark, "katz_scoring") as scratch:
        blocks, token_count = _materialize_token_blocks(docs, scratch)
        max_tokens = max(token_count, model.train_tokens)
        lookups = _union_by_name(
            [
                _look_up_ngrams(blocks, model, n, max_tokens, scratch)
                for n in reversed(orders)
            ]
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        scores, passes = [], _pass_count(token_count)
        with _scoped_spark_conf(spark, token_count // passes):
            for turn in range(passes):
                in_pass = pmod(xxhash64("block"), lit(passes)) == turn
                cogrouped = (
                    blocks.where(in_pass)
                    .groupBy("block")
                    .cogroup(lookups.where(in_pass).groupBy("block"))
                )
                scores.append(
                    scratch.store(cogrouped.applyInArrow(score_block, schema))
                )
        return materialize(_union_by_name(scores))


def good_turing_discounts(histogram: Mapping[int, int]) -> list[float]:
    """Compute Katz discount ratios for counts 0 to 6 and above from a counts-of-counts histogram.

    A count is left undiscounted if its ratio is not between 0 and 1, as happens in tiny or heavily duplicated corpora.
    """
    cutoff, ratios = _HIGHEST_DISCOUNTED + 1, []
    correction = (
        cutoff * histogram.get(cutoff, 0) / histogram[1] if histogram.get(1) else 1
    )
    for count in range(1, cutoff):
        can_discount = histogram.get(count) and correction < 1
        turing_ratio = (
            (count + 1) * histogram.get(count + 1, 0) / (count * histogram[count])
            if can_discount
            else 1
        )
        ratios.append(
            (turing_ratio - correction) / (1 - correction)
            if correction < turing_ratio < 1
            else 1.0
        )
    return [1.0, *ratios, 1.0, 1.0]


def _reserve_backoff_mass[Number: (float, Column)](
    counts: Number, reserved_count: Number, pseudocount: Number
) -> tuple[Number, Number]:
    """Return each context's total count and the probability mass reserved for backoff.

    Pass a ``pseudocount`` of 1 where discounting reserves nothing, so that no token has zero probability.
    """
    return counts + pseudocount, (reserved_count + pseudocount) / (counts + pseudocount)


def _write_backoff_weights(
    spark: SparkSession, model: KatzModel, n: int, ngram_count: int
) -> None:
    """Write backoff weights that distribute each context's reserved mass over the tokens never seen after it.

    The suffix of an observed n-gram was also observed, so its lower-order probability needs no backoff.
    """

    def apply_discount(ngram_order: int, count_col: str) -> Column:
        ratios = model.discounts[ngram_order - 1]
        return (
            col(count_col)
            * lit(ratios)[least(count_col, lit(len(ratios) - 1)).cast("int")]
        )

    keys = _ngram_key_columns(n)
    lower_ngrams = _table(spark, model.folder, f"ngrams_{n - 1}").toDF(
        *keys[1:], "lower_count"
    )
    lower_total = lit(model.unigram_total)
    if n > 2:
        totals = (
            _table(spark, model.folder, f"contexts_{n - 1}")
            .drop("backoff")
            .toDF(*keys[1:-1], "lower_total")
        )
        lower_ngrams = lower_ngrams.join(totals, keys[1:-1])
        lower_total = col("lower_total")
    total, backoff_mass = _reserve_backoff_mass(
        col("count"), col("freed"), (col("freed") == 0).cast("bigint")
    )
    weights = [
        total.alias("total"),
        (backoff_mass / (1 - col("lower_mass"))).alias("backoff"),
    ]
    passes = _pass_count(ngram_count)
    with _scoped_spark_conf(spark, ngram_count // passes):
        for turn in range(passes):
            ngrams = _read_pass_ngrams(spark, model, n, turn, passes)
            sums = (
                ngrams.join(lower_ngrams.hint("shuffle_hash"), keys[1:])
                .groupBy(*keys[:-1])
                .agg(
                    F.sum("count").alias("count"),
                    F.sum(col("count") - apply_discount(n, "count")).alias("freed"),
                    F.sum(apply_discount(n - 1, "lower_count") / lower_total).alias(
                        "lower_mass"
                    ),
                )
            )
            materialize_table(
                sums.select(*keys[:-1], *weights),
                f"{model.folder}/contexts_{n}/turn={turn}",
            )


def _compute_start_context(
    spark: SparkSession, model: KatzModel, n: int
) -> dict[str, float]:
    """Return the total and backoff of the all-start-token context, the only context that is not itself an n-gram."""
    contexts = _table(spark, model.folder, f"contexts_{n}")
    for key in _ngram_key_columns(n - 1):
        contexts = contexts.where(col(key) == _START_HASH)
    return (
        contexts.agg(*(zeroifnull(first(name)).alias(name) for name in _CONTEXT_VALUES))
        .first()
        .asDict()
    )


def _materialize_token_blocks(
    docs: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Materialize token blocks with unique IDs and return them with the total token count."""
    with session_settings(
        docs.sparkSession,
        {"spark.sql.files.maxRecordsPerFile": "1"} | _FAST_COMPRESSION,
    ):
        blocks = scratch.store(
            _tokenize(docs).withColumn("block", monotonically_increasing_id())
        )
    return blocks, blocks.agg(F.sum("token_count")).first()[0] or 0


def _tokenize(docs: DataFrame) -> DataFrame:
    """Tokenize documents into dictionary-encoded blocks, where ``tokens`` indexes the distinct hashes in ``words``."""

    def tokenize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
        token_offset = 0
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], BATCH_BYTES):
                words = TextBatch(pc.ascii_lower(batch["text"][chunk])).words()
                hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
                doc_ids = batch["doc_id"][chunk].to_pylist()
                yield token_offset // _TOKENS_PER_BLOCK, doc_ids, words.counts() + 1, hashes
                token_offset += len(hashes)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in itertools.groupby(
            tokenize_chunks(batches), lambda chunk: chunk[0]
        ):
            _, doc_ids, lengths, hashes = zip(*chunks)
            tokens, words = pd.factorize(np.concatenate(hashes))
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [list(itertools.chain(*doc_ids))], pa.list_(pa.int64())
                    ),
                    "lengths": [np.concatenate(lengths)],
                    "tokens": [_encode_vector("tokens", tokens)],
                    "words": [_encode_vector("words", words.view(np.int64))],
                    "word_uses": [_encode_vector("word_uses", np.bincount(tokens))],
                    "token_count": [len(tokens)],
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), valid_text())
    vector_fields = "tokens binary, words binary, word_uses binary"
    return texts.mapInArrow(
        build_blocks,
        f"doc_ids array<bigint>, lengths array<bigint>, {vector_fields}, token_count bigint",
    )


def _encode_vector(name: str, values: np.ndarray) -> bytes:
    return values.astype(_VECTOR_TYPES[name], copy=False).tobytes()


def _decode_rows(rows: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    """Yield each row as a dict, omitting nulls. Vectors are decoded to NumPy arrays and lists to Arrow arrays."""

    def decode_value(name: str, value: pa.Scalar) -> Any:
        if name in _VECTOR_TYPES:
            return np.frombuffer(value.as_buffer(), _VECTOR_TYPES[name])
        return value.values if isinstance(value, pa.ListScalar) else value.as_py()

    names = rows.schema.names
    for row in zip(*rows.columns):
        yield {
            name: decode_value(name, value)
            for name, value in zip(names, row)
            if value.is_valid
        }


def _lag_token_values(
    block: Block, values: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
    lengths = block["lengths"].to_numpy()
    shifted = np.roll(values, 1)
    shifted[np.cumsum(lengths) - lengths] = fill_value
    return shifted


def _build_windows(block: Block, width: int) -> list[np.ndarray]:
    """Build the window of ``width`` tokens ending at each token, as indices into the block's words.

    Documents are left-padded with start tokens, whose index is one past the last word.
    """
    columns = [block["tokens"]]
    while len(columns) < width:
        columns.insert(0, _lag_token_values(block, columns[0], len(block["words"])))
    return columns


def _factorize_windows(
    block: Block, columns: list[np.ndarray], turn: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the windows in one pass and their integer codes. Equal windows share a code."""
    in_pass = np.append(block["words"], _START_HASH) % passes == turn
    positions = np.flatnonzero(in_pass.take(columns[0]))
    codes = (np.cumsum(in_pass) - 1).take(columns[0][positions])
    for column in columns[1:]:
        _, codes = np.unique(codes << 32 | column[positions], return_inverse=True)
    return positions, codes


def _count_distinct_windows(
    block: Block, width: int, turn: int, passes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct windows in one pass and their counts, ordered by their ``_factorize_windows`` codes."""
    if width == 1:
        word_indices = np.flatnonzero(block["words"] % passes == turn)
        return [word_indices], block["word_uses"][word_indices]
    *context, last_tokens = _build_windows(block, width)
    positions, codes = _factorize_windows(block, context, turn, passes)
    position_by_code = np.zeros(codes.max(initial=0) + 1, np.int64)
    position_by_code[codes] = positions
    packed_keys, counts = np.unique(
        codes << 32 | last_tokens[positions], return_counts=True
    )
    return [
        *(column[position_by_code][packed_keys >> 32] for column in context),
        packed_keys & 0xFFFFFFFF,
    ], counts


def _distinct_ngrams(
    blocks: DataFrame, n: int, turn: int, passes: int, value: str
) -> DataFrame:
    """Return each block's distinct n-grams for one pass, with a ``value`` column: ``number`` (code) or ``uses`` (count).

    N-grams are shuffled by ``bucket`` as arrays and then exploded, so grouping or joining needs no further shuffle.
    """
    keys = _ngram_key_columns(n)
    bucket_count = _bucket_count(blocks.sparkSession)

    def bucket_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in itertools.chain.from_iterable(map(_decode_rows, batches)):
            columns, counts = _count_distinct_windows(block, n, turn, passes)
            hashes = [
                np.append(block["words"], _START_HASH).take(column)
                for column in columns
            ]
            buckets = (
                functools.reduce(lambda acc, token: (acc ^ token) >> 8, hashes, 0)
                % bucket_count
            )
            order = np.argsort(
                buckets.astype(np.min_scalar_type(bucket_count)), kind="stable"
            )
            values = counts[order] if value == "uses" else order
            offsets = np.flatnonzero(
                np.diff(buckets[order], prepend=-1, append=bucket_count)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block["block"]),
                    "bucket": buckets[order[offsets[:-1]]],
                    value: pa.ListArray.from_arrays(offsets, values.astype(np.int32)),
                    **{
                        key: pa.ListArray.from_arrays(offsets, column[order])
                        for key, column in zip(keys, hashes)
                    },
                }
            )

    schema = ", ".join(
        [
            f"block bigint, bucket bigint, {value} array<int>",
            *(f"{key} array<bigint>" for key in keys),
        ]
    )
    required_cols = ["word_uses"] if n == 1 else ["lengths", "tokens"]
    bucketed = blocks.select("block", "words", *required_cols).mapInArrow(
        bucket_ngrams, schema
    )
    return bucketed.repartition("bucket").select(
        "block", "bucket", inline(arrays_zip(value, *keys))
    )


def _partition_by_bucket(table: DataFrame, n: int) -> DataFrame:
    """Repartition a table by ``bucket``, using the same hash function as ``_distinct_ngrams``."""
    ngram_hash = functools.reduce(
        lambda acc, key: shiftright(acc.bitwiseXOR(col(key)), 8),
        _ngram_key_columns(n),
        lit(0),
    )
    return table.withColumn(
        "bucket", pmod(ngram_hash, lit(_bucket_count(table.sparkSession)))
    ).repartition("bucket")


def _bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_PART * shuffle_partitions(spark)


def _look_up_ngrams(
    blocks: DataFrame, model: KatzModel, n: int, tokens: int, scratch: Scratch
) -> DataFrame:
    """Join each block's distinct n-grams to their counts and, below the highest order, their context values.

    Returns one row per ``block`` and ``turn``, with vectors indexed by n-gram code.
    """
    spark = blocks.sparkSession
    join_keys = ["bucket", *_ngram_key_columns(n)]
    results = []
    passes = _lookup_pass_count(tokens, n)
    with _scoped_spark_conf(spark, tokens // passes):
        for turn in range(passes):
            table = _partition_by_bucket(
                _read_pass_ngrams(spark, model, n, turn, passes), n
            )
            if n < model.order:
                contexts = _partition_by_bucket(
                    _filter_to_pass(
                        _table(spark, model.folder, f"contexts_{n + 1}"), turn, passes
                    ),
                    n,
                )
                table = table.join(
                    contexts.hint("shuffle_hash"), join_keys, "left"
                ).fillna(0, _CONTEXT_VALUES)
            matched = _distinct_ngrams(blocks, n, turn, passes, "number").join(
                table.hint("shuffle_hash"), join_keys
            )
            vectors = _collect_block_vectors(matched.drop(*join_keys))
            results.append(
                scratch.store(vectors.withColumns({"n": lit(n), "turn": lit(turn)}))
            )
    return _union_by_name(results)


def _collect_block_vectors(rows: DataFrame) -> DataFrame:
    """Pack each value column into one dense vector per ``block``, indexed by ``number``, with zeros for missing rows.

    Each Arrow batch is packed map-side first, so the shuffle moves partial vectors instead of one row per n-gram.
    """
    value_cols = rows.drop("block", "number").columns

    def pack_partial_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["block"].to_numpy(), kind="stable")
            columns = {
                name: batch[name].to_numpy()[order]
                for name in ["block", *value_cols, "number"]
            }
            block_ids = columns.pop("block")
            starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
            encoded = {
                name: [
                    _encode_vector(name, part)
                    for part in np.split(columns[name], starts)[1:]
                ]
                for name in columns
            }
            yield pa.record_batch({"block": block_ids[starts], **encoded})

    def merge_partial_vectors(group: pa.Table) -> pa.Table:
        def concat_vectors(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(group[name].to_pylist()), _VECTOR_TYPES[name])

        codes = concat_vectors("number")
        row = {"block": group["block"][:1]}
        for name in value_cols:
            values = np.zeros(codes.max() + 1, _VECTOR_TYPES[name])
            values[codes] = concat_vectors(name)
            row[name] = [_encode_vector(name, values)]
        return pa.table(row)

    schema = ", ".join(["block bigint", *(f"{name} binary" for name in value_cols)])
    return (
        rows.mapInArrow(pack_partial_vectors, f"{schema}, number binary")
        .groupBy("block")
        .applyInArrow(merge_partial_vectors, schema)
    )


def _gather_window_values(
    block: Block, lookups: list[Block], n: int, passes: int
) -> dict[str, np.ndarray]:
    """Return the lookup values for the n-gram ending at each token, or zeros if it is not in the model.

    For unigrams, the result has one entry per distinct word in the block instead of one per token.
    """
    columns = [np.arange(len(block["words"]))] if n == 1 else _build_windows(block, n)
    values = {
        name: np.zeros(len(columns[0]), _VECTOR_TYPES[name])
        for name in ["count", *_CONTEXT_VALUES]
    }
    for vectors in lookups:
        if vectors["n"] == n:
            positions, codes = _factorize_windows(
                block, columns, vectors["turn"], passes
            )
            for name in values.keys() & vectors.keys():
                values[name][positions] = np.append(vectors[name], 0).take(
                    codes, mode="clip"
                )
    return values


def _counts_of_counts(ngrams: DataFrame) -> dict[int, int]:
    """Return the number of n-grams with each count. Counts too high to affect discounting share a single bin."""
    capped_count = least("count", lit(_HIGHEST_DISCOUNTED + 2)).alias("lumped")
    return dict(sorted(ngrams.groupBy(capped_count).count().collect()))


def _pass_count(rows: int, max_passes: int = _MOST_PASSES) -> int:
    return min(rows // _TOKENS_PER_PASS + 1, max_passes)


def _lookup_pass_count(tokens: int, n: int) -> int:
    return _pass_count(tokens, _MOST_PASSES if n == 1 else _MOST_LOOKUP_PASSES)


def _filter_to_pass(table: DataFrame, turn: int, passes: int) -> DataFrame:
    """Filter to the rows of one pass. Each n-gram is assigned to exactly one pass by its first token."""
    return table.where(pmod("w1", lit(passes)) == turn)


def _read_pass_ngrams(
    spark: SparkSession, model: KatzModel, n: int, turn: int, passes: int
) -> DataFrame:
    """Read the n-gram counts for one pass, pruning the ``turn`` partitions that cannot contain them."""
    pass_gcd = math.gcd(passes, model.passes)
    ngrams = spark.read.parquet(f"{model.folder}/ngrams_{n}").where(
        col("turn") % pass_gcd == turn % pass_gcd
    )
    return _filter_to_pass(ngrams.drop("turn"), turn, passes)


def _scoped_spark_conf(
    spark: SparkSession, tokens: int
) -> AbstractContextManager[None]:
    """Scale shuffle partitions with the token count, limit batch sizes, and let joins reuse the bucket partitioning."""
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(shuffle_partitions(spark), tokens // _TOKENS_PER_PART)
        ),
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Most n-grams are rare, so they would miss Spark's small first-level aggregation hash map.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    }
    return session_settings(spark, settings | _BATCH_SETTINGS | _FAST_COMPRESSION)


def _ngram_key_columns(width: int) -> list[str]:
    return [f"w{position}" for position in range(1, width + 1)]


def _union_by_name(tables: list[DataFrame]) -> DataFrame:
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), tables
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}").drop("turn")
