"""Detect and remove training documents that overlap a benchmark, using suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array for each shard in turn, and binary-searches it
for every benchmark suffix. The corpus is not shuffled unless the benchmark is larger than one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shoptide.llm.documents import (
    join_lookup,
    document_key,
    apply_text_udf,
    valid_text,
    with_struct_fields,
)
from shoptide.llm.suffix_array import SEPARATOR, SuffixArray
from shoptide.llm.texts import (
    CHARACTER_START,
    Spans,
    TextBatch,
    byte_class,
    build_list_array,
    records,
    expand_counts,
)
from shoptide.workspace import materialize, unique_name

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_WORD_BYTE_CLASS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHARD_BYTES = 4 << 20
_ITEM_BUCKETS = 1 << 16
_MATCHES_SCHEMA = "array<struct<first_word:bigint,length:bigint,start:bigint,end:bigint,item_id:string,item_word:bigint>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's word count (``n_words``), exact benchmark ``matches`` and matched word count (``n_hit``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match is at least
    ``window`` consecutive words of an item, or all of a shorter item, and can't be extended at either end. It has
    ``first_word`` and ``length`` in words, ``start`` and ``end`` in code points, ``item_id`` as a string, and
    ``item_word``, its word offset within the item. All positions are zero-based.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items without words never match, duplicate items count once,
    and null IDs are reported as null. The benchmark is sent to the tasks in blocks of up to roughly
    ``block_bytes``, and each block requires one scan of the corpus.
    """
    search_col = unique_name("search")
    matches = col(search_col)["matches"]
    result = col(search_col).withField("n_hit", _count_covered_words(matches))
    return with_struct_fields(
        _with_benchmark_matches(docs, benchmark, window, block_bytes, search_col),
        result,
    ).drop(search_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows where ``find_overlaps`` finds no match, unchanged. Rows with null or empty text are kept."""
    search_col = unique_name("search")
    return (
        _with_benchmark_matches(docs, benchmark, window, block_bytes, search_col)
        .filter(size(col(search_col)["matches"]) == 0)
        .drop(search_col)
    )


class _BenchmarkIndex:
    """Benchmark items encoded as word IDs, reusable across shard searches."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TextBatch(pc.ascii_lower(items["text"].combine_chunks())).words(
            _WORD_BYTE_CLASS
        )
        encoded = words.strings().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.words, self.item_starts = _concat_with_separators(
            encoded.indices.to_numpy(), words
        )
        widths = np.clip(words.counts(), 1, window)
        item_idx, offsets = expand_counts(words.counts() - widths + 1)
        self.suffixes = self.item_starts[item_idx] + offsets
        self.widths = widths[item_idx]

    def search(self, shard: pa.Array) -> pa.Array:
        """Find benchmark matches in a shard. Out-of-vocabulary words can't match, so they are encoded as separators."""
        texts = TextBatch(pc.ascii_lower(shard))
        words = texts.words(_WORD_BYTE_CLASS)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(SEPARATOR)
            .to_numpy()
        )
        sequence, doc_starts = _concat_with_separators(word_ids, words)
        raw_matches = SuffixArray(sequence).maximal_matches(
            self.words, self.suffixes, self.widths
        )
        shard_pos, benchmark_pos, lengths = raw_matches[:, np.argsort(raw_matches[0])]

        doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
        item_idx = np.searchsorted(self.item_starts, benchmark_pos, "right") - 1
        byte_offsets = np.stack(
            [
                texts.offsets[doc_idx],
                words.starts[shard_pos - doc_idx],
                words.ends[shard_pos - doc_idx + lengths - 1],
            ]
        )
        doc_offsets, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(~texts.mask(CHARACTER_START)), byte_offsets
        )
        matches = records(
            first_word=shard_pos - doc_starts[doc_idx],
            length=lengths,
            start=starts - doc_offsets,
            end=ends - doc_offsets,
            item_id=self.item_ids.take(item_idx),
            item_word=benchmark_pos - self.item_starts[item_idx],
        )
        return records(
            n_words=words.counts(),
            matches=build_list_array(matches, doc_idx, len(shard)),
        )


def _concat_with_separators(
    word_ids: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text's word IDs, and return the sequence and each text's start offset in it."""
    return np.insert(word_ids, words.bounds[1:], SEPARATOR), words.bounds[
        :-1
    ] + np.arange(len(words.bounds) - 1)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    output_col: str,
) -> DataFrame:
    """Add a struct column containing ``n_words`` and the sorted ``matches``.

    The first benchmark block is searched inline. Matches for the remaining blocks are materialized and joined back.
    """

    def search_block(block: DataFrame) -> Column:
        return apply_text_udf(
            _BenchmarkIndex(block.toArrow(), window).search,
            f"n_words bigint, matches {_MATCHES_SCHEMA}",
            _SHARD_BYTES,
        )

    def materialize_matches(block: DataFrame) -> DataFrame:
        return materialize(
            docs.select(
                document_key(), explode(search_block(block)["matches"]).alias("match")
            )
        )

    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    extra_matches_col = unique_name("more")
    matches = col(output_col)["matches"]
    result = docs
    if remaining_blocks:
        extra_matches = materialize_matches(remaining_blocks[0])
        for block in remaining_blocks[1:]:
            extra_matches = extra_matches.union(materialize_matches(block))
        matches_by_doc = materialize(
            extra_matches.groupBy("doc").agg(collect_set("match").alias("matches"))
        )
        result = join_lookup(docs, document_key(), matches_by_doc, extra_matches_col)
        matches = concat(
            matches,
            coalesce(col(extra_matches_col)["matches"], array().cast(_MATCHES_SCHEMA)),
        )
    result = result.withColumn(output_col, search_block(first_block))
    return result.withColumn(
        output_col, col(output_col).withField("matches", sort_array(matches))
    ).drop(extra_matches_col)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Bucket the items by hash and pack whole buckets into blocks by size. Always yields at least one block."""
    items = benchmark.select(col("item_id").cast("string"), valid_text()).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    bucket_sizes = (
        items.groupBy(bucket)
        .agg(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
        .collect()
    )
    start_bucket, current_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(bucket_sizes):
        if current_bytes and current_bytes + bucket_bytes > block_bytes:
            yield items.filter(bucket.between(start_bucket, bucket_id - 1))
            start_bucket, current_bytes = bucket_id, 0
        current_bytes += bucket_bytes
    yield items.filter(bucket >= start_bucket)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by ``first_word``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(match["first_word"] + match["length"], acc["end"])
        new_words = end - greatest(match["first_word"], acc["end"])
        return struct((acc["covered"] + new_words).alias("covered"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("covered"), zero.alias("end")), merge_match
    )["covered"]
