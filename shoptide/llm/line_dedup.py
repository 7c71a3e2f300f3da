"""Deduplicate blocks of lines across documents by pairwise alignment, keeping the earliest occurrence.

Each document is paired with the earliest documents containing its lines and its *runs*: the shortest sequences of
consecutive lines that qualify as a block, starting or ending at each line. Every block is a union of runs, so none is
missed, while the pair count stays linear in the line count. Only hashes are grouped and aligned; text is joined once.
"""

import bisect
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.llm.documents import join_lookup, document_key, doc_id_from_key
from shoptide.llm.patience import align
from shoptide.llm.scratch import Scratch
from shoptide.workspace import materialize, unique_name

_TRIM_CHARS = " \t\v\f\r"
_BLOCKS_SCHEMA = "array<struct<first_line:int,last_line:int,kept_in:bigint>>"

Line = dict[str, int]
Run = dict[str, int]


def remove_repeated_blocks(
    docs: DataFrame, min_block_chars: int = 100, rare_documents: int = 50
) -> DataFrame:
    """Remove blocks of lines from each ``text`` that also appear in an earlier document.

    Adds ``n_removed_lines`` and ``removed_blocks``. Each block has ``first_line`` and ``last_line`` (zero-based,
    inclusive) and ``kept_in``, the ID of the earlier document. Blocks matching different documents may overlap.

    Lines are split on line feeds and trimmed before comparison. Blank lines are ignored during alignment and removed
    with any enclosing block. A block needs at least ``min_block_chars`` characters, which preserves common phrases.
    A shorter block also qualifies if it covers every non-blank line of the later document.

    A line is rare if it appears in at most ``rare_documents`` documents. One rare line triggers alignment with the
    earliest document containing it; more frequent lines do so once their combined length reaches the block minimum.
    This only affects which documents ``kept_in`` reports besides the earliest document for each run. A duplicate
    block is removed regardless of its position, its frequency, or where its individual lines first appeared.

    Documents are ordered by ID, nulls last, with ties broken by text hash. Rows with the same ID and text are treated
    as one document and get the same result. Null text stays null, and a full duplicate becomes empty apart from any
    leading or trailing blank lines.
    """
    with Scratch(docs.sparkSession, "line_dedup") as scratch:
        shared_lines = _find_shared_lines(docs, scratch)
        sorted_lines = sort_array(
            collect_list(struct("rank", "line", "hash", "chars", "is_last"))
        )
        lines_by_doc = scratch.store(
            shared_lines.groupBy("doc").agg(sorted_lines.alias("lines"))
        )
        line_overlaps = (
            shared_lines.filter(col("doc") != col("earlier"))
            .groupBy("doc", "earlier")
            .agg(
                (
                    (F.min("holders") <= rare_documents)
                    | (F.sum("chars") >= min_block_chars)
                ).alias("overlaps")
            )
        )
        runs = _find_repeated_runs(lines_by_doc, min_block_chars, scratch)
        candidates = scratch.store(
            line_overlaps.filter("overlaps")
            .join(runs, ["doc", "earlier"], "full")
            .drop("overlaps")
        )
        candidates_with_lines = candidates.join(lines_by_doc, "doc")
        pairs = candidates_with_lines.join(
            lines_by_doc.toDF("earlier", "earlier_lines"), "earlier"
        )
        blocks = pairs.select(
            "doc",
            doc_id_from_key("earlier").alias("kept_in"),
            inline(_find_aligned_blocks(min_block_chars)),
        )
        sorted_blocks = sort_array(
            collect_set(struct("first_line", "last_line", "kept_in"))
        ).alias("blocks")
        deletions = materialize(blocks.groupBy("doc").agg(sorted_blocks))
    return _apply_deletions(docs, deletions)


def _find_shared_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each occurrence of a line shared across documents, with its document count and first one, ``earlier``.

    ``line`` indexes all lines, ``rank`` indexes non-blank lines, and ``is_last`` flags the last non-blank line.
    """

    def build_line_struct(content: Column, index: Column) -> Column:
        return struct(
            index.alias("line"),
            xxhash64(content).alias("hash"),
            F.length(content).alias("chars"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    non_blank_lines = F.filter(
        transform(trimmed_lines, build_line_struct), lambda line: line["chars"] > 0
    )
    hashed = scratch.store(
        docs.select(document_key(), non_blank_lines.alias("lines")).dropDuplicates(
            ["doc"]
        )
    )

    doc_line_hashes = hashed.select(
        "doc", explode(array_distinct("lines.hash")).alias("hash")
    )
    line_stats = doc_line_hashes.groupBy("hash").agg(
        F.min("doc").alias("earlier"), count("*").alias("holders")
    )
    repeated = scratch.store(line_stats.filter(col("holders") > 1))
    ranked = hashed.select(
        "doc",
        array_size("lines").alias("filled"),
        posexplode("lines").alias("rank", "use"),
    )
    occurrences = ranked.select(
        "doc", "rank", "use.*", (col("rank") == col("filled") - 1).alias("is_last")
    )
    return scratch.store(occurrences.join(repeated, "hash"))


def _find_repeated_runs(
    lines_by_doc: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Group each document's duplicate ``runs`` by ``earlier``, the first document containing them.

    A run spans ``length`` lines, starting at index ``here`` in this document's shared lines and ``there`` in the other's.
    """
    run_type = pa.list_(
        pa.struct(
            [("here", pa.int32()), ("length", pa.int32()), ("is_block", pa.bool_())]
        )
    )

    @arrow_udf("array<struct<here:int,length:int,is_block:boolean>>")
    def extract_runs(line_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                sorted(set(_iter_candidate_runs(lines.as_py(), min_chars)))
                for lines in line_lists
            ],
            run_type,
        )

    def with_hash(run: Column) -> Column:
        return run.withField(
            "hash", xxhash64(F.slice("lines", run["here"] + 1, run["length"])["hash"])
        )

    runs_by_doc = lines_by_doc.withColumn("runs", extract_runs("lines"))
    runs = scratch.store(
        runs_by_doc.select("doc", inline(transform("runs", with_hash)))
    )
    first_occurrence = F.min(
        struct(col("doc").alias("earlier"), col("here").alias("there"))
    )
    earliest_runs = scratch.store(
        runs.groupBy("hash")
        .agg(first_occurrence.alias("first"))
        .select("hash", "first.*")
    )
    duplicate_runs = (
        runs.filter("is_block")
        .join(earliest_runs, "hash")
        .filter(col("doc") != col("earlier"))
    )
    return duplicate_runs.groupBy("doc", "earlier").agg(
        sort_array(collect_list(struct("here", "length", "there"))).alias("runs")
    )


def _iter_candidate_runs(
    shared_lines: list[Line], min_chars: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, length, is_block)`` for the shortest blocks starting and ending at each line.

    Shorter runs (fewer than ``min_chars`` per line) are also yielded, since any could match an entire later document.
    ``is_block`` indicates whether the run qualifies as a block in this document.
    """
    for _, group in itertools.groupby(
        enumerate(shared_lines), lambda entry: entry[1]["rank"] - entry[0]
    ):
        positions, lines = zip(*group)
        char_offsets = [0, *itertools.accumulate(line["chars"] for line in lines)]
        is_whole_text = lines[0]["rank"] == 0 and lines[-1]["is_last"]
        for index, position in enumerate(positions):
            end = bisect.bisect_left(
                char_offsets, char_offsets[index] + min_chars, lo=index + 1
            )
            start = (
                bisect.bisect_right(
                    char_offsets, char_offsets[index + 1] - min_chars, hi=index + 1
                )
                - 1
            )
            for length in range(1, end - index):
                yield position, length, is_whole_text and length == len(lines)
            if end <= len(lines):
                yield position, end - index, True
            if start >= 0:
                yield positions[start], index + 1 - start, True


def _find_aligned_blocks(min_chars: int) -> Column:
    block_type = pa.list_(
        pa.struct([("first_line", pa.int32()), ("last_line", pa.int32())])
    )

    def find_pair_blocks(
        later: list[Line], earlier: list[Line], runs: list[Run] | None
    ) -> list[tuple[int, int]]:
        aligned = list(_find_common_blocks(later, earlier, min_chars))
        return [*aligned, *_find_unaligned_blocks(later, earlier, runs or [], aligned)]

    @arrow_udf("array<struct<first_line:int,last_line:int>>")
    def find_blocks_udf(later: pa.Array, earlier: pa.Array, runs: pa.Array) -> pa.Array:
        blocks = [
            find_pair_blocks(*(value.as_py() for value in pair))
            for pair in zip(later, earlier, runs)
        ]
        return pa.array(blocks, block_type)

    return find_blocks_udf("lines", "earlier_lines", "runs")


def _find_common_blocks(
    later: list[Line], earlier: list[Line], min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield (first line, last line) of aligned blocks reaching ``min_chars``. Realign the rest to find moved blocks."""
    (lines, left), (_, right) = _insert_gap_sentinels(later), _insert_gap_sentinels(
        earlier
    )
    found = True
    while found:
        found = False
        matches = enumerate(align(left, right))
        for _, run in itertools.groupby(
            matches, lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0])
        ):
            block = [pair for _, pair in run]
            if sum(lines[left_idx]["chars"] for left_idx, _ in block) >= min_chars:
                yield lines[block[0][0]]["line"], lines[block[-1][0]]["line"]
                found = True
                for left_idx, right_idx in block:
                    left[left_idx], right[right_idx] = object(), object()


def _find_unaligned_blocks(
    later: list[Line],
    earlier: list[Line],
    runs: list[Run],
    aligned: list[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Extend runs missed by alignment into blocks. Alignment uses each line once, and its anchors may cross a block."""

    def can_extend(later_idx: int, earlier_idx: int, step: int) -> bool:
        return (
            all(
                0 <= idx + step < len(lines)
                and lines[idx + step]["rank"] == lines[idx]["rank"] + step
                for lines, idx in ((later, later_idx), (earlier, earlier_idx))
            )
            and later[later_idx + step]["hash"] == earlier[earlier_idx + step]["hash"]
        )

    removed_lines = {line for first, last in aligned for line in range(first, last + 1)}
    for run in runs:
        first, last, offset = (
            run["here"],
            run["here"] + run["length"] - 1,
            run["there"] - run["here"],
        )
        if removed_lines.issuperset(
            range(later[first]["line"], later[last]["line"] + 1)
        ):
            continue
        while can_extend(first, first + offset, -1):
            first -= 1
        while can_extend(last, last + offset, 1):
            last += 1
        removed_lines.update(range(later[first]["line"], later[last]["line"] + 1))
        yield later[first]["line"], later[last]["line"]


def _insert_gap_sentinels(
    shared_lines: list[Line],
) -> tuple[list[Line | None], list[object]]:
    """Return shared lines and their hashes, with a never-matching sentinel for each gap of unshared lines."""
    lines: list[Line | None] = []
    for previous, line in zip([None, *shared_lines], shared_lines):
        lines += (
            [None, line] if previous and line["rank"] > previous["rank"] + 1 else [line]
        )
    return lines, [line["hash"] if line else object() for line in lines]


def _apply_deletions(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    deletion_col = unique_name("deletion")
    retained_col = unique_name("kept")
    blocks = col(deletion_col)["blocks"]

    def should_keep(_: Column, index: Column) -> Column:
        return ~exists(
            blocks, lambda block: index.between(block["first_line"], block["last_line"])
        )

    lines = when(blocks.isNotNull(), split("text", "\n"))
    output_cols = {
        "text": coalesce(array_join(retained_col, "\n"), "text"),
        "n_removed_lines": zeroifnull(
            array_size(lines) - array_size(retained_col)
        ).cast("bigint"),
        "removed_blocks": coalesce(blocks, array().cast(_BLOCKS_SCHEMA)),
    }
    joined = join_lookup(docs, document_key(), deletions, deletion_col).withColumn(
        retained_col, F.filter(lines, should_keep)
    )
    return joined.withColumns(output_cols).drop(deletion_col, retained_col)
