"""Vectorized tokenization and hashing of text batches by word, line or character."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_CACHE_CHUNK_SIZE = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values matching a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")


@dataclass(frozen=True)
class Spans:
    """Text spans stored as byte ranges of ``data``. Text ``i`` has spans ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_spans = np.flatnonzero(self.ends - self.starts > 8)
        long_span_idx, chunk_idx = expand_counts(
            (self.ends[long_spans] - self.starts[long_spans] - 1) // 8
        )
        span_idx = long_spans[long_span_idx]
        np.add.at(
            hashes,
            span_idx,
            hash_chunks(
                self.starts[span_idx] + 8 * (chunk_idx + 1), self.ends[span_idx]
            ),
        )
        return hashes

    def window_hashes(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first span index and hash of each sliding window of ``width`` spans.

        With ``keep_short``, a text with at least one span but fewer than ``width`` produces a single window.
        """
        counts = self.counts()
        span_hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        text_idx, offsets = expand_counts(
            np.maximum(counts - width + 1, keep_short & (counts > 0))
        )
        window_starts = self.bounds[text_idx] + offsets
        short_windows = np.flatnonzero(counts[text_idx] < width)
        hashes = span_hashes[window_starts]
        for step in range(1, width):
            next_hashes = span_hashes[step:][window_starts]
            next_hashes[short_windows[counts[text_idx[short_windows]] <= step]] = 0
            hashes = hashes * _GOLDEN + next_hashes
        return text_idx, window_starts, mix64(hashes)


class TextBatch:
    """A batch of texts as UTF-8 bytes, each followed by a line feed. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array) -> None:
        terminated = add_prefix_and_suffix(column, "", "\n")
        self.offsets = np.frombuffer(
            terminated.buffers()[1], np.int64, len(terminated) + 1
        )
        self.data = terminated.buffers()[2][: self.offsets[-1]].to_pybytes()

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes of a ``byte_class`` in each text, including its trailing line feed."""
        return np.add.reduceat(self.mask(byte_table), self.offsets[:-1], dtype=np.int64)

    def letter_mask(self) -> np.ndarray:
        """Return a boolean mask of the bytes that encode Unicode letters and combining marks."""
        raw = np.frombuffer(self.data, np.uint8)
        mask = self.mask(_ASCII_LETTER).copy()
        non_ascii = np.flatnonzero(raw >= 0x80)
        unique_points, inverse = np.unique(
            code_points(raw[non_ascii].tobytes()), return_inverse=True
        )
        is_letter = np.array(
            [unicodedata.category(chr(point))[0] in "LM" for point in unique_points],
            bool,
        )
        mask[non_ascii] = is_letter[inverse][np.cumsum(raw[non_ascii] >= 0xC0) - 1]
        return mask

    def runs(self, mask: np.ndarray) -> Spans:
        """Return a span for each maximal run of true values in ``mask``, which must be false at line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def words(self, byte_table: bytes = NON_SPACE) -> Spans:
        return self.runs(self.mask(byte_table))

    def lines(self) -> Spans:
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def characters(self) -> Spans:
        char_starts = np.flatnonzero(self.mask(CHARACTER_START))
        content_idx = np.flatnonzero(~np.isin(char_starts, self.offsets[1:] - 1))
        return self._spans(char_starts[content_idx], char_starts[content_idx + 1])

    def whole(self) -> Spans:
        return self._spans(self.offsets[:-1], self.offsets[1:] - 1)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def slice_by_bytes(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``target_bytes`` bytes. Values are never split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def add_prefix_and_suffix(column: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(text, pa.large_string()) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        prefix, column.cast(pa.large_string()).fill_null(""), suffix, separator
    )


def code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a row-wise hash of the given 64-bit integer columns."""
    hashes = np.full(len(columns[0]), _GOLDEN + np.uint64(seed))
    for chunk in iter_cache_slices(len(hashes)):
        for column in columns:
            hashes[chunk] = mix64(hashes[chunk] + column[chunk].view(np.uint64))
    return hashes


def iter_cache_slices(length: int) -> Iterator[slice]:
    """Yield array slices small enough for intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + _CACHE_CHUNK_SIZE)
        for start in range(0, length, _CACHE_CHUNK_SIZE)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two parallel arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def build_list_array(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, length: int
) -> pa.Array:
    """Group ``values`` into ``length`` lists by ``row_idx``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(length + 1)).astype(np.int32),
        pa.array(values),
    )


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
