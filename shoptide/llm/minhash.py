"""Word shingling and circulant MinHash signatures (C-MinHash; Li and Li, 2022)."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.texts import TextBatch, hash_columns, build_list_array, records

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of length ``bands * rows`` using only two permutations.

    The first permutation randomizes a set's positions in the universe. Signature value ``k`` is the set's minimum
    under the second, circularly shifted by ``k``. Two sets with Jaccard similarity ``s`` share no LSH band with
    probability ``(1 - s ** rows) ** bands``, about 3e-8 at 0.75 with the default settings.
    """

    shingle_words: int = 5
    bands: int = 64
    rows: int = 5
    seed: int = 0

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a sorted list of 64-bit hashes."""
        shingle_sets = self._sets(texts)
        text_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        return build_list_array(
            np.concatenate(shingle_sets).view(np.int64), text_indices, len(shingle_sets)
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, a ``digest`` identifying its shingle set, and one LSH bucket per band."""
        shingle_sets = self._sets(texts)
        banded = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.int64
        ).reshape(-1, self.rows)
        text_indices, band_ids = np.divmod(np.arange(len(banded)), self.bands)
        return records(
            n_shingles=pa.array([len(shingles) for shingles in shingle_sets]),
            digest=pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            buckets=build_list_array(
                hash_columns(band_ids, *banded.T).view(np.int64),
                text_indices,
                len(shingle_sets),
            ),
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permutation, shifts = self._permutations
        positions = permutation[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = np.full(shifts.shape[1], len(permutation), np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Both permutations, the second as sliding windows so one contiguous read gets all shifts of an element."""
        rng = np.random.RandomState(self.seed)
        num_hashes = self.bands * self.rows
        first, second = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        return first, np.lib.stride_tricks.sliding_window_view(
            np.append(second, second[:num_hashes]), num_hashes
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        text_indices, _, hashes = (
            TextBatch(pc.ascii_lower(texts))
            .words()
            .window_hashes(self.shingle_words, keep_short=True)
        )
        sorted_shingles = map(
            np.sort,
            np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
        )
        return [
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            for shingles in sorted_shingles
        ]
