"""Shingle set sketches: circulant MinHash to find candidate pairs, parity bitmaps to prune them.

Circulant MinHash (Li and Li: C-MinHash, 2022) needs only two permutations for any signature
length. The first randomizes the set's elements. Coordinate k is the set's minimum under the second,
circularly shifted by k, so a shingle's values for all coordinates form one contiguous slice of it.
"""

import math
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from tollbook.llm.arrays import Words, distinct, hash_ngrams, hash_uint64, struct_array

SKETCH_SCHEMA = "n_shingles long, set_hash binary, buckets array<long>, parity binary"

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024
_SET_CACHE_SIZE = 16
_MIN_PARITY_BITS = 512
_MAX_PARITY_BITS = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH banding parameters for near-duplicate matching.

    A text is represented by its set of shingles of `shingle_words` words, with A-Z lowercased. A
    text with fewer words has a single shingle containing all of them.

    Attributes:
        percent: Minimum Jaccard similarity for a match, in percent.
        band_rows: Number of signature coordinates per band.
        miss_probability: Maximum probability that a pair exactly at the threshold shares no band.
            Determines the number of bands.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, a probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        collision_probability = (self.percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, set hash, LSH bucket per band and parity bitmap."""
        shingle_sets = self._hashed_sets(texts)
        signatures = np.array(
            [
                signature(shingles, self.bands * self.band_rows)
                for shingles in shingle_sets
            ]
        )
        offset_signatures = (
            signatures
            + np.arange(signatures.shape[1], dtype=np.uint64) * _UNIVERSE_SIZE
        )
        buckets = hash_ngrams(
            hash_uint64(offset_signatures).reshape(-1, self.band_rows), self.band_rows
        )
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.bands
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            set_hash=pa.array([xxh3_128_digest(shingles) for shingles in shingle_sets]),
            buckets=pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
            parity=pa.array(
                [_build_parity_bitmap(shingles) for shingles in shingle_sets]
            ),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        shingle_sets = self._hashed_sets(texts)
        offsets = np.cumsum([0, *map(len, shingle_sets)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    def connect(
        self, members: pa.Table, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        """Match left members to right members and return each one's minimum connected `label`.

        A pair is verified on the exact shingle sets of its `text` values, but only if it passes
        the `n_shingles` and `parity` filters and is not already connected.
        """
        labels = members["label"].to_numpy().copy()
        texts = members["text"].cast(pa.large_binary())
        sizes = members["n_shingles"].to_numpy()
        left_rows = np.flatnonzero(left_mask)
        bounds = jaccard_upper_bounds(sizes, members["parity"].to_pylist(), left_rows)
        get_shingles = lru_cache(_SET_CACHE_SIZE)(
            lambda idx: self._word_set(texts[idx].as_py())
        )
        is_pending = right_mask.copy()
        for row, is_candidate in zip(left_rows.tolist(), bounds >= self.percent / 100):
            is_pending[row] = False
            for other in np.flatnonzero(
                is_candidate & is_pending & (labels != labels[row])
            ).tolist():
                min_label, max_label = sorted((labels[row], labels[other]))
                if min_label != max_label and self._links(
                    get_shingles(row), get_shingles(other)
                ):
                    labels[labels == max_label] = min_label
        return labels

    def _links(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return (
            100 * intersection_size
            >= self.percent * (len(left) + len(right) - intersection_size)
            > 0
        )

    def _word_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(hashes[start:end], max(1, end - start))
            )
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            )
        ]


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the circulant MinHash signature of a set of 64-bit hashes."""
    initial_permutation, shifted_values = _permutations(length)
    positions = initial_permutation[shingles % _UNIVERSE_SIZE]
    minima = np.full(length, _UNIVERSE_SIZE, np.uint32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            shifted_values[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
            out=minima,
        )
    return minima


def jaccard_upper_bounds(
    sizes: np.ndarray, bitmaps: list[bytes], query_rows: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the Jaccard similarity of each set in `query_rows` to every set.

    A parity bit differs between two sets only if a shingle that hashes to it is in exactly one of
    them. The Hamming distance therefore never exceeds the size of the symmetric difference (Sandes,
    Teodoro and Melo: Bitmap filter, 2020).
    """
    bounds = np.empty((len(query_rows), len(sizes)))
    widths = np.array([len(bitmap) for bitmap in bitmaps]) // 8
    for width in np.unique(widths[query_rows]):
        # Compare each pair at the narrower bitmap's width by XOR-folding the wider one.
        for common_width in np.unique(widths.clip(max=width)):
            other_rows = np.flatnonzero(widths.clip(max=width) == common_width)
            other_bitmaps = np.array(
                [
                    _fold_parity_bitmap(bitmaps[other], common_width)
                    for other in other_rows
                ]
            )
            for query_idx in np.flatnonzero(widths[query_rows] == width):
                row = query_rows[query_idx]
                distances = np.bitwise_count(
                    other_bitmaps ^ _fold_parity_bitmap(bitmaps[row], common_width)
                ).sum(axis=1)
                total_sizes = sizes[row] + sizes[other_rows]
                distances = np.maximum(
                    distances.astype(np.int64), abs(sizes[row] - sizes[other_rows])
                )
                bounds[query_idx, other_rows] = (total_sizes - distances) / (
                    total_sizes + distances
                )
    return bounds


@cache
def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and, per position, the second's values under every shift."""
    indices = np.arange(2 * _UNIVERSE_SIZE, dtype=np.uint64).reshape(2, _UNIVERSE_SIZE)
    initial, circulant = np.argsort(hash_uint64(indices)).astype(np.uint32)
    return initial, sliding_window_view(
        np.concatenate([circulant, circulant[:length]]), length
    )


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of 2-4 bits per shingle, each set if an odd number of shingles hash to it."""
    num_bits = min(
        max(_MIN_PARITY_BITS, 2 << len(shingles).bit_length()), _MAX_PARITY_BITS
    )
    counts = np.bincount(
        ((shingles >> 32) % num_bits).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts & 1).tobytes()


def _fold_parity_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
