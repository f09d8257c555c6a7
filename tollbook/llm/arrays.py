"""Texts as flat arrays of words and hashes, for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 1 << 20

# Constants of the SplitMix64 generator: its increment and the multipliers of its finaliser.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of some texts, one text after the other.

    Attributes:
        vocabulary: The distinct words.
        codes: The place in the vocabulary of each word.
        rows: The text to which each word belongs.
        offsets: Where the words of each text begin, and where those of the last end.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at ASCII whitespace."""
        lists = pc.ascii_split_whitespace(texts)
        parts = pc.list_flatten(lists)
        is_word = pc.greater(pc.binary_length(parts), 0)
        encoded = parts.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            compute_row_offsets(rows, len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every task."""
        distinct = np.fromiter(
            map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )
        return distinct[self.codes]

    def starts(self, length: int) -> np.ndarray:
        """The places at which a run of this many words begins that lies within one text."""
        last = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(last)] == last)


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices, each of about a megabyte plus at most one long text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // _SLICE_BYTES)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a Python string, with the replacement character for broken bytes."""
    return [raw.decode(errors="replace") for raw in as_bytes(texts)]


def compute_row_offsets(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of `count` rows begins in a sorted array of row numbers, and where all end."""
    return np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values. Different values never get the same hash."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` values along the last axis, by the place where it begins."""
    count = max(0, hashes.shape[-1] - length + 1)
    combined = np.full((*hashes.shape[:-1], count), length, np.uint64)
    for shift in range(length):
        combined *= _GOLDEN_RATIO
        combined += hashes[..., shift : shift + count]
    return hash_uint64(combined)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
