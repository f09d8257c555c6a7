"""Tokenise texts into lowercase words and character n-grams, for models that use both."""

from dataclasses import dataclass
from functools import cache
from sys import maxunicode
from unicodedata import category

import numpy as np
import pyarrow as pa

from tollbook.llm.arrays import as_strings, hash_uint64, compute_row_offsets

_TRIGRAM_BITS = 13
TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS

# Longer runs of letters, as in scripts without spaces, are split into several words.
_MAX_WORD_LENGTH = 24
# Symbols that replace letters in obfuscated words.
_LETTER_SUBSTITUTES = "$*@"
_CODE_POINT_BITS = 21
# Higher Unicode planes contain no letters, marks or digits used in words.
_MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class Spelling:
    """The words (runs of letters, marks and digits) of a batch of texts, stored as flat arrays.

    Attributes:
        text: All texts, lowercased and joined by spaces.
        starts: The start offset of each word in `text`.
        lengths: The length of each word in characters.
        rows: The index of the text that each word belongs to.
        offsets: The index of each text's first word, followed by the total word count.
        hashes: A signed 64-bit hash of each word.
        trigrams: For each character of each word, the hash bucket (below `TRIGRAM_BUCKETS`) of the
            trigram centred on it.
        fragments: For each character of each word, a signed 64-bit hash of the three consecutive
            trigrams starting with its own, or 0 if they would run past the end of the word.
    """

    text: str
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    trigrams: np.ndarray
    fragments: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelling":
        """Split texts into words and hash their character n-grams."""
        lowered = [text.lower() for text in as_strings(texts)]
        text = " ".join(["", *lowered, "", ""])
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        in_word = _word_character_table()[code_points]
        run_starts, run_ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        runs, chunks = _enumerate_group_members(
            -((run_starts - run_ends) // _MAX_WORD_LENGTH)
        )
        starts = run_starts[runs] + chunks * _MAX_WORD_LENGTH
        lengths = np.minimum(run_ends[runs] - starts, _MAX_WORD_LENGTH)
        rows = np.searchsorted(np.cumsum([len(text) + 1 for text in lowered]), starts)

        letters = (code_points * in_word).astype(np.uint64)
        prefixes = (
            letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
        ) << _CODE_POINT_BITS
        trigram_hashes = hash_uint64((prefixes | letters[2:])[in_word[1:-1]])
        last_indices = lengths.cumsum() - 1
        hashes = np.diff(
            trigram_hashes.cumsum().view(np.int64)[last_indices], prepend=0
        )
        trigrams = (trigram_hashes >> 64 - _TRIGRAM_BITS).view(np.int64)
        fragments = (3 * trigram_hashes + np.roll(trigram_hashes, -2)).view(np.int64)
        fragments[last_indices] = fragments[last_indices - 1] = 0
        offsets = compute_row_offsets(rows, len(texts))
        return cls(text, starts, lengths, rows, offsets, hashes, trigrams, fragments)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the per-character values in each word."""
        return np.maximum.reduceat(values, self.lengths.cumsum() - self.lengths)

    def summed(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the trigram embeddings of each word."""
        sums = np.empty((len(self.lengths), embeddings.shape[1]), embeddings.dtype)
        first_indices = self.lengths.cumsum() - self.lengths
        for length in np.flatnonzero(np.bincount(self.lengths)):
            word_indices = np.flatnonzero(self.lengths == length)
            trigrams = self.trigrams[
                first_indices[word_indices] + np.arange(length)[:, None]
            ]
            sums[word_indices] = embeddings.take(trigrams, axis=0).sum(axis=0)
        return sums

    def scales(self) -> np.ndarray:
        """Return a column vector of factors that normalise embedding sums for word length."""
        return 1 / np.sqrt(self.lengths, dtype=np.float32)[:, None]

    def windows(self, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's text index and its column of word indices, padded with -1.

        Windows start every `stride` words until one reaches the end of the text. A text with no
        words gets a single window of padding.
        """
        excess_words = np.maximum(np.diff(self.offsets) - length, 0)
        rows, window_indices = _enumerate_group_members(1 - (-excess_words // stride))
        word_indices = (
            self.offsets[rows] + window_indices * stride + np.arange(length)[:, None]
        )
        return rows, np.where(word_indices < self.offsets[rows + 1], word_indices, -1)

    def quote(self, windows: np.ndarray) -> pa.Array:
        """Return the words of each window, joined by spaces."""
        ends = self.starts + self.lengths

        def join_words(indices: np.ndarray) -> str:
            spans = zip(self.starts[indices].tolist(), ends[indices].tolist())
            return " ".join([self.text[start:end] for start, end in spans])

        return pa.array(
            [join_words(indices[indices >= 0]) for indices in windows.T], pa.string()
        )


def _enumerate_group_members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each member's group index and 0-based position in the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (counts.cumsum() - counts)[groups]


@cache
def _word_character_table() -> np.ndarray:
    table = np.zeros(maxunicode + 1, bool)
    table[:_MAX_LETTER_CODE_POINT] = [
        category(chr(code))[0] in "LMN" for code in range(_MAX_LETTER_CODE_POINT)
    ]
    table[[*map(ord, _LETTER_SUBSTITUTES)]] = True
    return table
