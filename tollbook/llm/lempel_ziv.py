"""Task-level routines for relative Lempel-Ziv parsing: text segmentation and block factorization."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tollbook.llm.arrays import (
    Words,
    hash_ngrams,
    hash_uint64,
    compute_row_offsets,
    find_run_starts,
    struct_array,
)

PIECES_SCHEMA = "array<struct<anchor: long, start: int, length: int, occurrences: int>>"
FACTORS_SCHEMA = "doc_id long, start int, length int"

_POSITION_BITS = 32


def cut_pieces(texts: pa.Array, window: int, anchor_words: int) -> pa.ListArray:
    """Split each text into overlapping pieces of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its n-grams of `anchor_words` words. It
    depends only on the window's content, and adjacent windows often share it. `start` and `length`
    are measured in words; `occurrences` is the number of times the anchor appears in the piece.
    """
    words = Words.of(texts)
    ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
    packed_keys = ngram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    starts = words.starts(window)
    anchor_positions = _sliding_minimum(packed_keys, window - anchor_words + 1)[
        starts
    ].astype(np.uint32)
    anchors = ngram_hashes[anchor_positions]
    rows = words.rows[starts]

    is_piece_start = np.zeros(len(starts), bool)
    is_piece_start[find_run_starts(anchors)] = is_piece_start[find_run_starts(rows)] = (
        True
    )
    piece_starts = np.flatnonzero(is_piece_start)
    bounds = np.append(piece_starts, len(starts))
    pieces = struct_array(
        anchor=anchors[piece_starts].view(np.int64),
        start=(starts[piece_starts] - words.offsets[rows[piece_starts]]).astype(
            np.int32
        ),
        length=(np.diff(bounds) + window - 1).astype(np.int32),
        occurrences=np.diff(
            np.searchsorted(find_run_starts(anchor_positions), bounds)
        ).astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        compute_row_offsets(rows[piece_starts], len(texts)), pieces
    )


def first_starts(texts: pa.Array, window: int) -> pa.ListArray:
    """Return the first offset of each distinct window per text. Repetitive texts have few."""
    words = Words.of(texts)
    starts = words.starts(window)
    keys = hash_ngrams(words.hashes(), window)[starts] ^ hash_uint64(
        words.rows[starts].astype(np.uint64)
    )
    first_positions = np.sort(starts[np.unique(keys, return_index=True)[1]])
    rows = words.rows[first_positions]
    relative_starts = (first_positions - words.offsets[rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        compute_row_offsets(rows, len(texts)), relative_starts
    )


def factorize_block(block: pa.Table, window: int) -> pa.Table:
    """Parse each piece against the preceding text and return factors of at least `window` words.

    The reference is the block's pieces (`doc_id`, `start`, `text`) concatenated in corpus order.
    """
    block = block.group_by(["doc_id", "start"], use_threads=False).aggregate(
        [("text", "max")]
    )
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    reference = Words.of(block["text_max"].combine_chunks())
    positions, lengths = (
        np.array(list(_find_long_factors(reference, window)), np.int32).reshape(-1, 2).T
    )
    piece_indices = reference.rows[positions]
    starts = (
        block["start"].to_numpy()[piece_indices]
        + positions
        - reference.offsets[piece_indices]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(piece_indices),
            "start": starts,
            "length": lengths,
        }
    )


def _find_long_factors(reference: Words, window: int) -> Iterator[tuple[int, int]]:
    """Yield each factor's position and length, left to right. Gaps between factors are literals."""
    starts = reference.starts(window)
    hashes = hash_ngrams(reference.hashes(), window)[starts]
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    earliest = starts[first_indices[inverse]]
    positions = starts[earliest < starts]
    sources = earliest[earliest < starts]
    ends = reference.offsets[1:]
    max_lengths = np.minimum(
        ends[reference.rows[positions]] - positions,
        ends[reference.rows[sources]] - sources,
    )

    positions = positions.tolist()
    sources = sources.tolist()
    max_lengths = max_lengths.tolist()
    codes, match_idx = memoryview(reference.codes), 0
    while match_idx < len(positions):
        position = positions[match_idx]
        length = _common_prefix_length(
            codes, position, sources[match_idx], max_lengths[match_idx]
        )
        if length < window:
            match_idx += 1
            continue
        yield position, length
        # A plain greedy parse would resume at the factor's end and miss a repeat that starts just
        # before it. Instead, resume at the last match that spans the boundary, if there is one.
        next_uncovered_idx = bisect_left(
            positions, position + length - window + 1, match_idx
        )
        match_idx = max(
            next_uncovered_idx,
            bisect_right(positions, position + length, match_idx) - 1,
        )


def _common_prefix_length(
    codes: memoryview, position: int, source: int, max_length: int
) -> int:
    """Return the common prefix length at two positions, in words, capped at `max_length`."""
    target_codes = codes[position : position + max_length]
    source_codes = codes[source : source + max_length]
    if target_codes == source_codes:
        return max_length
    return next(
        length
        for length in range(max_length)
        if target_codes[length] != source_codes[length]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
