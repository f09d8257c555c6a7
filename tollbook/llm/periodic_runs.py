"""Detect and collapse consecutive repetitions of a phrase within a text.

These repetitions come from broken page templates and generated text. A *run* is a maximal
repetition: a word sequence that repeats with some minimal period and cannot be extended in either
direction. Words are split on ASCII whitespace and compared without normalization. The search is
exact, has no limit on the period, and takes about O(n log n) time for a text of n words.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import Words, as_bytes, compute_row_offsets, struct_array
from tollbook.llm.columns import null_to_empty, expand_struct
from tollbook.llm.suffixes import find_maximal_repetitions
from tollbook.llm.workers import text_udf

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_WORD_END = re.compile(rb"(?<=\S)(?!\S)")


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_periods: int = 3
) -> DataFrame:
    """Add the `runs` found in `text` and a `collapsed` text with only the first period of each.

    Each run has a zero-based `start`, a `length` and a `period`, all in words. Runs may overlap or
    nest, and are sorted by start, then period. A word and its preceding whitespace are removed if
    it falls after the first period of any run containing it; everything else is preserved. Null
    and empty texts have no runs and collapse to the empty string, and long texts are searched in
    full. Rows, including duplicates, are processed independently, existing `runs` and `collapsed`
    columns are replaced, and empty input produces empty output.

    Args:
        min_length: Minimum run length, in words.
        min_periods: Minimum number of full periods in a run.
    """
    if min_length < 2 or min_periods < 2:
        raise ValueError("a run has at least two words and two periods")
    collapse_runs = partial(
        _find_and_collapse_runs, min_length=min_length, min_periods=min_periods
    )
    return expand_struct(
        docs,
        text_udf(docs.sparkSession, collapse_runs, _RESULT_SCHEMA)(
            null_to_empty("text")
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _find_and_collapse_runs(
    texts: pa.Array, min_length: int, min_periods: int
) -> pa.StructArray:
    words = Words.of(texts)
    row_indices = np.arange(len(texts))
    ends = words.offsets[1:]
    symbols = np.insert(words.codes, ends, len(words.vocabulary) + row_indices)
    symbol_rows = np.insert(words.rows, ends, row_indices)
    repetitions = sorted(
        (start, period, length)
        for start, length, period in find_maximal_repetitions(
            symbols, symbol_rows, min_length - min_length // min_periods
        )
        if length >= max(min_length, min_periods * period)
    )
    start, period, length = np.array(repetitions, np.int64).reshape(-1, 3).T
    run_rows = symbol_rows[start]
    runs = pa.ListArray.from_arrays(
        compute_row_offsets(run_rows, len(texts)),
        struct_array(
            start=start - run_rows - words.offsets[run_rows],
            length=length,
            period=period,
        ),
    )
    has_runs = pc.greater(runs.value_lengths(), 0)
    collapsed_bytes = map(
        _collapse, as_bytes(texts.filter(has_runs)), runs.filter(has_runs).to_pylist()
    )
    collapsed_texts = (
        pa.array(collapsed_bytes, pa.binary()).view(pa.string()).cast(texts.type)
    )
    return struct_array(
        runs=runs, collapsed=pc.replace_with_mask(texts, has_runs, collapsed_texts)
    )


def _collapse(text: bytes, runs: list[dict[str, int]]) -> bytes:
    tokens = _WORD_END.split(text)
    output_tokens = []
    cursor = 0
    for drop_start, drop_end in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        output_tokens += tokens[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return b"".join(output_tokens + tokens[cursor:])
