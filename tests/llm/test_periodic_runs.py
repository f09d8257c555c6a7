"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    split,
    table,
    add_conflicting_columns,
    words,
)
from tollbook.llm.periodic_runs import collapse_periodic_runs
from tollbook.llm.queries import tandem_repeat_digests, read_table


def reference_runs(
    tokens: list[str], min_length: int = 24, min_periods: int = 3
) -> list[tuple]:
    """Return (start, length, period) for each run, sorted by start and then period."""
    min_period_by_span: dict[tuple[int, int], int] = {}
    _, token_ids = np.unique(tokens, return_inverse=True)
    for period in range(1, len(tokens) // min_periods + 1):
        breaks = np.flatnonzero(
            np.r_[True, token_ids[period:] != token_ids[:-period], True]
        )
        lengths = np.diff(breaks) - 1 + period
        is_run = lengths >= max(min_length, min_periods * period)
        for span in zip(breaks[:-1][is_run].tolist(), lengths[is_run].tolist()):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapsed_words(tokens: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [token for position, token in enumerate(tokens) if position not in dropped]


def reference_digests(tokens: list[str]) -> tuple:
    runs = reference_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(" ".join(reference_collapsed_words(tokens, runs)).encode()).hexdigest(),
    )


def generate_periodic_words(rng: random.Random) -> list[str]:
    """Generate words from a small vocabulary with adjacent, overlapping and nested repeats."""
    tokens: list[str] = []
    while len(tokens) < 150 and rng.random() < 0.93:
        tokens += words(rng, rng.randrange(6), rng.choice((1, 2, 3, 50)))
        phrase = tokens[-rng.randint(1, 30) :]
        tokens += (phrase * 5)[: rng.randrange(5 * len(phrase) + 1)]
    return tokens


def generate_fibonacci_words(min_length: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (7, 4), (9, 2)])
def test_runs_and_collapsed_text_match_brute_force(spark, limits):
    rng = random.Random(limits[0])
    texts = [generate_periodic_words(rng) for _ in range(300)] + [
        generate_fibonacci_words(600),
        words(rng, 900, 2),
    ]
    docs = table(spark, enumerate(map(" ".join, texts)))
    actual = collect_by_id(collapse_periodic_runs(docs, *limits))
    assert sum(len(row.runs) for row in actual.values()) > 300
    for doc_id, tokens in enumerate(texts):
        expected = reference_runs(tokens, *limits)
        assert [tuple(run) for run in actual[doc_id].runs] == expected
        assert split(actual[doc_id].collapsed) == reference_collapsed_words(
            tokens, expected
        )


def test_limits_are_inclusive_and_runs_do_not_span_documents(spark):
    phrase = [f"w{n}" for n in range(10)]
    texts = [
        ["a"] * 23,
        ["a"] * 23,
        ["a"] * 24,
        (phrase * 3)[:29],
        phrase * 3,
        ["a", "A"] * 12,
    ]
    actual = collect_by_id(
        collapse_periodic_runs(
            table(spark, enumerate(map(" ".join, texts))).coalesce(1)
        )
    )
    runs = [[tuple(run) for run in actual[doc_id].runs] for doc_id in range(len(texts))]
    assert runs == [[], [], [(0, 24, 1)], [], [(0, 30, 10)], [(0, 24, 2)]]


def test_preserves_whitespace_around_runs(spark):
    text = "  Title\n\n" + "é x\tgo " * 20 + "\r\nthe\x0bend\x1c\n"
    [row] = collapse_periodic_runs(table(spark, [(1, text)])).collect()
    assert row.collapsed == "  Title\n\né x\tgo \r\nthe\x0bend\x1c\n"


def test_very_long_runs_and_periods(spark):
    phrase = words(random.Random(1), 40_000, 10**9)
    texts = [["a"] * 60_000 + ["b"] + ["a"] * 60_000, ["start", *phrase * 3, "end"]]
    actual = collect_by_id(
        collapse_periodic_runs(table(spark, enumerate(map(" ".join, texts))))
    )
    assert [tuple(run) for run in actual[0].runs] == [
        (0, 60_000, 1),
        (60_001, 60_000, 1),
    ]
    assert [tuple(run) for run in actual[1].runs] == [(1, 120_000, 40_000)]
    assert actual[0].collapsed == "a b a" and split(actual[1].collapsed)[1:-1] == phrase


def test_edge_case_rows(spark):
    periodic_text = "x y " * 12
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, periodic_text),
        (4, periodic_text),
        (4, periodic_text),
    ]
    docs = add_conflicting_columns(table(spark, rows), "runs", "collapsed")
    actual_df = collapse_periodic_runs(docs)
    assert actual_df.columns == docs.columns
    expected = [(0, ""), (0, ""), (0, " \n"), *[(1, "x y ")] * 3]
    assert (
        sorted((len(row.runs), row.collapsed) for row in actual_df.collect())
        == expected
    )
    assert collapse_periodic_runs(table(spark, [])).isEmpty()


def test_rejects_min_periods_below_two(spark):
    with pytest.raises(ValueError, match="two periods"):
        collapse_periodic_runs(table(spark, []), min_periods=1)


def test_digests_match_brute_force(spark, samples):
    tied_runs = "a b c d e f g h " * 3 + "i j k l m n o p q " * 3
    higher_exponent_run = " ".join(words(random.Random(2), 1_001, 10**9) * 4).rsplit(
        " ", 1_000
    )[0]
    synthetic_rows = [
        (-1, tied_runs),
        (-2, f"{tied_runs} {higher_exponent_run}"),
        (-3, None),
    ]
    docs = read_table(spark, str(samples), "documents").select("doc_id", "text")
    actual = collect_by_id(
        tandem_repeat_digests(docs.union(table(spark, synthetic_rows)))
    )
    sample_rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(samples, "documents")
    ]
    assert len(actual) == len(sample_rows) + len(synthetic_rows)
    for doc_id, text in sample_rows + synthetic_rows:
        assert tuple(actual[doc_id])[1:] == reference_digests(split(text))
    assert (actual[-1].period, actual[-2].period, actual[-2].exponent_milli) == (
        8,
        1_001,
        3_000,
    )
