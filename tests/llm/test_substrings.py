import random

import pyarrow as pa
import pytest

from tests.comparing import assert_same_table, get_physical_plan
from tests.llm.corpus import (
    split,
    run_reference_sql,
    table,
    add_conflicting_columns,
    words,
)
from tollbook.llm.lempel_ziv import factorize_block
from tollbook.llm.queries import repeated_passages
from tollbook.llm.sizing import TASK_BYTES_CONF, estimate_task_count
from tollbook.llm.substrings import remove_repeated_passages
from tollbook.session import session_options, shuffle_partitions


def brute_force_substring_dedup(rows: list[tuple], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        tokens, removed = split(text), set()
        for start in range(len(tokens) - window + 1):
            if (passage := tuple(tokens[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining = [
            token for position, token in enumerate(tokens) if position not in removed
        ]
        results[doc_id] = len(tokens), len(removed), remaining, sorted(removed)
    return results


def assert_matches_reference(actual_df, rows: list[tuple], window: int) -> None:
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            split(row.text),
            [position for span in row.spans for position in range(*span)],
        )
        for row in actual_df.collect()
    }
    assert actual == brute_force_substring_dedup(rows, window)
    assert any(0 < n_removed < n_words for n_words, n_removed, *_ in actual.values())


def generate_overlapping_docs(rng: random.Random, vocab_size: int) -> list[tuple]:
    """Generate documents from random words, a shared line and spans copied from earlier text."""
    shared_line = words(rng, 24, vocab_size)
    texts = [words(rng, 80, vocab_size)]
    for _ in range(150):
        tokens: list[str] = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice(
                [shared_line, tokens, rng.choice(texts), words(rng, 30, vocab_size)]
            )
            start = rng.randint(0, len(source) // 3)
            tokens += source[start : start + rng.randint(1, 50)]
        texts.append(tokens)
    return list(zip(rng.sample(range(-100, 1_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 5_000), (20, 2), (4, 6), (1, 900)]
)
def test_substring_dedup_matches_brute_force(spark, as_if_huge, window, vocabulary):
    rows = generate_overlapping_docs(random.Random(window), vocabulary)
    assert_matches_reference(
        remove_repeated_passages(table(spark, rows), window, block_pieces=80),
        rows,
        window,
    )


def test_partition_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    original_partitions = shuffle_partitions(spark)
    rows = [
        *generate_overlapping_docs(random.Random(3), 5_000),
        (1_500, "x" * 4_096 * cores**2),
    ]
    task_bytes = sum(len(text.encode()) for _, text in rows) // cores + 1
    doubled_rows = rows + [(doc_id + 2_000, text) for doc_id, text in rows]
    with session_options(spark, {TASK_BYTES_CONF: str(task_bytes)}):
        for corpus, expected_partitions in ((rows, cores), (doubled_rows, 2 * cores)):
            deduplicated_df = remove_repeated_passages(table(spark, corpus))
            assert_matches_reference(deduplicated_df, corpus, 20)
            assert deduplicated_df.rdd.getNumPartitions() == expected_partitions
    assert shuffle_partitions(spark) == original_partitions


def test_task_count_is_capped_to_limit_shuffle_overhead(spark):
    with session_options(spark, {TASK_BYTES_CONF: "1k"}):
        assert estimate_task_count(spark, 1 << 30) == 1_024


def test_detects_repeat_across_factor_boundary():
    texts = ["a b c d", "c d e", "a b c d e f"]
    block = pa.table(
        {"doc_id": [1, 2, 3], "start": pa.array([0, 0, 10], pa.int32()), "text": texts}
    )
    assert factorize_block(block, 3).to_pydict() == {
        "doc_id": [3, 3],
        "start": [10, 12],
        "length": [4, 3],
    }


def test_edge_case_rows(spark):
    rng = random.Random(1)
    long_doc = words(rng, 200_000)
    passage = words(rng, 20)
    texts = [
        None,
        "",
        " \n",
        "ha " * 5_000,
        " ".join(long_doc + long_doc[500:540]),
        " ".join(passage),
    ]
    texts += [
        "x " + " ".join(passage[:19]),
        " ".join(passage).upper(),
        "é\n" + "\t".join(passage) + "  y",
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(table(spark, rows), "words", "spans", "start")
    )
    assert_matches_reference(deduplicated_df, rows, 20)
    assert [row.text for row in deduplicated_df.filter("doc_id = 8").collect()] == [
        "é\ny"
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_query_matches_reference_and_reuses_shuffle_exchange(
    spark, samples, as_if_large
):
    actual_df = repeated_passages(spark, str(samples))
    assert_same_table(
        actual_df.toArrow(), run_reference_sql(samples, "repeated_passages")
    )
    assert "ReusedExchange" in get_physical_plan(actual_df)
