import math
from collections import Counter

import pytest

from tests.comparing import collect_row_counts
from tests.llm.corpus import read_sample_rows, table, add_conflicting_columns
from tollbook.llm.mixing import mix_sources, compute_sampling_rates
from tollbook.llm.queries import mixed_documents

SCHEMA = "doc_id long, text string, source string"
RATES_SCHEMA = "source string, rate double"


def test_source_shares_match_target_weights(spark, as_if_large):
    sources = ["web"] * 9_000 + ["books"] * 900 + ["code"] * 100 + ["spam"] * 500
    rows = [
        (n, "x" * (99 if source == "books" else 9), source)
        for n, source in enumerate(sources)
    ]
    docs = table(spark, rows, SCHEMA)
    rates = compute_sampling_rates(
        docs, {"web": 1, "books": 2, "code": 2, "gone": 5}, scale=2
    )
    sizes = Counter()
    for row in mix_sources(docs, rates).collect():
        sizes[row.source] += len(row.text) + 1
    target_size = 2 * sum(len(text) + 1 for _, text, _ in rows)
    shares = {source: size / target_size for source, size in sizes.items()}
    assert shares == pytest.approx({"web": 0.2, "books": 0.4, "code": 0.4}, abs=0.03)


def test_temperature_flattens_source_distribution(spark):
    docs = table(spark, [(1, "x" * 8, "a"), (2, None, None)], SCHEMA)
    rates = {
        row.source: (row.share, row.rate)
        for row in compute_sampling_rates(docs).collect()
    }
    assert rates == {"a": (0.75, 7.5 / 9), "": (0.25, 2.5)}


def test_copy_counts_follow_poisson_distribution(spark):
    rows = [(n, "x", "a") for n in range(20_000)] + [
        (-n, "x", "b") for n in range(1, 41)
    ]
    mixed_df = mix_sources(
        table(spark, rows, SCHEMA),
        table(spark, [("a", 1.5), ("b", 2_500.0)], RATES_SCHEMA),
    )
    copy_counts = dict(mixed_df.groupBy("doc_id").count().collect())
    histogram = Counter(copy_counts.get(n, 0) for n in range(20_000))
    for count in range(7):
        probability = math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert histogram[count] / 20_000 == pytest.approx(probability, abs=0.01)
    deviations = [copy_counts[-n] - 2_500 for n in range(1, 41)]
    assert abs(sum(deviations)) / 40 < 25 and 50 < max(map(abs, deviations)) < 200


def test_output_is_globally_shuffled_and_deterministic(spark):
    docs = table(spark, [(n, "x", "a") for n in range(2_000)], SCHEMA)
    rates = table(spark, [("a", 2.0)], RATES_SCHEMA)
    mixed_rows = mix_sources(docs, rates).collect()
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    assert mixed_rows == mix_sources(docs.repartition(7), rates).collect()
    assert mixed_rows != mix_sources(docs, rates, seed=1).collect()
    assert (
        sum(
            prev.doc_id == curr.doc_id for prev, curr in zip(mixed_rows, mixed_rows[1:])
        )
        < 10
    )


def test_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, "a", None),
        (2, None, ""),
        (3, long_text, "b"),
        (4, "", "b"),
        (4, "", "b"),
        (5, "a", "c"),
    ]
    docs = add_conflicting_columns(table(spark, rows, SCHEMA), "copy_no", "rate")
    mixed_df = mix_sources(
        docs, table(spark, [(None, 20.0), ("b", 20.0), ("c", None)], RATES_SCHEMA)
    )
    copy_counts = collect_row_counts(mixed_df.select("doc_id", "copy_no"))
    assert {(doc_id, n) for (doc_id, _), n in copy_counts.items()} == {
        (None, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    }
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    assert mixed_df.filter("doc_id = 3").first().text == long_text
    empty_df = table(spark, [], SCHEMA)
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).count() == 0


def test_mixed_documents_query(spark, samples):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(samples, "documents")
    }
    mixed_rows = mixed_documents(spark, str(samples)).collect()
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)
    assert len(mixed_rows) == pytest.approx(len(texts), rel=0.15)
