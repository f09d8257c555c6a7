from hashlib import sha256

import pytest

from tests.comparing import assert_same_table, collect_row_counts
from tests.llm.corpus import run_reference_sql, table, add_conflicting_columns
from tollbook.llm.exact_duplicates import drop_exact_duplicates, group_exact_duplicates
from tollbook.llm.queries import exact_duplicate_groups

LONG_TEXT = "lorem " * 300_000
ROWS = [
    (1, "Hello World"),
    (2, "hello world"),
    (3, "hello worle"),
    (4, "École"),
    (5, "école"),
    (6, None),
    (7, ""),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (10, LONG_TEXT + "A"),
    (11, "twice"),
    (11, "twice"),
    (None, "hello world"),
]
EXPECTED_KEEP_IDS = {
    1: 2,
    2: 2,
    3: 3,
    4: 4,
    5: 5,
    6: 7,
    7: 7,
    8: 10,
    9: 9,
    10: 10,
    11: 11,
}


@pytest.mark.parametrize("size", [[], ["as_if_huge"]])
def test_groups_and_drops_exact_duplicates(spark, request, size):
    for fixture in size:
        request.getfixturevalue(fixture)
    docs = add_conflicting_columns(table(spark, ROWS), "length", "kept", "keep_id")
    get_group_size = list(EXPECTED_KEEP_IDS.values()).count
    expected = [
        (doc_id, keep_id, get_group_size(keep_id), doc_id == keep_id)
        for doc_id, keep_id in EXPECTED_KEEP_IDS.items()
    ]
    assert (
        sorted(collect_row_counts(group_exact_duplicates(docs)).elements()) == expected
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(EXPECTED_KEEP_IDS.values())
    )


def test_deduplicates_texts_with_same_id_independently(spark):
    deduped_df = drop_exact_duplicates(
        table(spark, [(1, "a"), (2, "a"), (2, "b"), (3, "b")])
    )
    assert sorted(collect_row_counts(deduped_df)) == [(2, "a"), (3, "b")]


def test_reports_separate_digests_for_texts_with_same_id(spark, tmp_path):
    rows = [(1, "A"), (1, "other"), (2, "a"), (3, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    a_digest, other_digest, empty_digest = (
        sha256(text).hexdigest() for text in (b"a", b"other", b"")
    )
    assert sorted(
        collect_row_counts(exact_duplicate_groups(spark, str(tmp_path))).elements()
    ) == [
        (1, 1, 1, True, other_digest),
        (1, 2, 2, False, a_digest),
        (2, 2, 2, True, a_digest),
        (3, 3, 1, True, empty_digest),
    ]


def test_one_large_group(spark, as_if_huge):
    rows = [
        (doc_id, "same" if doc_id % 3 else f"{doc_id:04}") for doc_id in range(3_000)
    ]
    groups = group_exact_duplicates(table(spark, rows)).filter("group_size > 1")
    assert collect_row_counts(groups.select("keep_id", "group_size")) == {
        (2_999, 2_000): 2_000
    }


def test_empty_table(spark):
    assert group_exact_duplicates(table(spark, [])).count() == 0
    assert drop_exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, samples):
    actual = exact_duplicate_groups(spark, str(samples)).toArrow()
    assert_same_table(actual, run_reference_sql(samples, "exact_duplicate_groups"))
    assert not all(actual["kept"].to_pylist())
