import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    split,
    table,
    add_conflicting_columns,
    words,
)
from tollbook.llm.boilerplate import filter_linkable_members
from tollbook.llm.minhash import Similarity, signature, jaccard_upper_bounds
from tollbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tollbook.llm.queries import near_duplicate_groups


def shingles(text: str | None) -> set[tuple]:
    tokens = split((text or "").encode().lower().decode())
    return {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))} - {()}


def brute_force_groups(rows: list[tuple], threshold_pct: int) -> dict[int, tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            if low != high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    }


def assert_matches_reference(actual_df, rows: list[tuple], threshold_pct: int) -> None:
    expected = brute_force_groups(rows, threshold_pct)
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(actual_df).items()
    } == expected
    assert 1 < sum(row[-1] for row in expected.values()) < len(expected)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.randrange(10**9)}"
    return edited


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(-500, 5_000), len(texts)), map(" ".join, texts)))


def test_minhash_collision_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(
        2**63, size=(200, 1_000), dtype=np.uint64
    )
    matches = np.array(
        [signature(row[:900], 240) == signature(row[100:], 240) for row in hashes]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.8**6, abs=0.02)


def test_parity_bound_never_underestimates_jaccard_similarity():
    rng = random.Random(2)
    original = words(rng, 2_300)
    texts = [
        " ".join(apply_random_edits(rng, original[: rng.randint(400, 2_300)], 5))
        for _ in range(40)
    ]
    sketch = Similarity().sketch(pa.array(texts))
    shingle_sets = list(map(shingles, texts))
    sizes = sketch.field("n_shingles").to_numpy()
    parities = sketch.field("parity").to_pylist()
    bounds = jaccard_upper_bounds(sizes, parities, np.arange(len(texts)))
    jaccard = np.array(
        [
            [len(left & right) / len(left | right) for right in shingle_sets]
            for left in shingle_sets
        ]
    )
    assert (bounds >= jaccard).all() and (bounds - jaccard)[jaccard > 0.7].max() < 0.05


def test_groups_sparse_clusters_and_transitive_chains(spark, as_if_huge):
    rng = random.Random(3)
    original = words(rng, 150)
    chain = [words(rng, 150)]
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(250)
    ]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 2)))
    rows = assign_random_ids(
        rng, [*variants, *chain, *[variants[0]] * 50, *(words(rng, 30) for _ in chain)]
    )
    assert_matches_reference(
        group_near_duplicates(table(spark, rows), Similarity(85), block_texts=20),
        rows,
        85,
    )


def test_groups_dense_clusters_that_do_not_match_their_pivots(spark):
    # With one row per band, every LSH bucket is large and its pivot is from the dominant cluster.
    rng = random.Random(4)
    original = words(rng, 400)
    centres = [original] * 10 + [apply_random_edits(rng, original, 4) for _ in range(5)]
    texts = [[*centre, f"end{rng.random()}"] for centre in centres for _ in range(25)]
    rows = assign_random_ids(rng, texts)
    assert_matches_reference(
        group_near_duplicates(table(spark, rows), Similarity(95, band_rows=1), 30),
        rows,
        95,
    )


def test_edge_found_in_tile_merges_components_across_pivot_groups(spark):
    # Doc 2 is compared with 1 only in pivot 1's group, and with 3 only in a tile of pivot 5's.
    rng = random.Random(6)
    tokens = words(rng, 120)
    token_lists = [
        tokens[:100],
        tokens[10:110],
        tokens[20:],
        *(words(rng, 50) for _ in range(3)),
    ]
    rows = list(zip([1, 2, 3, 4, 5, 6], map(" ".join, token_lists)))
    assignments = [[1, 2, 3, 4], [1, 5], [5], [2, 3, 4], [5, 6, 7, 8], [6, 7, 8]]
    buckets = {text: bucket_ids for (_, text), bucket_ids in zip(rows, assignments)}

    class FixedBucketSimilarity(Similarity):
        def sketch(self, texts: pa.Array) -> pa.StructArray:
            sketches = super().sketch(texts).to_pylist()
            pairs = zip(sketches, texts.to_pylist())
            return pa.array(
                [{**sketch, "buckets": buckets[text]} for sketch, text in pairs]
            )

    assert_matches_reference(
        group_near_duplicates(
            table(spark, rows), FixedBucketSimilarity(), block_texts=1
        ),
        rows,
        80,
    )


def test_prunes_boilerplate_pages_that_cannot_merge_components(spark):
    rng = random.Random(7)
    template = words(rng, 100)
    linked_suffix = words(rng, 40)
    unlinked_suffix = words(rng, 40)
    # 96 shingles are shared, so two pages with 12 unique words each are exactly at the threshold.
    suffixes = [
        words(rng, 12),
        words(rng, 12),
        unlinked_suffix,
        [*unlinked_suffix, "a"],
        linked_suffix,
        [*linked_suffix, "b"],
    ]
    suffixes += [
        [f"p{page}x{n}" for n in range(rng.randint(13, 80))] for page in range(200)
    ]
    rows = [
        (doc_id, " ".join(template + suffix)) for doc_id, suffix in enumerate(suffixes)
    ]
    members = [(-1, doc_id, 4 if doc_id == 5 else doc_id) for doc_id, _ in rows]
    members = table(spark, members, "pivot long, doc_id long, label long")
    linkable_df = filter_linkable_members(
        members, table(spark, [*rows, rows[9]]), Similarity()
    )
    assert set(collect_by_id(linkable_df)) == {0, 1, 2, 3}


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(5)
    long_doc = words(rng, 200_000)
    short_doc = words(rng, 24)
    texts = [None, "", " \t", "A b", "a\nB ", "a b c", "É", "é", "a\N{NO-BREAK SPACE}b"]
    texts += map(
        " ".join,
        [
            long_doc,
            apply_random_edits(rng, long_doc, 900),
            long_doc[:100_000] + words(rng, 100_000),
        ],
    )
    texts += map(
        " ".join, [short_doc, short_doc[:20], short_doc[5:], ["ha"] * 6, ["ha"] * 60]
    )
    rows = [*enumerate(texts), (3, "A b"), (None, "a b")]
    docs = add_conflicting_columns(table(spark, rows), "n_shingles", "buckets", "kept")
    assert_matches_reference(group_near_duplicates(docs), rows, 80)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(range(len(texts))) - {
        row.doc_id for row in deduplicated_df.collect()
    } == {4, 10, 13, 16}


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0


def test_near_duplicate_groups_query(spark, samples):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(samples, "documents")
    ]
    assert_matches_reference(near_duplicate_groups(spark, str(samples)), rows, 85)
