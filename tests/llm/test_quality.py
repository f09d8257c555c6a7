import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tollbook.llm.quality import (
    features_of,
    join_texts_with_labels,
    score_quality,
    train_quality,
)
from tollbook.llm.queries import quality_scores

SCHEMA = "text string, label int"


def examples(rng: random.Random, count: int) -> list[tuple]:
    """Generate clean text (label 1) and synthetic spam made by corrupting it (label 0)."""
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text.split()[0]} " * 40,
        lambda text: f"buy now {text} click here",
    )
    texts = [generate_text(rng, rng.randint(10, 60)) for _ in range(count)]
    return [
        (text, 1) if n % 3 else (rng.choice(corruptions)(text), 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None), ("kato", None), ("kato", 2), (None, 1)]
    return train_quality(
        add_conflicting_columns(
            table(spark, examples(random.Random(1), 600) + edge_cases, SCHEMA)
        )
    )


def compute_accuracy(spark, model) -> float:
    scored = score_quality(
        table(spark, examples(random.Random(2), 300), SCHEMA), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    return np.mean([row.predicted == row.label for row in scored])


def test_accuracy_on_unseen_texts(spark, model):
    assert compute_accuracy(spark, model) > 0.97


def test_sampled_training_is_accurate_and_independent_of_partitioning(spark):
    train_df = table(spark, examples(random.Random(1), 600), SCHEMA)
    sampled_model, repartitioned_model = (
        train_quality(df, max_examples=150)
        for df in (train_df, train_df.repartition(5))
    )
    assert compute_accuracy(spark, sampled_model) > 0.93
    assert np.array_equal(sampled_model.weights, repartitioned_model.weights)


def test_training_converges_to_maximum_margin(spark):
    rows = [("aa bb", 1), ("CC! DD!", 0)]
    model = train_quality(table(spark, rows, SCHEMA), cost=100)
    positive_features, negative_features = features_of(
        pa.array([text for text, _ in rows])
    ).to_pylist()
    assert (model.ratios[positive_features] > 0).all() and (
        model.ratios[negative_features] < 0
    ).all()
    scores = model.scores(pa.array([text for text, _ in rows])).to_numpy()
    assert np.log(scores / (1 - scores)) / 2 == pytest.approx([1, -1], abs=0.02)


def test_edge_case_rows(spark, model):
    rng = random.Random(3)
    clean_text = generate_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, clean_text + " KATO!! MI!! RA!!"),
        (None, "mi"),
        (None, "mi"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "score", "predicted", "features")
    null_score, empty_score, clean_score, spam_score, short_score, duplicate_score = (
        row.score for row in score_quality(docs, model).collect()
    )
    assert (
        0 < null_score == empty_score < 1
        and spam_score < clean_score
        and short_score == duplicate_score
    )
    assert score_quality(table(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], 1), ([("kato", 0)], 0), ([(None, 1)], 1)]
)
def test_training_with_fewer_than_two_classes(spark, rows, predicted):
    scored_df = score_quality(
        table(spark, [(1, "mi ra")]), train_quality(table(spark, rows, SCHEMA))
    )
    row = scored_df.first()
    assert row.predicted == predicted and (row.score == 0.5) == (not rows)


def test_joins_texts_with_labels_on_doc_id(spark):
    docs = table(spark, [(1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = table(
        spark, [(1, 1), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id int, label int"
    )
    assert collect_row_counts(join_texts_with_labels(docs, labels)) == {
        (1, "a", 1): 1,
        (2, "", 0): 1,
    }


def test_held_out_accuracy(spark, samples):
    scored = collect_by_id(quality_scores(spark, str(samples)))
    held_out = [
        label
        for label in read_sample_rows(samples, "labels")
        if scored[label["doc_id"]].held_out
    ]
    accuracy = np.mean(
        [scored[label["doc_id"]].predicted == label["quality"] for label in held_out]
    )
    assert accuracy > 0.93 > np.mean([label["quality"] for label in held_out])
