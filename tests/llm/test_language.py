import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tollbook.llm.kneser_ney import DISCOUNT, ORDER, extract_ngrams
from tollbook.llm.language import drop_rejected, identify_languages, train_identifier
from tollbook.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string"
# Syllables of two synthetic test languages.
SYLLABLES = {"aa": "ka to mi ra su ne lo", "bb": "sch ung ei är keit ver be"}


def generate_labelled_docs(rng: random.Random, count: int) -> list[tuple]:
    langs = rng.choices(list(SYLLABLES), k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 120), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [(None, None, "aa"), (None, "123", "cc"), (None, "kato", None)]
    return train_identifier(
        table(spark, generate_labelled_docs(random.Random(1), 300) + edge_cases, SCHEMA)
    )


def reference_probability(texts: list[str], ngram: str) -> float:
    padded = [" " * (ORDER - 1) + text + " " for text in texts]
    counts = Counter(
        text[n : n + ORDER] for text in padded for n in range(len(text) - ORDER + 1)
    )
    counts_by_order = {ORDER: counts}
    for order in reversed(range(1, ORDER)):
        counts_by_order[order] = Counter(
            longer[1:] for longer in counts_by_order[order + 1]
        )
    probability = 2.0**-16
    for order in range(1, ORDER + 1):
        suffix = ngram[-order:]
        successors = {
            gram: n
            for gram, n in counts_by_order[order].items()
            if gram[:-1] == suffix[:-1]
        }
        if total := sum(successors.values()):
            discounted_count = max(successors.get(suffix, 0) - DISCOUNT, 0)
            probability = (
                discounted_count + DISCOUNT * len(successors) * probability
            ) / total
    return probability


def test_probabilities_match_reference_kneser_ney(spark):
    texts = ["abra cadabra", "a bar a cab", "한국어 말"]
    test_text = "   barbara zab 한국 "
    model = train_identifier(
        table(spark, [(1, text, "aa") for text in texts], SCHEMA)
    ).models["aa"]
    ngrams = [test_text[n : n + ORDER] for n in range(len(test_text) - ORDER + 1)]
    expected = [reference_probability(texts, ngram) for ngram in ngrams]
    assert model.probabilities(extract_ngrams("Barbara, 12 ZAB!한국")) == pytest.approx(
        expected, rel=1e-5
    )


def test_retains_all_ngrams_for_large_alphabet(spark):
    # Synthetic text of random Chinese characters.
    text = "".join(map(chr, random.Random(6).choices(range(0x4E00, 0x6000), k=180_000)))
    padded = " " * (ORDER - 1) + text + " "
    ngrams = {padded[n : n + ORDER] for n in range(len(padded) - ORDER + 1)}
    expected = [
        len({ngram[-order:] for ngram in ngrams}) for order in range(1, ORDER + 1)
    ]
    model = train_identifier(table(spark, [(1, text, "zh")], SCHEMA)).models["zh"]
    assert [len(level.hashes) for level in model.shares] == expected and sum(
        expected
    ) > 500_000
    rare_ngram = max(ngram for ngram in ngrams if " " not in ngram)
    probability = model.probabilities(extract_ngrams(rare_ngram))[ORDER - 1]
    assert probability == pytest.approx(
        reference_probability([text], rare_ngram), rel=1e-5
    )


def test_exceeding_max_grams_trains_normalized_models_without_sampling(spark, caplog):
    rng = random.Random(2)
    # Synthetic texts of random Chinese characters.
    zh_texts = [
        "".join(map(chr, rng.choices(range(0x4E00, 0x4F00), k=50))) for _ in range(900)
    ]
    small_vocab_rows = generate_labelled_docs(rng, 40)
    docs = table(
        spark, small_vocab_rows + [(None, text, "zh") for text in zh_texts], SCHEMA
    )
    large_identifier = train_identifier(docs, max_grams=5_000)
    highest_order_df = large_identifier.models.entries.filter(f"slot = {ORDER}")
    ngram_counts = dict(highest_order_df.groupBy("lang").count().collect())
    assert (
        ngram_counts["zh"]
        == len({ngram for text in zh_texts for ngram in extract_ngrams(text)})
        > 5_000
    )
    assert "learn from a sample" not in caplog.text
    for lang in SYLLABLES:
        texts = [text for _, text, label in small_vocab_rows if label == lang]
        assert ngram_counts[lang] == len(
            {ngram for text in texts for ngram in extract_ngrams(text)}
        )
    predictions = identify_languages(docs, large_identifier).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)
    context = extract_ngrams("kato")[-2] >> 16 << 16
    successors_df = spark.range(int(context), int(context) + (1 << 16)).toDF("gram")
    for models in (large_identifier.models, train_identifier(docs, max_grams=1).models):
        bits = np.array(models.costs(successors_df).toArrow()["bits"].to_pylist())
        assert np.exp2(-bits).sum(axis=0) == pytest.approx([1, 1, 1], abs=1e-5)


def test_non_broadcast_models_match_broadcast_predictions(
    spark, identifier, as_if_large
):
    non_broadcast = train_identifier(
        table(spark, generate_labelled_docs(random.Random(1), 300), SCHEMA),
        max_grams=100,
    )
    for lang in SYLLABLES:
        assert non_broadcast.calibrations[lang] == pytest.approx(
            tuple(identifier.calibrations[lang])
        )
    texts = [text for _, text, _ in generate_labelled_docs(random.Random(8), 20)]
    texts += [None, "", "12 ?", "mi", "mi", "한국어 말 " * 30]
    docs = add_conflicting_columns(
        table(spark, enumerate(texts)), "score", "_costs", "digest", "bits"
    )
    actual, expected = (
        collect_by_id(identify_languages(docs, model))
        for model in (non_broadcast, identifier)
    )
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        approx_fields = {
            name: pytest.approx(row[name]) for name in ("score", "cross_entropy")
        }
        assert actual[doc_id].asDict() == row.asDict() | approx_fields
    accepted_df = drop_rejected(docs, non_broadcast)
    assert accepted_df.schema == docs.schema
    assert accepted_df.count() == sum(not row.rejected for row in expected.values())


def test_trains_over_1000_languages_from_duplicated_texts(spark):
    texts = {f"l{n}": chr(0x4E00 + n) * 6 for n in range(1_001)}
    docs = table(spark, [(1, text, lang) for lang, text in texts.items()] * 5, SCHEMA)
    predictions = identify_languages(docs.distinct(), train_identifier(docs)).collect()
    assert {row.lang_pred: row.text for row in predictions if not row.rejected} == texts


def test_rejects_unknown_language_with_only_two_training_texts(spark):
    rng = random.Random(7)
    examples = [(doc_id, generate_text(rng, 90), "aa") for doc_id in range(2)]
    identifier = train_identifier(table(spark, examples, SCHEMA))
    test_df = table(
        spark,
        enumerate([generate_text(rng, 60), generate_text(rng, 60, "жи ло пра ст")]),
    )
    assert list(collect_by_id(drop_rejected(test_df, identifier))) == [0]


def test_predictions_and_scores_match_reference(spark):
    texts = {"aa": "abra cadabra", "bb": "a bar a cab"}
    test_texts = ["ab", "a cabra", "bar", "dab"]
    docs = table(spark, [(1, text, lang) for lang, text in texts.items()], SCHEMA)
    predictions_df = identify_languages(
        table(spark, enumerate(test_texts)), train_identifier(docs)
    )
    for row in predictions_df.collect():
        ngrams = [f"   {row.text} "[n : n + ORDER] for n in range(len(row.text) + 1)]
        likelihoods = {
            lang: np.prod([reference_probability([text], ngram) for ngram in ngrams])
            for lang, text in texts.items()
        }
        max_likelihood = max(likelihoods.values())
        assert likelihoods[row.lang_pred] == max_likelihood
        assert row.score == pytest.approx(
            max_likelihood / sum(likelihoods.values()), rel=1e-5
        )
        assert row.cross_entropy == pytest.approx(
            -np.log2(max_likelihood) / len(ngrams), rel=1e-5
        )


def test_unseen_texts_are_identified_and_accepted(spark, identifier):
    predictions_df = identify_languages(
        table(spark, generate_labelled_docs(random.Random(3), 300), SCHEMA), identifier
    )
    assert all(
        row.lang_pred == row.lang and not row.rejected
        for row in predictions_df.collect()
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, identifier):
    rng = random.Random(4)
    unknown_texts = [
        generate_text(rng, 60, syllables)
        for syllables in ("жи ло пра ст", "wy qu ox fj dz")
    ]
    for row in identify_languages(
        table(spark, enumerate(unknown_texts)), identifier
    ).collect():
        assert row.rejected and row.lang_pred in SYLLABLES and row.score < 0.5


def test_edge_case_rows(spark, identifier):
    rng = random.Random(5)
    mixed_text = (
        generate_text(rng, 2_000) + " " + generate_text(rng, 200_000, SYLLABLES["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 _ ?"),
        (4, mixed_text),
        (None, "kato"),
        (6, "mi"),
        (6, "mi"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "score", "rejected", "lang")
    actual = defaultdict(list)
    for row in identify_languages(docs, identifier).collect():
        assert 0 <= row.score <= 1 and row["a.b"] == ["extra"]
        actual[row.doc_id].append((row.lang_pred, row.rejected))
    assert actual[1] == actual[2] == actual[3] == [("und", True)]
    assert (actual[4], actual[None], actual[6]) == (
        [("bb", False)],
        [("aa", False)],
        actual[None] * 2,
    )
    accepted_df = drop_rejected(docs, identifier)
    assert accepted_df.schema == docs.schema and accepted_df.count() == 4
    assert identify_languages(table(spark, []), identifier).count() == 0


def test_ties_are_broken_alphabetically_by_language(spark):
    docs = table(spark, [(1, "kato mi", "bb"), (2, "kato mi", "aa")], SCHEMA)
    predictions = identify_languages(docs, train_identifier(docs)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("aa", 0.5)] * 2


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    empty_identifier = train_identifier(table(spark, [], SCHEMA))
    predictions = collect_by_id(
        identify_languages(table(spark, [(1, "kato"), (2, "7")]), empty_identifier)
    )
    assert [(row.lang_pred, row.rejected) for row in predictions.values()] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy(spark, samples):
    predictions = collect_by_id(document_languages(spark, str(samples)))
    held_out = [
        doc
        for doc in read_sample_rows(samples, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert np.mean([predictions[doc["doc_id"]].rejected for doc in held_out]) < 0.01
