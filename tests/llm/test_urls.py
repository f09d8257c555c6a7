"""Test URL classification and rule mining. All URLs in this module are synthetic."""

import random
from itertools import combinations, product

import pytest

from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tollbook.llm.queries import URL_LIST, url_verdicts
from tollbook.llm.urls import apply_list_rules, classify_urls, mine_rules

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "url string, blocked boolean"

URL_LIST_CASES = {
    "http://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://net/fr/x\ny": ("net", "/fr/x\ny", "net/fr/", "block"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, None),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str, set[str], bool]]:
    rng, rows = random.Random(1), []
    for i in range(1_500):
        host = rng.choice(["casino", "free", "news", "shop"])
        tld = rng.choice(["org", "test"])
        path = rng.choice(["bets", "recipes", "jobs"])
        should_block = host == "casino" or (host, path) == ("free", "bets")
        tokens = {f"host:{host}", f"host:{tld}", f"path:{path}"}
        rows.append(
            (
                f"http://{host}.{tld}/{path}/{i}",
                tokens,
                should_block != (rng.random() < 0.03),
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, labelled):
    rows = [(url, blocked) for url, _, blocked in labelled]
    rows += [("http://rare.org/", True)] * 500 + [("http://news.org/", None)]
    return mine_rules(
        add_conflicting_columns(table(spark, rows, EXAMPLES_SCHEMA), "token", "items")
    )


def expand_rules(rules) -> list[tuple]:
    """Expand each rule into the Cartesian product of its token groups."""
    return sorted(
        (sorted(tokens), row.confidence, row.support)
        for row in rules.collect()
        for tokens in product(*row.tokens)
    )


def test_applies_allowlist_and_blocklist_rules(spark):
    classified = apply_list_rules(
        table(spark, enumerate(URL_LIST_CASES), PAGES_SCHEMA), URL_LIST
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == URL_LIST_CASES


def test_mined_rules_match_brute_force(labelled, mined):
    expected = {}
    vocabulary = sorted(set().union(*(tokens for _, tokens, _ in labelled)))
    for rule in (rule for size in (1, 2, 3) for rule in combinations(vocabulary, size)):
        matched_labels = [
            blocked for _, tokens, blocked in labelled if tokens.issuperset(rule)
        ]
        is_minimal = not any(set(shorter) < set(rule) for shorter in expected)
        if is_minimal and sum(matched_labels) >= max(10, 0.9 * len(matched_labels)):
            expected[rule] = sum(matched_labels) / len(matched_labels)
    actual = {
        tuple(tokens): confidence for tokens, confidence, _ in expand_rules(mined)
    }
    assert actual == pytest.approx(expected)
    assert set(expected) == {("host:casino",), ("host:free", "path:bets")}


def test_verdicts_and_edge_case_rows(spark, mined, as_if_large):
    verdicts = {
        "http://my-CASINO.example/": ("block", "host:casino"),
        "http://casino.com/": ("allow", "host:casino"),
        "http://free.example/"
        + "a/" * 100_000
        + "bets": ("block", "host:free & path:bets"),
        "http://free.example/recipes": ("allow", None),
        "http://bets.example/free/casino": ("allow", None),
        "http://news.net/es/": ("block", None),
        "casino": ("allow", None),
        None: ("allow", None),
    }
    rows = [(None, url) for url in verdicts] * 2
    pages = add_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "verdict", "tokens", "confidence"
    )
    classified_df = classify_urls(pages, URL_LIST, mined).select(
        "url", "verdict", "mined_rule"
    )
    assert collect_row_counts(classified_df) == {
        (url, *verdict): 2 for url, verdict in verdicts.items()
    }


def test_urls_sharing_long_template_yield_one_rule(spark):
    template = "/".join(f"part{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60))
    rows = [(f"http://spam.test/{template}/{i}", True) for i in range(50)]
    expected = {
        "host:spam",
        "host:test",
        *(f"path:{segment}" for segment in template.split("/")),
    }
    rules = mine_rules(table(spark, rows, EXAMPLES_SCHEMA)).collect()
    assert [row.tokens for row in rules] == [[sorted(expected)]]


def create_url_examples(spark, examples: list[tuple[list[str], bool]]):
    urls = [f"http:///{'/'.join(path)}/{i}" for i, (path, _) in enumerate(examples)]
    return table(
        spark, zip(urls, (blocked for _, blocked in examples)), EXAMPLES_SCHEMA
    )


@pytest.mark.parametrize("letters", ["abcdefg", "abcdefghijklm"])
def test_rules_for_short_and_long_urls_match_brute_force(spark, letters):
    rng, examples = random.Random(2), []
    for _ in range(410):
        path = {letter for letter in letters if rng.random() < 0.7}
        path |= {"x", "y"} if "a" in path else set()
        should_block = path >= set("ab") or path >= set("cdef")
        examples.append((sorted(path), should_block != (rng.random() < 0.03)))
    expected, vocabulary = {}, letters + "xy"
    for size in range(1, len(vocabulary) + 1):
        for rule in map(frozenset, combinations(vocabulary, size)):
            if any(shorter < rule for shorter in expected):
                continue
            matched_labels = [
                blocked for path, blocked in examples if rule.issubset(path)
            ]
            if (
                sum(matched_labels) >= 0.12 * len(examples)
                and sum(matched_labels) / len(matched_labels) >= 0.9
            ):
                expected[rule] = (
                    sum(matched_labels) / len(matched_labels),
                    sum(matched_labels) / len(examples),
                )
    rules = mine_rules(create_url_examples(spark, examples), min_support=0.12)
    assert expand_rules(rules) == sorted(
        ([f"path:{word}" for word in sorted(rule)], *metrics)
        for rule, metrics in expected.items()
    )
    assert set(map(frozenset, ("ab", "bx", "by", "cdef"))) <= set(expected)

    paths = [rng.sample(vocabulary, rng.randrange(len(vocabulary))) for _ in range(200)]
    classified = classify_urls(
        create_url_examples(spark, [(path, None) for path in paths]), [], rules
    ).collect()
    for row in classified:
        matching_rules = [rule for rule in expected if rule <= set(row.url.split("/"))]
        best_rule = min(
            matching_rules,
            key=lambda r: ([-n for n in expected[r]], sorted(r)),
            default="",
        )
        assert (row.mined_rule or "") == " & ".join(
            f"path:{word}" for word in sorted(best_rule)
        )
        assert row.verdict == ("block" if matching_rules else "allow")
    assert len(classified) == len(paths) and {row.verdict for row in classified} == {
        "allow",
        "block",
    }


def test_cooccurring_tokens_yield_one_rule_instead_of_cartesian_product(spark):
    groups = [[f"{prefix}{chr(97 + n)}" for n in range(25)] for prefix in "abcd"]
    selections = product(*([group, []] for group in groups))
    examples = [(sum(selection, []), all(selection)) for selection in selections] * 12
    [rule] = mine_rules(create_url_examples(spark, examples)).collect()
    assert rule.tokens == [[f"path:{word}" for word in group] for group in groups]


def test_template_of_common_words_with_mixed_labels_yields_no_rules(spark):
    template = [f"{first}{second}" for first in "abcde" for second in "abcdefgh"]
    examples = [([word], False) for word in template] + [
        (template, n < 20) for n in range(40)
    ]
    assert mine_rules(create_url_examples(spark, examples)).isEmpty()


def test_mining_includes_low_confidence_tokens_of_long_urls(spark, as_if_large):
    filler = list("abcdefghijkl")
    examples = [([word], i < 8) for word in filler for i in range(10)] * 4
    examples += [([*filler, "free", "bets"], True), (["offer"], True)] * 10
    examples += [([*filler, word], False) for word in ("free", "bets", "offer")] * 20
    rules = mine_rules(create_url_examples(spark, examples))
    pages = table(
        spark,
        [(1, "http://a.test/free/bets"), (2, "http://a.test/offer")],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(pages, [], rules).select(
        "page_id", "verdict", "mined_rule"
    )
    assert set(collect_row_counts(classified_df)) == {
        (1, "block", "path:bets & path:free"),
        (2, "allow", None),
    }


def test_empty_tables(spark, mined):
    empty_rules = mine_rules(table(spark, [], EXAMPLES_SCHEMA))
    pages = table(spark, [(1, "http://casino.org/")], PAGES_SCHEMA)
    assert classify_urls(pages, [], empty_rules).first().verdict == "allow"
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_LIST, mined).count() == 0


def test_url_verdicts_query(spark, samples):
    classified = collect_by_id(url_verdicts(spark, str(samples)), "page_id")
    assert set(classified) == {
        page["page_id"] for page in read_sample_rows(samples, "pages")
    }
    list_verdicts = {rule.host + rule.path: rule.verdict for rule in URL_LIST}
    for row in classified.values():
        assert row.verdict == list_verdicts.get(
            row.rule, "block" if row.mined_rule else "allow"
        )


def test_query_trains_only_on_labels_of_unlisted_pages(spark, tmp_path):
    quality_by_site = {"spam.org/x": 0, "blog.org/x": 1, "blog.example.com/en": 0}
    reviews = list(enumerate(list(quality_by_site.items()) * 20))
    pages = [(page_id, f"http://{site}/{page_id}") for page_id, (site, _) in reviews]
    pages += [(-1, "http://spam.test/new"), (-2, "http://blog.example.test/en/new")]
    table(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    labels = [(page_id, quality, 0) for page_id, (_, quality) in reviews]
    labels_schema = "doc_id long, quality int, toxic int"
    table(spark, labels, labels_schema).write.parquet(str(tmp_path / "labels.parquet"))
    classified = collect_by_id(url_verdicts(spark, str(tmp_path)), "page_id")
    assert (classified[-1].verdict, classified[-1].mined_rule) == ("block", "host:spam")
    assert classified[-2].verdict == "allow"
