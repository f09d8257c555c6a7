"""URL filtering with a manual allow/block list, falling back to mined association rules.

Each URL is represented as a set of tokens such as `host:casino` or `path:en`. FP-growth finds the
frequent itemsets among labelled URLs, and those that predict blocking with enough confidence become
rules. Each rule is indexed by its rarest token, so a URL is only checked against candidate rules.

A basket of n tokens has 2^n itemsets, and FP-growth enumerates all of them. To limit this, tokens
that always co-occur are mined as one group. Baskets are also projected onto their rarest tokens
until they are short, which only prunes itemsets that cannot become a rule.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.columns import (
    ascii_lower,
    null_to_empty,
    unique_column_name,
    expand_struct,
)
from tollbook.operators.skew import skew_join
from tollbook.session import shuffle_partitions
from tollbook.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_PART_NAMES = ("host", "path", "query")
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_NUMBER_PATTERN = r"^\p{N}+$"
# Maximum number of tokens remaining in a projected basket.
_PROJECTED_TOKENS = 8


class ListRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, and the longest matching `rule` with its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. Host and path are empty if the URL is
    null or has no `://`. Ties between rules of equal length go to the first. If no rule matches,
    `rule` and `verdict` are null.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    parsed = pages.withColumns(
        {
            "host": ascii_lower(_extract_url_part("host")),
            "path": _extract_url_part("path"),
        }
    )
    return expand_struct(parsed, F.coalesce(*rule_matches, no_match))


def mine_rules(
    examples: DataFrame,
    min_confidence: float = 0.9,
    min_support: float = 0.002,
    min_examples: int = 10,
) -> DataFrame:
    """Mine rules that predict `blocked` from `url`, returning `tokens`, `confidence` and `support`.

    `tokens` is a list of groups, and a URL matches a rule if it contains a token from each group.
    Tokens in a group occur in exactly the same examples. Each distinct URL is one example and is
    blocked if any of its rows is; rows with a null label are ignored. All tokens of a URL are used,
    without truncation. Rules that are supersets of another rule are pruned. Empty input produces no
    rules.

    Args:
        min_confidence: Minimum fraction of a rule's matching examples that are blocked.
        min_support: Minimum fraction of all examples that match a rule and are blocked.
        min_examples: Minimum support as an absolute count, which matters for small datasets.
    """
    urls = examples.filter(F.isnotnull("blocked")).groupBy(
        null_to_empty("url").alias("url")
    )
    urls, num_urls = materialize_with_metric(
        urls.agg(F.max(F.col("blocked").cast("int")).alias("blocked")),
        "urls",
        F.count("*"),
    )
    min_count = max(min_examples, min_support * num_urls, 1)
    tokens = urls.select("url", "blocked", F.explode(_tokenize_url()).alias("token"))
    token_groups = materialize(_find_frequent_token_groups(tokens, min_count), "tokens")
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "token")))["token"]
    baskets = (
        skew_join(tokens, token_groups.select("token", "uses"), ["token"], "inner")
        .groupBy("url", "blocked")
        .agg(rarest_first.alias("items"))
    )
    rules = _mine_minimal_rules(
        _project_baskets(baskets, min_count, min_confidence), min_count, min_confidence
    )
    rules = rules.select(
        "tokens", "confidence", (F.col("blocks") / num_urls).alias("support")
    )
    return materialize(_expand_token_groups(rules, token_groups), "rules")


def classify_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the `apply_list_rules` columns and the best matching `mined_rule` with its `confidence`.

    If no list rule matches, `verdict` is `block` when a mined rule matches and `allow` otherwise,
    including for null or malformed URLs. Ties in confidence are broken by higher support, then by
    token order. Every input row is preserved and classified by its full URL. Existing columns with
    the output names are overwritten, and empty input returns an empty DataFrame.
    """
    join_key = unique_column_name(pages, "_url")
    best_rule_col = unique_column_name(pages, "_best")
    urls = pages.select(null_to_empty("url").alias("url")).distinct()
    rule_matches = _match_rules(
        urls.withColumn("present", _tokenize_url()), mined_rules
    )
    matched_tokens = F.transform(
        "tokens", lambda group: F.array_min(F.array_intersect(group, "present"))
    )
    rule_text = F.array_join(F.sort_array(matched_tokens), " & ").alias("mined_rule")
    sort_key = F.struct(-F.col("confidence"), -F.col("support"), rule_text)
    best_rules = rule_matches.groupBy("url").agg(
        F.min_by(F.struct(rule_text, "confidence"), sort_key)
    )
    joined = skew_join(
        pages.withColumn(join_key, null_to_empty("url")),
        best_rules.toDF(join_key, best_rule_col),
        [join_key],
    )
    classified = apply_list_rules(
        expand_struct(joined, F.col(best_rule_col)).drop(join_key, best_rule_col),
        list_rules,
    )
    mined_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return classified.withColumn("verdict", F.coalesce("verdict", mined_verdict))


def _extract_url_part(name: str) -> Column:
    return F.regexp_extract(
        null_to_empty("url"), _URL_PARTS_PATTERN, _PART_NAMES.index(name) + 1
    )


def _tokenize_url() -> Column:
    """Return the distinct non-numeric words of `url`, each prefixed with its URL part name."""

    def tokenize_part(name: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(_extract_url_part(name)), F.lit(_WORD_PATTERN), 0
        )
        words = F.filter(words, lambda word: ~word.rlike(_NUMBER_PATTERN))
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _PART_NAMES)))


def _find_frequent_token_groups(tokens: DataFrame, min_count: float) -> DataFrame:
    """Group frequently blocked tokens that occur in exactly the same URLs into `members` arrays.

    Each URL set is identified by its size and a 128-bit hash. The smallest `token` in a group is
    its representative.
    """
    hashes = {
        f"hash{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in range(2)
    }
    return (
        tokens.groupBy("token")
        .agg(
            F.count("*").alias("uses"),
            F.sum("blocked").alias("blocks"),
            *(hash_expr.alias(name) for name, hash_expr in hashes.items()),
        )
        .filter(F.col("blocks") >= min_count)
        .groupBy("uses", *hashes)
        .agg(
            F.min("token").alias("token"),
            F.sort_array(F.collect_list("token")).alias("members"),
        )
        .drop(*hashes)
    )


def _project_baskets(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Project baskets into a prefix of rare tokens (`stem`) and a short list of remaining `items`.

    No rules are lost. A prefix that is already a rule is not extended. A prefix is pruned if it has
    too few blocked examples, or if its last token excludes no allowed example, since that token
    would be redundant in any rule.
    """
    pending = baskets.withColumns(
        {"stem": F.array().cast("array<string>"), "allowed": F.lit(float("inf"))}
    )
    items = F.col("items")
    blocked_count = F.sum("blocked")
    total_count = F.count("*")
    is_rule = blocked_count / total_count >= min_confidence
    completed = []
    while True:
        extended = pending.select(
            "*", F.posexplode(items).alias("place", "token")
        ).select(
            F.array_append("stem", F.col("token")).alias("stem"),
            F.slice(items, F.col("place") + 2, F.size(items)).alias("items"),
            F.col("allowed").alias("allowed_before"),
            "blocked",
        )
        extended = materialize(extended, "baskets")
        prefixes, num_pending = materialize_with_metric(
            extended.groupBy("stem")
            .agg(
                (
                    (blocked_count >= min_count)
                    & (total_count - blocked_count < F.max("allowed_before"))
                ).alias("promises"),
                (total_count - blocked_count).alias("allowed"),
                is_rule.alias("is_rule"),
                (~is_rule & (F.max(F.size(items)) > _PROJECTED_TOKENS)).alias(
                    "is_long"
                ),
            )
            .filter("promises"),
            "stems",
            F.count_if("is_long"),
        )
        candidates = skew_join(extended, prefixes, ["stem"], "inner")
        completed.append(candidates.filter("NOT is_long"))
        if not num_pending:
            return reduce(DataFrame.unionByName, completed)
        pending = candidates.filter("is_long")


def _mine_minimal_rules(
    projected: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Return the `tokens`, `confidence` and `blocks` of rules that are not supersets of another.

    Each item is prefixed with its `stem`, so a single FP-growth run keeps the projections separate.
    """
    prefix = F.array_join("stem", " ")
    prefixed_items = F.transform("items", lambda token: F.concat_ws(" ", prefix, token))
    items = F.concat(
        F.when(F.col("is_rule"), F.array(prefix)).otherwise(prefixed_items),
        F.array_repeat(F.lit(BLOCK), F.col("blocked")),
    )
    baskets = projected.select(items.alias("items"))
    baskets, num_baskets = materialize_with_metric(baskets, "items", F.count("*"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(num_baskets, min_count),
        minConfidence=min_confidence,
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    block_rules = fp_growth.fit(baskets).associationRules.filter(
        F.col("consequent")[0] == BLOCK
    )
    candidates = block_rules.select(
        F.array_distinct(F.split(F.array_join("antecedent", " "), " ")).alias("tokens"),
        "confidence",
        F.round(F.col("support") * num_baskets).alias("blocks"),
    )
    rules = materialize(candidates.filter(F.col("blocks") >= min_count), "rules")
    rules_as_groups = rules.select(
        F.transform("tokens", lambda token: F.array(token)).alias("tokens")
    )
    subset_matches = _match_rules(
        rules.select(F.col("tokens").alias("present")), rules_as_groups
    )
    redundant_rules = (
        subset_matches.filter(F.size("tokens") < F.size("present"))
        .select("present")
        .toDF("tokens")
    )
    return rules.join(redundant_rules, "tokens", "left_anti")


def _expand_token_groups(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Replace each rule token with the members of its group, ordering groups rarest first."""
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "members")))["members"]
    return (
        skew_join(
            rules.withColumn("token", F.explode("tokens")),
            token_groups,
            ["token"],
            "inner",
        )
        .groupBy(F.col("tokens").alias("rule"), "confidence", "support")
        .agg(rarest_first.alias("tokens"))
        .select(*rules.columns)
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules with a `present` token in every group, indexing rules by first group."""
    rule_index = materialize(
        rules.withColumn("token", F.explode(F.get("tokens", 0))), "index"
    )
    candidates = skew_join(
        df.withColumn("token", F.explode("present")), rule_index, ["token"], "inner"
    )
    return candidates.filter(
        F.forall("tokens", lambda group: F.arrays_overlap(group, "present"))
    )
