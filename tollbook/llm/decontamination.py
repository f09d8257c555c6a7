"""Detect benchmark contamination in training documents with spaced seeds, using only Spark SQL.

Tokens are lowercased runs of letters and digits. A document overlaps a benchmark item when a window
of aligned tokens matches with at most a few substitutions. A *seed* is the hash of the tokens that
a mask selects at a given position. The masks guarantee that any placement of the substitutions
leaves one seed in the window intact, so joining both sides on their seeds misses no overlap. Each
seed carries its surrounding tokens, so a hit can be verified without rereading either text.

Thousands of items and documents may share a prompt, so hits are never verified pairwise. Instead,
each side hashes the tokens of every match *pattern* allowed by a window around the seed. Items are
aggregated by that signature, so each document signature joins to at most one row.

In scripts written without spaces between words, each character and its combining marks form a
token. An item shorter than every mask uses the hash of all its tokens as its seed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.columns import null_to_empty, select_id_and_text
from tollbook.llm.sieve import BloomFilter, exclude_documents
from tollbook.operators.skew import skew_join, measured
from tollbook.sources.scratch import materialize, materialize_with_metric

_LETTERS = r"\p{L}\p{M}\p{N}"
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"  # Thai, Lao, Myanmar and Khmer
    r"\x{3005}-\x{312F}\x{31F0}-\x{31FF}\x{FF66}-\x{FF9F}"  # Kana and Bopomofo
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"  # Han
)
_TOKEN_PATTERN = rf"[{_LETTERS}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTERS}]\p{{M}}*"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. In a mask, `1` selects a token and `0` skips it.

    Attributes:
        min_item_tokens: Shorter items may match by chance, so they are reported but do not count
            as contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if not all(
            len(m) <= self.window and m[:1] == m[-1:] == "1" for m in self.masks
        ):
            raise ValueError(
                "a mask must select its first and last token and fit into the window"
            )
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seeds):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def agreeing(self) -> int:
        """The minimum number of matching tokens in a window."""
        return self.window - self.substitutions

    def patterns(self, short_lengths: Sequence[int]) -> dict[str, list[list[int]]]:
        """Map each mask to the patterns that verify its hits, as token offsets from the seed.

        Each window match pattern is assigned to one seed that it leaves intact, as is each length
        of item that must match in full. A pattern that no mask fits gets a contiguous mask.
        """
        window_patterns = [
            (0, *rest)
            for rest in combinations(range(1, self.window), self.agreeing - 1)
        ]
        patterns_by_mask: dict[str, list[list[int]]] = {}
        for pattern in (*window_patterns, *map(range, short_lengths)):
            intact_seeds = (
                (mask, start)
                for mask in self.masks
                for start in range(self.lead + 1)
                if all(start + offset in pattern for offset in _mask_offsets(mask))
            )
            mask, start = next(intact_seeds, ("1" * len(pattern), 0))
            patterns_by_mask.setdefault(mask, []).append(
                [position - start for position in pattern]
            )
        return patterns_by_mask


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return one row per alignment of a `doc_id` and an `item_id` that contains an overlap.

    `doc_start` and `item_start` are the zero-based positions of the first matching token, and
    `n_tokens` spans through the last. Window positions past the end of either text count as
    substitutions. An item too short to match that way is still found if it occurs in full, even if
    it is a single token. Matches that occur more than once in the benchmark are aligned with the
    first occurrence, ordered by item and then position. `shared_by` is the maximum number of items
    that share any one of the overlap's windows.

    Null texts and texts without tokens match nothing, and long texts are not truncated. Duplicate
    rows count once. Documents without an id are dropped; items without one are reported with a null
    `item_id`. Other columns are ignored, and either input may be empty.
    """
    seeds = seeds or SpacedSeeds()
    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    patterns = seeds.patterns(_collect_short_item_lengths(items, seeds))
    seed_columns = ["seed", "mask", "position", _context(seeds).alias("context")]
    item_seeds, seed_count = materialize_with_metric(
        _explode_seeds(items, seeds, list(patterns), are_items=True).select(
            "item_id", "length", *seed_columns
        ),
        "test-seeds",
        F.count("*"),
    )
    doc_hits = BloomFilter(item_seeds, ["seed"], seed_count).keep(
        _explode_seeds(select_id_and_text(docs), seeds, list(patterns))
    )
    doc_hits = materialize(doc_hits.select("doc_id", *seed_columns), "training-seeds")
    item_hits = skew_join(
        item_seeds, measured(doc_hits.select("seed").distinct()), ["seed"], "semi"
    )
    signatures = materialize(
        _aggregate_by_signature(_explode_signatures(item_hits, seeds, patterns), seeds),
        "signatures",
    )
    verified = skew_join(
        _explode_signatures(doc_hits, seeds, patterns),
        signatures,
        ["signature"],
        "inner",
    )
    shift = F.col("first") - F.col("item_first")
    return (
        verified.groupBy("doc_id", "item_id", shift.alias("shift"))
        .agg(
            F.min("first").alias("doc_start"),
            *(F.max(name).alias(name) for name in ("last", "shared_by")),
        )
        .select(
            "doc_id",
            "item_id",
            "doc_start",
            (F.col("doc_start") - F.col("shift")).alias("item_start"),
            (F.col("last") - F.col("doc_start") + 1).alias("n_tokens"),
            "shared_by",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Report whether each `doc_id` is `contaminated`, using the rules of `find_overlaps`.

    `n_items` counts the items aligned with the document. `item_id`, `overlap_tokens` and
    `shared_by` describe its longest overlap, with ties broken by the smallest `item_id`. Items too
    short to count as contamination are included only in `n_short_items`.
    """
    seeds = seeds or SpacedSeeds()
    is_contaminating = F.col("n_tokens") >= _min_match_tokens(seeds)
    item = F.struct("item_id")
    overlap = F.struct(-F.col("n_tokens"), "item_id", "n_tokens", "shared_by")
    longest = F.min(F.when(is_contaminating, overlap))
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.when(is_contaminating, item)).alias("n_items"),
            longest["item_id"].alias("item_id"),
            longest["n_tokens"].alias("overlap_tokens"),
            longest["shared_by"].alias("shared_by"),
            F.count_distinct(F.when(~is_contaminating, item)).alias("n_short_items"),
        )
    )
    report = (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(overlap_stats, "doc_id", "left")
    )
    return report.select(
        "doc_id",
        F.isnotnull("overlap_tokens").alias("contaminated"),
        *overlap_stats.columns[1:],
    ).fillna(0, ["n_items", "overlap_tokens", "shared_by", "n_short_items"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    seeds = seeds or SpacedSeeds()
    eligible_items = benchmark.filter(F.size(_tokenize()) >= _min_match_tokens(seeds))
    return exclude_documents(docs, find_overlaps(docs, eligible_items, seeds))


def _min_match_tokens(seeds: SpacedSeeds) -> int:
    return min(seeds.min_item_tokens, seeds.agreeing)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _collect_short_item_lengths(items: DataFrame, seeds: SpacedSeeds) -> list[int]:
    """Collect the distinct token counts of non-empty items too short for a window match."""
    lengths = items.select(F.size(_tokenize()).alias("length"))
    short_lengths = lengths.filter(F.col("length").between(1, seeds.agreeing - 1))
    return sorted(row.length for row in short_lengths.distinct().collect())


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, masks: Sequence[str], are_items: bool = False
) -> DataFrame:
    """Explode each text into one `seed` row per `mask` index and `position`.

    Each row references the hashed `tokens` of its text, which are null-padded at both ends. Spark's
    generated code passes that array along without copying it, so callers slice it with `_context`
    before the rows are materialized or shuffled.

    Args:
        are_items: If true, masks generated for short items apply only where they cover the
            entire text.
    """
    padding = F.array_repeat(F.lit(None).cast("bigint"), seeds.window)
    tokens = F.concat(
        padding, F.transform(_tokenize(), lambda word: F.xxhash64(word)), padding
    )
    length = F.size("tokens") - 2 * seeds.window
    position = F.col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = [
            F.get("tokens", position + (seeds.window + offset))
            for offset in _mask_offsets(mask)
        ]
        mask_fits = position + len(mask) <= length
        if are_items and mask not in seeds.masks:
            mask_fits &= length == len(mask)
        return F.when(mask_fits, F.xxhash64(F.lit(mask_index), *seed_tokens))

    seed_hashes = F.array(
        *(hash_seed(*indexed_mask) for indexed_mask in enumerate(masks))
    )
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("position", F.explode(F.sequence(F.lit(0), length)))
        .select("*", F.posexplode(seed_hashes).alias("mask", "seed"))
        .filter(F.isnotnull("seed"))
        .withColumn("length", length)
    )


def _context(seeds: SpacedSeeds) -> Column:
    """Slice `tokens` to cover every window that can contain the seed at `position`."""
    start = F.col("position") + (seeds.window - seeds.lead + 1)
    return F.slice("tokens", start, seeds.lead + seeds.window)


def _explode_signatures(
    hits: DataFrame, seeds: SpacedSeeds, patterns: dict[str, list[list[int]]]
) -> DataFrame:
    """Emit one row per seed and pattern, with its `signature` and `first` and `last` positions."""
    # Pad shorter patterns by repeating their last offset, so one expression can hash them all.
    padded_patterns = [
        [
            offsets + offsets[-1:] * (seeds.agreeing - len(offsets))
            for offsets in mask_patterns
        ]
        for mask_patterns in patterns.values()
    ]
    pattern_lookup = F.from_json(
        F.lit(json.dumps(padded_patterns)), "array<array<array<int>>>"
    )
    offsets = [F.get("offsets", index) for index in range(seeds.agreeing)]
    tokens = [F.get("context", seeds.lead + offset) for offset in offsets]
    return (
        hits.select(
            "*", F.posexplode(F.get(pattern_lookup, "mask")).alias("pattern", "offsets")
        )
        .filter(tokens[0].isNotNull() & tokens[-1].isNotNull())
        .select(
            *hits.drop("seed", "mask", "position", "context").columns,
            F.xxhash64("mask", "pattern", *tokens).alias("signature"),
            (F.col("position") + offsets[0]).alias("first"),
            (F.col("position") + offsets[-1]).alias("last"),
        )
    )


def _aggregate_by_signature(
    item_signatures: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each signature's first occurrence in the benchmark and its distinct item count."""
    span = F.col("last") - F.col("first") + 1
    occurrence = F.struct("item_id", F.col("first").alias("item_first"))
    return (
        item_signatures.filter(span >= F.least("length", F.lit(seeds.agreeing)))
        .groupBy("signature")
        .agg(
            F.min(occurrence).alias("place"),
            F.count_distinct(F.struct("item_id")).alias("shared_by"),
        )
        .select("signature", "place.*", "shared_by")
    )
