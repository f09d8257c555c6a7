"""Set similarity join for finding phones that dial nearly the same numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import is_not_blank, is_outgoing
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize


def find_similar_profiles(
    records_df: DataFrame, min_jaccard: float = 0.5, min_numbers: int = 6
) -> DataFrame:
    """Find all phone pairs whose dialled numbers have a Jaccard similarity >= `min_jaccard`.

    The result is exact and uses prefix and positional filtering (Xiao, Wang, Lin and Yu: Efficient
    Similarity Joins for Near Duplicate Detection). A pair's overlap is bounded by the popularity
    rank of its rarest shared number in either profile. Candidates are therefore joined only on
    numbers that are rare in both profiles, which avoids joining on numbers that everyone dials.
    """
    ranked_df = _rank_shared_numbers(records_df, min_numbers)
    size, rank = F.col("size"), F.col("rank")
    index_prefix_df = _add_side_suffix(
        ranked_df.filter(_jaccard(rank, size, size) >= min_jaccard), "a"
    )
    probe_prefix_df = _add_side_suffix(
        ranked_df.filter(rank / size >= min_jaccard), "b"
    )
    pair_cols = ["un_a", "un_b", "size_a", "size_b"]
    sizes = F.col("size_a"), F.col("size_b")
    candidates_df = materialize(
        skew_join(probe_prefix_df, index_prefix_df, ["dialled"], "inner")
        .filter(F.struct("size_a", "un_a") < F.struct("size_b", "un_b"))
        .filter(_jaccard(F.least("rank_a", "rank_b"), *sizes) >= min_jaccard)
        .select(*pair_cols)
        .distinct(),
        "candidates",
    )
    numbers_a_df = skew_join(
        candidates_df, ranked_df.select(F.col("un").alias("un_a"), "dialled"), ["un_a"]
    )
    numbers_b_df = ranked_df.select(F.col("un").alias("un_b"), "dialled")
    return (
        numbers_a_df.join(numbers_b_df, ["un_b", "dialled"], "semi")
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("un_a", "un_b").alias("un_a"),
            F.greatest("un_a", "un_b").alias("un_b"),
            "shared",
            _jaccard(F.col("shared"), *sizes).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _rank_shared_numbers(records_df: DataFrame, min_numbers: int) -> DataFrame:
    """Rank shared numbers by descending popularity within each profile of size >= `min_numbers`."""
    outgoing_df = records_df.filter(
        is_outgoing() & is_not_blank("un") & is_not_blank("bn")
    )
    dialled_df = outgoing_df.select("un", dialled_number(F.col("bn")).alias("dialled"))
    dialled_df = materialize(dialled_df.distinct(), "dials")
    sizes_df = (
        dialled_df.groupBy("un")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_numbers)
    )
    rarity_df = dialled_df.groupBy("dialled").agg((-F.count("*")).alias("rarity"))
    shared_df = skew_join(
        dialled_df, rarity_df.filter(F.col("rarity") < -1), ["dialled"], "inner"
    )
    shared_df = materialize(
        skew_join(shared_df, sizes_df, ["un"], "inner"), "shared-dials"
    )
    ranked_df = with_running_aggregates(
        shared_df,
        ["un"],
        ["rarity", "dialled"],
        {"rank": RunningAggregate(F.sum, F.lit(1))},
    )
    return materialize(ranked_df.drop("rarity"), "ranked-dials")


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("un", "size", "rank")}
    )


def _jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return overlap / (size_a + size_b - overlap)
