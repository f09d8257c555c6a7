"""Unsupervised anomaly scoring for call records.

The baseline consists of one histogram per record type and feature (Goldstein and Dengel:
Histogram-based Outlier Score). It is fitted in a single pass and can identify which feature made
a record anomalous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import (
    blank_to_null,
    is_outgoing,
    net_duration,
    service_tag,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize

_BIN_KEY = ["kind", "trait", "value"]
# Count assigned to values that are missing from the baseline.
_UNSEEN_PSEUDOCOUNT = 0.5


def fit_baseline(records: DataFrame) -> DataFrame:
    """Build histograms of raw call records, counting `records` per `kind`, `trait` and `value`."""
    normalized_df = records.withColumns(
        {"duration": net_duration(), "tag": service_tag()}
    )
    histograms = _unpivot_features(
        deduplicate_records(normalized_df, *_feature_columns())
    ).groupBy(*_BIN_KEY)
    return materialize(histograms.agg(F.count("*").alias("records")), "histograms")


def score_records(
    staged_df: DataFrame, baseline: DataFrame, rarity_threshold: float = 0.001
) -> DataFrame:
    """Score pool rows against the histograms from `fit_baseline`.

    A feature's score is the log ratio of the mode's frequency to the observed value's frequency.
    `score` is the sum over all features, so it is 0 when every feature has its most common value.
    `trait` and `value` identify the highest-scoring feature, and `implausible` is true if that
    value's frequency relative to the mode is below `rarity_threshold`.
    """
    mode_counts = baseline.groupBy("kind", "trait").agg(
        F.max("records").alias("commonest")
    )
    # Unseen record types have no histograms, so fall back to the largest bin count overall.
    max_count = F.coalesce(
        baseline.agg(F.max("records")).scalar(), F.lit(_UNSEEN_PSEUDOCOUNT)
    )
    features = _unpivot_features(staged_df.select("id", *_feature_columns()))
    binned_df = skew_join(
        skew_join(features, baseline, _BIN_KEY), mode_counts, ["kind", "trait"]
    )
    bin_count = F.coalesce("records", F.lit(_UNSEEN_PSEUDOCOUNT))
    feature_score = F.ln(F.coalesce("commonest", max_count) / bin_count)
    top_feature = F.max(F.struct("surprise", "trait", "value"))
    return (
        binned_df.withColumn("surprise", feature_score)
        .groupBy("id")
        .agg(
            F.sum("surprise").alias("score"),
            top_feature["trait"].alias("trait"),
            top_feature["value"].alias("value"),
            (F.exp(-top_feature["surprise"]) < rarity_threshold).alias("implausible"),
        )
    )


def _feature_columns() -> list[Column]:
    called_number = F.substring_index("bn", codes.PAYER_SEPARATOR, 1)
    return [
        F.col("type").alias("kind"),
        F.col("dir").alias("direction"),
        F.col("handlerid").alias("handler"),
        F.hour("starttime").alias("hour"),
        F.col("tag"),
        _power_of_two_bucket(F.col("duration")).alias("duration"),
        _power_of_two_bucket(F.col("ivrdur")).alias("menu_time"),
        _power_of_two_bucket(F.col("recdur")).alias("recording_time"),
        _digit_count(F.col("an")).alias("calling_digits"),
        F.when(is_outgoing(), _digit_count(called_number)).alias("called_digits"),
    ]


def _unpivot_features(features: DataFrame) -> DataFrame:
    string_cols = {
        name: F.coalesce(blank_to_null(F.col(name).cast("string")), F.lit("none"))
        for name in features.columns
        if name != "id"
    }
    return features.withColumns(string_cols).unpivot(
        ["id", "kind"], None, "trait", "value"
    )


def _power_of_two_bucket(number: Column) -> Column:
    """Round a positive number down to a power of two; map zero to 0 and negatives to -1."""
    power = F.pow(2, F.floor(F.log2(number))).try_cast("bigint")
    return F.when(number > 0, power).when(number == 0, 0).when(number < 0, -1)


def _digit_count(number: Column) -> Column:
    """Return the length of a phone number, or -1 if it contains non-digit characters."""
    return F.when(number.rlike(r"[^0-9]"), -1).otherwise(F.zeroifnull(F.length(number)))
