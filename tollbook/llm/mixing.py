"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target share of the output size divided by its current size. The
number of copies of each document is Poisson-distributed with that rate as its mean. The count is
derived from a hash of the document, so it is deterministic across runs, partitionings and task
retries.

Sizes are measured in characters, plus one per document for the end-of-document marker.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.columns import null_to_empty, unique_column_name
from tollbook.operators.skew import skew_join
from tollbook.session import shuffle_partitions
from tollbook.sources.scratch import materialize, materialize_with_metric

# Truncate the distribution this many standard deviations from the mean, plus a constant for small
# means. The tail probability beyond that is below the resolution of a 53-bit uniform value.
_TAIL_DEVIATIONS = 9
_TAIL_COUNTS = 12
_UNIFORM_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    scale: float = 1.0,
) -> DataFrame:
    """Return the `size`, target `share` and required sampling `rate` for each `source`.

    A null source is treated as the empty string.

    Args:
        weights: Relative target weight per source. Unlisted sources get rate 0, and the weights of
            sources with no documents are redistributed proportionally.
        temperature: If `weights` is omitted, each source is weighted by size ** (1 / temperature).
            1 preserves the current proportions; higher values make them more uniform.
        scale: Output size as a multiple of the size of `docs`.
    """
    if (
        temperature <= 0
        or scale < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and no weight or scale negative"
        )
    sizes = docs.groupBy(null_to_empty("source").alias("source")).agg(
        F.sum(F.length(null_to_empty("text")) + 1).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted = sizes.join(target_weights, "source", "left")
    sources, (total_size, total_weight) = materialize_with_metric(
        weighted, "sources", F.array(F.sum("size").cast("double"), F.sum("weight"))
    )
    share = F.coalesce(F.col("weight") / (total_weight or 1.0), F.lit(0.0))
    rate = share * (scale * (total_size or 0.0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at the `rate` of its `source` and return the copies in random order.

    Adds a zero-based `copy_no` and a `shuffle_key` that orders rows within and across partitions,
    replacing existing columns with those names. Sources without a rate produce no rows. Null ids,
    texts and sources are sampled like any other value, duplicate rows each get the same number of
    copies, and empty input produces empty output.
    """
    join_key = unique_column_name(docs, "_source")
    cdf_col = unique_column_name(docs, "_distribution")
    distributions = materialize(
        _build_poisson_cdf_tables(rates).toDF(join_key, cdf_col), "poisson"
    )
    docs_with_cdf = skew_join(
        docs.withColumn(join_key, null_to_empty("source")),
        distributions,
        [join_key],
        "inner",
    )
    hash_inputs = [F.lit(seed), F.col("doc_id"), null_to_empty("text")]
    uniform_col = unique_column_name(docs, "_uniform")
    num_copies = _poisson_quantile(F.col(cdf_col), F.col(uniform_col))
    resampled = (
        docs_with_cdf.withColumn(
            uniform_col,
            F.explode(F.array(_hash_to_unit_interval(F.xxhash64(*hash_inputs)))),
        )
        .withColumn(
            "copy_no",
            F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
        )
        .withColumn(
            "shuffle_key", _hash_to_unit_interval(F.xxhash64(*hash_inputs, "copy_no"))
        )
        .drop(join_key, cdf_col, uniform_col)
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = shuffle_partitions(docs.sparkSession)
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return resampled.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (`cumulative`), starting at its minimum count (`least`)."""
    rate, count = F.col("rate"), F.col("count")
    half_width = _TAIL_DEVIATIONS * F.sqrt(rate) + _TAIL_COUNTS
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    # P(count) = P(count - 1) * rate / count. Accumulating in log space from the minimum count
    # avoids exp(-rate), which underflows to zero for large rates.
    log_ratio = F.when(
        count > F.min(count).over(source_window), F.log(rate / count)
    ).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select(
            null_to_empty("source").alias("source"),
            "rate",
            F.explode(counts).alias("count"),
        )
        .withColumn("step", log_ratio)
        .withColumn("mass", F.exp(F.sum("step").over(cumulative_window)))
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.struct(
                F.min(count).alias("least"),
                F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
            )
        )
    )


def _poisson_quantile(cdf: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `uniform`, in [0, 1)."""
    return cdf["least"] + F.size(
        F.filter(cdf["cumulative"], lambda prob: prob <= uniform)
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
