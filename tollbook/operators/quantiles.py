"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.sources.scratch import materialize


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram of `value_col` for each group. Values must not be null.

    Each group and value gets its count (`rows`), inclusive cumulative count (`rows_up_to`) and
    group size (`group_rows`).

    Spark's built-in exact percentile holds all values of a group in one task's memory. This
    counts the values first and then computes the running totals in chunks.
    """
    histogram = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("rows")), "histogram"
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("rows").alias("size"))
    aggregates = {
        "rows_up_to": RunningAggregate(F.sum, F.col("rows")),
        "group_rows": RunningAggregate(F.max, F.col("size")),
    }
    # The size row has a null value, so it sorts first within its group.
    with_sizes = histogram.unionByName(group_sizes, allowMissingColumns=True)
    cumulative = with_running_aggregates(
        with_sizes, group_cols, [value_col], aggregates, like=histogram
    )
    return cumulative.filter(F.isnull("size")).drop("size")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile.

    This is the smallest value with at least `percent` percent of the rows at or below it.
    """
    meets_threshold = F.col("rows_up_to") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))
