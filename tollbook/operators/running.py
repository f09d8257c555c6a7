"""Skew-resistant running sums, minima and maxima."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tollbook.operators.skew import HotKeySplits

_PIECE = "_piece"
_IS_ROW = "_is_row"
_LEVEL = "_level"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a cumulative aggregate over ordered rows.

    Attributes:
        combine: `F.sum`, `F.min` or `F.max`, or another aggregate that can be applied to its own
            partial results.
        value: The expression to aggregate. Nulls are ignored.
        per: Additional partition columns, for aggregating within subgroups of a key.
        before: Whether to exclude the current row from the window frame.
    """

    combine: Callable[[Column], Column]
    value: Column
    per: tuple[str, ...] = ()
    before: bool = False


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a column per measure, accumulated within each key in ascending order, nulls first.

    Equivalent to a window partitioned by `by`, but each hot key is split into contiguous ranges
    (pieces) that are sorted in separate tasks. Each piece starts with a carry row holding the
    aggregate of the preceding pieces. The rows are still shuffled only once.

    Args:
        df: The input. It is read several times, so materialize it if it is expensive to compute.
        by: The partition columns. If empty, the aggregates run over all rows.
        like: A cheaper DataFrame with similar keys and ordering, used to detect hot keys.
    """
    inputs = {name: f"_{name}_input" for name in measures}
    result = df.withColumns(
        {inputs[name]: measure.value for name, measure in measures.items()}
    )
    measures_by_level: dict[tuple[str, ...], dict[str, RunningAggregate]] = {}
    for name, measure in sorted(measures.items(), key=lambda item: len(item[1].per)):
        measures_by_level.setdefault(measure.per, {})[name] = measure

    partition_keys, sort_keys = list(by), list(order)
    if splits := HotKeySplits(df if like is None else like, by, order):
        hot_df = splits.number(result.filter(splits.is_cut()), _PIECE)
        carry_df = _build_carry_rows(
            hot_df, by, {inputs[name]: measures[name] for name in measures}
        )
        result = splits.number(result, _PIECE).withColumn(_IS_ROW, F.lit(True))
        result = result.unionByName(carry_df, allowMissingColumns=True)
        partition_keys = [*by, _PIECE]
        sort_keys = [_IS_ROW, *order]

    # Process the coarsest grouping level first so that finer levels reuse its partitioning.
    for per, level_measures in measures_by_level.items():
        window = Window.partitionBy(*partition_keys, *per).orderBy(*sort_keys)
        result = result.withColumns(
            {
                name: measure.combine(F.col(inputs[name])).over(
                    _so_far(window, measure.before)
                )
                for name, measure in level_measures.items()
            }
        )
    if splits:
        result = result.filter(F.col(_IS_ROW))
    return result.select(*df.columns, *measures)


def _build_carry_rows(
    hot_df: DataFrame, by: Sequence[str], inputs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build each piece's carry rows, which aggregate the preceding pieces of the same key.

    Grouping sets compute the per-piece totals of all measures in one pass, each at its own
    grouping level. The window over those totals then processes only one row per piece.
    """
    levels = list(dict.fromkeys(measure.per for measure in inputs.values()))
    subkeys = list(dict.fromkeys(column for per in levels for column in per))

    def aggregate_at_level(name: str, measure: RunningAggregate) -> Column:
        matches_level = F.lit(True)
        for column in subkeys:
            matches_level &= F.grouping(column) == int(column not in measure.per)
        return F.when(matches_level, measure.combine(F.col(name))).alias(name)

    totals = hot_df.groupingSets(
        [[*by, *per, _PIECE] for per in levels], *by, *subkeys, _PIECE
    ).agg(F.grouping_id().alias(_LEVEL), *starmap(aggregate_at_level, inputs.items()))
    preceding = _so_far(
        Window.partitionBy(*by, *subkeys, _LEVEL).orderBy(_PIECE), before=True
    )
    return totals.withColumns(
        {
            name: measure.combine(F.col(name)).over(preceding)
            for name, measure in inputs.items()
        }
    ).drop(_LEVEL)


def _so_far(window: WindowSpec, before: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )
