"""Join and range-splitting helpers for data with skewed keys.

One switchboard can place a third of all calls. These helpers detect such hot keys by sampling and
distribute their rows across tasks. Sampling only affects load balancing, never the results.
"""

import json
import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tollbook.session import shuffle_partitions
from tollbook.sources.scratch import materialize

# Session config key for the minimum number of rows that justifies a separate task.
PIECE_ROWS_CONF = "spark.tollbook.pieceRows"

# Limits on the data collected to the driver, regardless of input size.
MAX_SPLIT_POINTS = 8_000
_MAX_BROADCAST_ROWS = 500_000
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_PIECE = 20

_DEFAULT_PIECE_ROWS = 20_000
_PIECES_PER_PARTITION = 4
_CACHED_PARTITION_BYTES = 8 << 20
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_SEED = 7
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window) ", re.MULTILINE
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, num_broadcasts: int = 1) -> bool:
    """Return whether a DataFrame is within the session's broadcast threshold and the row limit.

    Spark estimates size from compressed files, where a row may take one byte versus a hundred in a
    broadcast. Rows are therefore counted, unless they would fit the limit even at one byte each.

    Args:
        num_broadcasts: Number of broadcasts of this size. Their total must fit the threshold.
    """
    size_bytes = estimated_bytes(df)
    if size_bytes * num_broadcasts > _broadcast_threshold_bytes(df.sparkSession):
        return False
    return size_bytes <= _MAX_BROADCAST_ROWS or df.count() <= _MAX_BROADCAST_ROWS


def measured(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to correct an inflated size estimate, unless it is already small."""
    threshold_bytes = min(
        _broadcast_threshold_bytes(df.sparkSession), _MAX_BROADCAST_ROWS
    )
    return df if estimated_bytes(df) <= threshold_bytes else materialize(df, "measured")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with
    the hot keys salted. Spark's own skew join optimization is not relied on, as it is skipped
    whenever the lookup table comes directly from an aggregation.

    Args:
        how: A join type that never adds unmatched rows of `lookup`: inner, left, semi or anti.
        like: A cheaper DataFrame with roughly the same keys as `facts`, used to detect hot keys.
            If omitted and `facts` needs more than a scan, `facts` is materialized first to avoid
            computing it twice.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if like is None:
        is_expensive = _EXPENSIVE_OPERATOR_PATTERN.search(
            facts._jdf.queryExecution().optimizedPlan().toString()
        )
        facts = like = materialize(facts, "facts") if is_expensive else facts
    salt_column = _SALT
    while salt_column in {name.lower() for name in (*facts.columns, *lookup.columns)}:
        salt_column += "_"
    salting = _Salting(like, on, salt_column)
    replicated = salting.replicate(lookup)
    if _may_auto_broadcast(lookup, on) or (
        how == "inner" and _may_auto_broadcast(facts, on)
    ):
        replicated = replicated.hint("merge")
    return salting.spread(facts).join(replicated, salting.keys, how).drop(salt_column)


class RepeatedLookup:
    """Inner-join one fact table to successive lookup tables in an iterative job.

    If the lookup tables are too large to broadcast, the facts are salted, shuffled and sorted once
    and cached until the `with` block exits.

    Args:
        num_joins: Expected number of similarly sized lookup tables. Every broadcast goes through
            the driver, so the broadcast threshold applies to their combined size.
    """

    def __init__(self, facts: DataFrame, on: Sequence[str], num_joins: int = 1) -> None:
        self._facts = facts
        self._on = list(on)
        self._joins = num_joins
        spark = facts.sparkSession
        required_partitions = estimated_bytes(facts) // _CACHED_PARTITION_BYTES
        cores = spark.sparkContext.defaultParallelism
        self._partitions = min(
            shuffle_partitions(spark), max(cores, required_partitions)
        )
        self._salting: _Salting | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the fact table to a lookup table."""
        if fits_broadcast(lookup, self._joins):
            return self._facts.join(F.broadcast(lookup), self._on)
        if self._salting is None:
            self._salting = _Salting(self._facts, self._on)
            self._placed = (
                self._salting.spread(self._facts)
                .repartition(self._partitions, *self._salting.keys)
                .sortWithinPartitions(*self._salting.keys)
                .persist()
            )
        join_keys = self._salting.keys
        copartitioned = self._salting.replicate(lookup).repartition(
            self._partitions, *join_keys
        )
        return self._placed.join(copartitioned.hint("merge"), join_keys).drop(_SALT)


class _Salting:
    """Detect the hot keys of a fact table and salt them with an extra join key."""

    def __init__(
        self, facts: DataFrame, on: Sequence[str], salt_column: str = _SALT
    ) -> None:
        spark = facts.sparkSession
        piece_rows = _min_piece_rows(spark)
        fraction = min(1.0, _SAMPLES_PER_PIECE / piece_rows)
        hot_keys = (
            facts.select(F.xxhash64(*on).alias(_KEY_HASH))
            .sample(fraction, _SEED)
            .groupBy(_KEY_HASH)
            .count()
            .filter(F.col("count") >= 2 * piece_rows * fraction)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        is_hot = F.xxhash64(*on).isin([row[_KEY_HASH] for row in hot_keys])
        self._salts = F.when(is_hot, shuffle_partitions(spark)).otherwise(1)
        self._salt = salt_column
        self.keys = [*on, salt_column]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt each row by hashing its partition id and id columns, both stable across retries.

        The partition id spreads identical rows, and the id columns spread a key that is
        concentrated in a few partitions.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *_id_columns(facts))
        return facts.withColumn(self._salt, F.pmod(row_hash, self._salts).cast("int"))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt value."""
        return lookup.withColumn(
            self._salt, F.explode(F.sequence(F.lit(0), self._salts - 1))
        )


class HotKeySplits:
    """Split points that divide each hot key's ordered rows into similarly sized ranges (pieces).

    Without key columns, all rows are treated as one hot key. An instance is falsy if no key needs
    splitting.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> None:
        self._key_hash = F.xxhash64(*by) if by else F.lit(0)
        self._position = [self._key_hash.alias(_KEY_HASH), *map(F.col, order)]
        sort_keys = df.select(*self._position)
        self._layout = sort_keys.schema
        self._cuts: list[Row] = []

        row_count = df.count()
        num_partitions = shuffle_partitions(df.sparkSession)
        min_rows = _min_piece_rows(df.sparkSession)
        if not by:
            min_rows = min(min_rows, row_count // num_partitions)
        piece_rows = max(
            1,
            min_rows,
            row_count // min(MAX_SPLIT_POINTS, _PIECES_PER_PARTITION * num_partitions),
        )
        if row_count < 2 * piece_rows:
            return
        stride = min(piece_rows, _SAMPLES_PER_PIECE)
        sample = sorted(sort_keys.sample(stride / piece_rows, _SEED).dropna().collect())
        for _, group in groupby(sample, key=lambda row: row[_KEY_HASH]):
            key_samples = list(group)
            self._cuts += key_samples[
                stride : max(0, len(key_samples) - stride + 1) : stride
            ]

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def is_cut(self) -> Column:
        """Return whether a row's key is split."""
        return self._key_hash.isin(sorted({point[_KEY_HASH] for point in self._cuts}))

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's piece index, which is non-decreasing in sort order within a key."""
        return with_range_index(df, name, self._position, self._cuts, self._layout)


def with_range_index(
    df: DataFrame,
    name: str,
    sort_keys: Sequence[Column],
    split_points: Sequence[Row],
    schema: StructType,
) -> DataFrame:
    """Add the number of sorted split points that are less than or equal to each row's sort key.

    This is a binary search with one projection per step. A higher-order function would be shorter,
    but Spark interprets those, at over ten times the cost.
    """
    points_json = json.dumps([point.asDict() for point in split_points], default=str)
    points_array = F.from_json(F.lit(points_json), ArrayType(schema))
    row_key = F.struct(
        *(value.alias(field) for value, field in zip(sort_keys, schema.names))
    )
    index = F.lit(0)
    for bit in reversed(range(max(1, len(split_points).bit_length()))):
        step = 1 << bit
        increment = F.when(
            F.get(points_array, index + (step - 1)) <= row_key, step
        ).otherwise(0)
        df = df.withColumn(name, index + increment)
        index = F.col(name)
    return df


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _may_auto_broadcast(df: DataFrame, on: Sequence[str]) -> bool:
    """Return whether Spark might auto-broadcast a join side that could exceed the row limit."""
    if estimated_bytes(df) <= _MAX_BROADCAST_ROWS:
        return False
    return estimated_bytes(df.select(*on)) <= _broadcast_threshold_bytes(
        df.sparkSession
    )


def _id_columns(df: DataFrame) -> list[Column]:
    """Return the bigint columns, which are cheap to read and usually distinguish rows."""
    names = [name.lower() for name in df.columns]
    return [
        F.col(f"`{field.name.replace('`', '``')}`")
        for field in df.schema
        if field.dataType == LongType() and names.count(field.name.lower()) == 1
    ]


def _min_piece_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PIECE_ROWS_CONF, str(_DEFAULT_PIECE_ROWS)))
