"""A persistent id index that lets a job read only the blocks its own records fall into.

Ids increase roughly with arrival time, so a batch of the feed touches few blocks, and a record that
arrives days late adds one more. Blocks are assigned round-robin to a fixed number of buckets, which
are the partitions of the table, and are sorted within the files of each bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.id_sets import IdSet, bitmap_word_index
from tollbook.sources.store import PartitionFilter, Transaction

# A block covers about a million ids.
_WORDS_PER_BLOCK_BITS = 14
_NUM_BUCKETS = 64

# Limits on the cost of pruning a read. Exceeding them scans more data but gives the same result.
_MAX_BLOCKS = 250_000
_MAX_RANGES = 32


class IdIndex:
    """An id index backed by one table of a store. The table need not exist yet."""

    def __init__(self, txn: Transaction, table: str) -> None:
        self._work = txn
        self._table = table

    def near(self, records: DataFrame) -> IdSet:
        """Return a subset of the index that includes every indexed id found in `records`."""
        if not self._work.has(self._table):
            return IdSet.of(records.limit(0))
        word_index = bitmap_word_index()
        block_ranges = (
            records.groupBy(_block_index(word_index))
            .agg(F.min(word_index), F.max(word_index))
            .dropna()
        )
        blocks = sorted(block_ranges.take(_MAX_BLOCKS + 1))
        if len(blocks) > _MAX_BLOCKS:
            return IdSet(self._work.read(self._table))
        buckets = {str(block % _NUM_BUCKETS) for block, _, _ in blocks}
        range_filters = (
            F.col("word").between(*bounds)
            for bounds in _coalesce_ranges([row[1:] for row in blocks])
        )
        bucket_rows = self._work.read(self._table, buckets.__contains__)
        return IdSet(
            bucket_rows.filter(reduce(Column.__or__, range_filters, F.lit(False)))
        )

    def add(self, records: DataFrame) -> None:
        """Append the ids of `records` without reading or rewriting existing data."""
        self._write(IdSet.of(records), only=lambda bucket: False)

    def remove(self, records: DataFrame) -> None:
        """Remove the ids of `records`, rewriting the buckets that contain them."""
        buckets = set(
            records.agg(F.collect_set(_bucket_key(bitmap_word_index()))).first()[0]
        )
        existing_ids = IdSet(self._work.read(self._table, buckets.__contains__))
        self._write(existing_ids - IdSet.of(records), buckets.__contains__)

    def _write(self, ids: IdSet, only: PartitionFilter) -> None:
        bucketed_words = ids.words.withColumn("shelf", _bucket_key(F.col("word"))).hint(
            "rebalance", "shelf"
        )
        sorted_words = bucketed_words.sortWithinPartitions("shelf", "word")
        self._work.replace(
            self._table, sorted_words, F.col("shelf"), only, without=["shelf"]
        )


def _block_index(word_index: Column) -> Column:
    return F.shiftright(word_index, _WORDS_PER_BLOCK_BITS)


def _bucket_key(word_index: Column) -> Column:
    return F.pmod(_block_index(word_index), F.lit(_NUM_BUCKETS)).cast("string")


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_MAX_RANGES` ranges, splitting at the widest gaps."""
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = (
        [ranges[0][0], *(bound for gap in widest_gaps for bound in gap), ranges[-1][1]]
        if ranges
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))
