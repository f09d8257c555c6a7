"""Pre-filter rows by another table's join keys without shuffling them.

Most joins between a corpus and a list of IDs match few documents. Filtering before the join keeps
the other texts out of the shuffle. The filter is a blocked Bloom filter of bounded size, so it can
be broadcast regardless of the key count: too many keys only send more false positives to the exact
check that follows, and never change the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.columns import drop_null_doc_ids, unique_column_name
from tollbook.sources.scratch import materialize

# Session config for the Bloom filter size in 64-bit words. Allow one word per eight or so keys.
BLOOM_WORDS_CONF = "spark.tollbook.sieveWords"

_DEFAULT_WORDS = 1 << 19
_MAX_GROWTH_FACTOR = 32
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over key columns. Probed DataFrames must use the same column names.

    Args:
        n_keys: The number of keys. Pass it when false positives are expensive; the filter then
            scales with it, up to 32 times the configured size.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str], n_keys: int = 0) -> None:
        base_words = int(
            keys.sparkSession.conf.get(BLOOM_WORDS_CONF, str(_DEFAULT_WORDS))
        )
        n_words = min(max(base_words, n_keys // 2), _MAX_GROWTH_FACTOR * base_words)
        hashed = F.xxhash64(
            *(F.col(name).cast(keys.schema[name].dataType) for name in on)
        )
        self._word = F.pmod(hashed, F.lit(n_words))
        self._mask = reduce(
            Column.bitwiseOR, (_bit_mask(hashed, i) for i in range(_BITS_PER_KEY))
        )
        self._filter = keys.groupBy(self._word).agg(F.bit_or(self._mask))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a flag that is true for every row with a matching key, and a few false positives."""
        word = unique_column_name(df, "_word")
        bits = unique_column_name(df, "_bits")
        filter_df = F.broadcast(self._filter.toDF(word, bits))
        may_match = F.col(bits).isNotNull() & (
            F.col(bits).bitwiseAND(self._mask) == self._mask
        )
        joined = df.join(filter_df, self._word == F.col(word), "left")
        return joined.withColumn(flag_col, may_match).drop(word, bits)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flag_col = unique_column_name(df, "_passes")
        marked = self.mark(df, flag_col)
        return marked.filter(F.col(flag_col)).drop(flag_col), marked.filter(
            ~F.col(flag_col)
        ).drop(flag_col)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is null or appears in `excluded`."""
    ids = materialize(excluded.select("doc_id"), "unwanted")
    candidates, unmatched = BloomFilter(ids, ["doc_id"]).split(drop_null_doc_ids(docs))
    return unmatched.unionByName(candidates.join(ids, "doc_id", "left_anti"))


def _bit_mask(hashed: Column, index: int) -> Column:
    """Return the single-bit mask selected by 6-bit chunk `index` of a hash, high bits first."""
    bit_position = (
        F.shiftrightunsigned(hashed, 58 - 6 * index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
