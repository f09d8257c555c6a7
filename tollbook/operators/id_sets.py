"""Bitmap-encoded sets of record ids. Dense ids take about two bits each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.skew import fits_broadcast
from tollbook.sources.scratch import materialize

_WORD_BITS = 6
_IDS_PER_WORD = 1 << _WORD_BITS


class IdSet:
    """A set of ids backed by a DataFrame of 64-bit bitmap words.

    Attributes:
        words: Rows of `word`, the index of a range of 64 consecutive ids, and `bits`, the
            membership bitmask for that range. A word index may appear in multiple rows.
    """

    def __init__(self, words: DataFrame) -> None:
        self.words = words

    @classmethod
    def of(cls, df: DataFrame) -> "IdSet":
        """Build a set from the `id` column of a DataFrame."""
        return cls(
            df.groupBy(bitmap_word_index().alias("word")).agg(
                F.bit_or(_bit_mask()).alias("bits")
            )
        )

    def __or__(self, other: "IdSet") -> "IdSet":
        return IdSet(self.words.union(other.words))

    def __sub__(self, other: "IdSet") -> "IdSet":
        combined = self.words.unionByName(
            other.words.toDF("word", "gone"), allowMissingColumns=True
        )
        remaining_bits = F.bit_or("bits").bitwiseAND(
            F.bitwise_not(F.zeroifnull(F.bit_or("gone")))
        )
        return IdSet(
            combined.groupBy("word")
            .agg(remaining_bits.alias("bits"))
            .filter(F.col("bits") != 0)
        )

    def stored(self) -> "IdSet":
        """Materialize the set so that it is computed once and its actual size is known."""
        return IdSet(materialize(self._distinct_words(), "ids"))

    def ids(self) -> DataFrame:
        """Decode the bitmap into an `id` row for each member."""
        bit_position = F.explode(F.sequence(F.lit(0), F.lit(_IDS_PER_WORD - 1)))
        return (
            self.words.withColumn("place", bit_position)
            .filter(F.getbit("bits", "place") == 1)
            .select((F.shiftleft("word", _WORD_BITS) + F.col("place")).alias("id"))
        )

    def members(self, records: DataFrame) -> DataFrame:
        """Return the records whose `id` is in the set."""
        return self._join(records, "semi")

    def others(self, records: DataFrame) -> DataFrame:
        """Return the records whose `id` is not in the set."""
        return self._join(records, "anti")

    def marked(self, records: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each record's `id` is in the set."""
        words = self._distinct_words()
        if fits_broadcast(self.words):
            joined = records.join(
                F.broadcast(words), bitmap_word_index() == words["word"], "left"
            )
            is_member = words["bits"].bitwiseAND(_bit_mask()) != 0
        else:
            members = IdSet(words).ids().withColumn(flag_col, F.lit(True))
            joined = records.join(members.hint("merge"), "id", "left")
            is_member = F.col(flag_col)
        return joined.select(
            *records.columns, is_member.eqNullSafe(True).alias(flag_col)
        )

    def _distinct_words(self) -> DataFrame:
        return self.words.groupBy("word").agg(F.bit_or("bits").alias("bits"))

    def _join(self, records: DataFrame, how: str) -> DataFrame:
        if fits_broadcast(self.words):
            words = F.broadcast(self.words)
            is_member = (bitmap_word_index() == words["word"]) & (
                words["bits"].bitwiseAND(_bit_mask()) != 0
            )
            return records.join(words, is_member, how)
        # Joining on id reuses the shuffle from deduplication. Spark underestimates the exploded ids
        # as being as small as the bitmap, so force a sort-merge join to prevent a broadcast.
        return records.join(self.ids().hint("merge"), "id", how).select(
            *records.columns
        )


def bitmap_word_index() -> Column:
    """Return the index of the bitmap word that contains the bit for `id`."""
    return F.shiftright("id", _WORD_BITS)


def _bit_mask() -> Column:
    bit_position = F.col("id").bitwiseAND(_IDS_PER_WORD - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
