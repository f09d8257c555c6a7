"""Character n-gram models stored in a table because they are too large to broadcast.

Only the costs of the most frequent n-grams are broadcast. A text's remaining n-grams are joined to
the table, so its cross-entropies match those of the full models.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import as_strings, struct_array
from tollbook.llm.columns import null_to_empty, unique_column_name, expand_struct
from tollbook.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    compute_discounted_probabilities,
    ngram_suffix,
    extract_ngrams,
)
from tollbook.llm.workers import text_udf
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize


@dataclass(frozen=True)
class StoredModels:
    """Table-backed Kneser-Ney models, one per language.

    Attributes:
        langs: The language names, sorted.
        entries: Rows of `lang`, `slot`, `key` and `value`. Slot n holds the discounted
            probabilities for order n, and slot -n holds the backoff weights of their contexts.
        common: The `gram` values whose costs are broadcast.
    """

    langs: list[str]
    entries: DataFrame
    common: DataFrame

    @classmethod
    def estimate(cls, counts: DataFrame, max_numbers: int) -> "StoredModels":
        """Fit models like `estimate_models`, but broadcast at most `max_numbers` values."""
        probs = materialize(compute_discounted_probabilities(counts), "shares")
        order = F.col("order").cast("int")
        contexts = probs.groupBy(
            "lang", -order, F.shiftrightunsigned("end", SYMBOL_BITS)
        )
        entries = probs.select(
            "lang", order, "end", F.col("share").cast("float")
        ).union(contexts.agg((1 - F.sum("share")).cast("float")))
        symbol_counts = dict(counts.groupBy("lang").sum("count").collect())
        # This bounds the broadcast: fewer than k n-grams can each exceed 1/k of the total count.
        threshold = (
            sum(symbol_counts.values()) * (len(symbol_counts) + 1) / max(max_numbers, 1)
        )
        ngram_counts = counts.groupBy("gram").agg(F.sum("count").alias("uses"))
        return cls(
            sorted(symbol_counts),
            materialize(entries.toDF("lang", "slot", "key", "value"), "models"),
            ngram_counts.where(F.col("uses") > threshold).select("gram"),
        )

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Compute the per-language cost in `bits` of the last symbol of each distinct `gram`."""
        orders, lookup_keys = range(1, ORDER + 1), []
        for order in orders:
            suffix = ngram_suffix(order)
            for slot, key in (
                (order, suffix),
                (-order, F.shiftrightunsigned(suffix, SYMBOL_BITS)),
            ):
                lookup_keys.append(
                    F.struct(F.lit(slot).alias("slot"), key.alias("key"))
                )

        def get_slot_value(slot: int, default: float) -> Column:
            value = F.max(F.when(F.col("slot") == slot, F.col("value").cast("double")))
            return F.coalesce(value, F.lit(default))

        probability = F.lit(2.0**-SYMBOL_BITS)
        for order in orders:
            probability = (
                get_slot_value(order, 0.0) + get_slot_value(-order, 1.0) * probability
            )
        distinct_ngrams = materialize(ngrams.select("gram").distinct(), "grams")
        lookups = distinct_ngrams.select("gram", F.inline(F.array(*lookup_keys)))
        # Every language has the empty context, so each n-gram gets a row for every language.
        return materialize(
            skew_join(lookups, self.entries, ["slot", "key"], "inner")
            .groupBy("gram", "lang")
            .agg((-F.log2(probability)).alias("bits"))
            .groupBy("gram")
            .agg(
                F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias(
                    "bits"
                )
            ),
            "costs",
        )

    def with_costs(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a struct with the `symbols` count of `text` and its total `bits` per language."""
        spark = docs.sparkSession
        digest = F.unhex(F.sha2(null_to_empty("text"), 256))
        common = self.costs(self.common).toArrow()
        lookup = pd.Index(common["gram"].to_numpy()), as_matrix(
            common["bits"], len(self.langs)
        )
        lookup_bc = spark.sparkContext.broadcast(lookup)
        schema = "symbols long, bits array<double>, rare array<long>"
        split_udf = text_udf(
            spark, lambda texts: _split_grams(texts, *lookup_bc.value), schema
        )
        texts = docs.select(null_to_empty("text").alias("text")).distinct()
        partials = (
            expand_struct(texts, split_udf("text"))
            .withColumn("digest", digest)
            .drop("text")
        )
        partials = materialize(partials, "texts")

        rare = partials.select("digest", F.explode("rare").alias("gram"))
        rare_costs = skew_join(rare, self.costs(rare), ["gram"]).select(
            "digest", F.lit(0), "bits"
        )
        bits = F.array(*(F.sum(F.col("bits")[i]) for i in range(len(self.langs))))
        key = unique_column_name(docs, f"{output_col}_digest")
        totals = (
            partials.select("digest", "symbols", "bits")
            .union(rare_costs)
            .groupBy(F.col("digest").alias(key))
            .agg(
                F.struct(F.sum("symbols").alias("symbols"), bits.alias("bits")).alias(
                    output_col
                )
            )
        )
        keyed = docs.withColumn(key, digest)
        return skew_join(keyed, materialize(totals, "totals"), [key], like=keyed).drop(
            key
        )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _split_grams(
    texts: pa.Array, common: pd.Index, costs: np.ndarray
) -> pa.StructArray:
    """Return each text's `symbols` count, total `bits` for common n-grams, and `rare` n-grams."""
    symbol_counts, bits, rare = [], [], []
    for text in as_strings(texts):
        ngrams = extract_ngrams(text).view(np.int64)
        indices = common.get_indexer(ngrams)
        matched_indices, counts = np.unique(indices[indices >= 0], return_counts=True)
        symbol_counts.append(len(ngrams))
        bits.append(counts @ costs[matched_indices])
        rare.append(ngrams[indices < 0])
    return struct_array(
        symbols=pa.array(symbol_counts, pa.int64()),
        bits=pa.array(bits, pa.list_(pa.float64())),
        rare=pa.array(rare, pa.list_(pa.int64())),
    )
