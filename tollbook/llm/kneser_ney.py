"""Interpolated Kneser-Ney character models, estimated in Spark and stored in sorted hash arrays.

Text is normalised to lowercase letters, with each run of other characters collapsed to one space.
An n-gram packs up to four of these 16-bit symbols into a long, with the last in the lowest bits.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.arrays import hash_uint64

ORDER = 4
DISCOUNT = 0.75
SYMBOL_BITS = 16

_SPACE = ord(" ")
# Only the first four Unicode planes contain letters.
_CODE_POINTS = 0x40000
# Letters that do not fit in 16 bits share symbols in the otherwise unused surrogate range.
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class HashArray:
    """A lookup table from n-gram to value, using binary search over sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table from distinct n-grams and their values."""
        hashes = hash_uint64(ngrams)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each n-gram, or `default` if it is missing."""
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        hashes = hash_uint64(ngrams)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with lookup tables for each order, starting at 1.

    Attributes:
        shares: The discounted probability of each n-gram.
        leftovers: The backoff weight of each history.
    """

    shares: tuple[HashArray, ...]
    leftovers: tuple[HashArray, ...]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given the preceding symbols."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            suffixes = ngrams & np.uint64((1 << SYMBOL_BITS * order) - 1)
            probability = (
                discounted_probs.get(suffixes, 0)
                + backoff_weights.get(suffixes >> SYMBOL_BITS, 1) * probability
            )
        return probability


def extract_ngrams(text: str) -> np.ndarray:
    """Return the n-gram ending at each symbol, or an empty array if the text has no letters."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint64)
    code_points = np.frombuffer(
        f"{' ' * (ORDER - 1)}{text} ".encode("utf-32-le"), np.uint32
    )
    symbols = _build_symbol_table().take(code_points, mode="clip")
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[: ORDER - 1] = True
    symbols = symbols[keep_mask]
    ngrams = np.zeros(len(symbols) - ORDER + 1, np.uint64)
    for offset in range(ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    return ngrams


def estimate_models(counts: DataFrame) -> dict[str, CharacterModel]:
    """Estimate one model per `lang`, sorted by name, from the `count` of each highest-order `gram`.

    No pruning is applied, so the models hold up to four entries per input n-gram.
    """
    ngrams = (
        compute_discounted_probabilities(counts)
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    return {
        lang: _build_model(ngrams[ngrams["lang"] == lang])
        for lang in sorted(ngrams["lang"].unique())
    }


def compute_discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the discounted probability (`share`) of each n-gram suffix given its history.

    Returns one row per `lang`, `order` and suffix (`end`).
    """
    suffixes = [
        F.struct(
            F.lit(order).alias("order"),
            ngram_suffix(order).alias("end"),
            ngram_suffix(order + 1).alias("wider"),
        )
        for order in range(1, ORDER + 1)
    ]
    adjusted_count = F.when(F.col("order") == ORDER, F.col("uses")).otherwise(
        F.col("continuations")
    )
    history_window = Window.partitionBy(
        "lang", "order", F.shiftrightunsigned("end", SYMBOL_BITS)
    )
    return (
        counts.select("lang", "count", F.inline(F.array(*suffixes)))
        .groupBy("lang", "order", "end")
        .agg(
            F.sum("count").alias("uses"),
            F.count_distinct("wider").alias("continuations"),
        )
        .withColumn(
            "share",
            (adjusted_count - DISCOUNT) / F.sum(adjusted_count).over(history_window),
        )
        .select("lang", F.col("order").cast("tinyint"), "end", "share")
    )


def ngram_suffix(order: int) -> Column:
    """Return the last `order` symbols of the `gram` column."""
    ngram = F.col("gram")
    return ngram if order >= ORDER else ngram.bitwiseAND((1 << SYMBOL_BITS * order) - 1)


def _build_model(ngrams: pd.DataFrame) -> CharacterModel:
    discounted_probs, backoff_weights = [], []
    for order in range(1, ORDER + 1):
        # Sort so that the floating-point sums do not depend on input row order.
        order_ngrams = ngrams[ngrams["order"] == order].sort_values("end")
        suffixes = order_ngrams["end"].to_numpy().astype(np.uint64)
        probs = order_ngrams["share"].to_numpy()
        histories, history_indices = np.unique(
            suffixes >> SYMBOL_BITS, return_inverse=True
        )
        discounted_probs.append(HashArray.of(suffixes, probs))
        backoff_weights.append(
            HashArray.of(histories, 1 - np.bincount(history_indices, probs))
        )
    return CharacterModel(tuple(discounted_probs), tuple(backoff_weights))


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol: lowercase for letters and marks, otherwise a space."""
    symbols = np.full(_CODE_POINTS, _SPACE, np.uint16)
    for code_point in range(_CODE_POINTS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            fits_in_symbol = lower < 1 << SYMBOL_BITS
            symbols[code_point] = (
                lower if fits_in_symbol else _SURROGATES[lower % len(_SURROGATES)]
            )
    return symbols
