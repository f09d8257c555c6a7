"""The toxicity network: from the characters and words of a text to its score, and back.

A word enters through its characters, as the sum of the vectors of its hashed trigrams, and as a
whole, with a vector of its own. Each way also tells how far the word, or its most telling fragment,
leans towards the toxic examples. A bidirectional GRU with attention pooling turns each window of
words into an amount of evidence that is never negative. That of the worst few windows adds up, so
one bad passage is enough however much clean text surrounds it, and so are several doubtful ones.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tollbook.llm.arrays import compute_row_offsets, struct_array
from tollbook.llm.recurrent import ForwardPass, Weights, init_weights, sigmoid
from tollbook.llm.spelling import TRIGRAM_BUCKETS, Spelling

VECTORS = ("trigrams", "words")

# The parts of a word's input. A constant comes last.
_CHARACTERS = slice(0, 12)
_WORD = slice(12, 20)
_LEANINGS = slice(20, 22)
_INPUT_SIZE = _LEANINGS.stop + 1
_HIDDEN_UNITS = 16

_TOP_K_WINDOWS = 4
# The evidence at which a text scores one half.
_EVIDENCE_MIDPOINT = 6.0
_WINDOWS_PER_BATCH = 512

# Everything counted is taken to occur in so many more examples, of the two classes in proportion.
_PRIOR_EXAMPLES = 10
# A log-odds ratio up to this is taken for chance.
_LOG_ODDS_NOISE_FLOOR = 0.5
_NO_EXAMPLE = 2


class Vocabulary:
    """Hashes of words or of fragments, numbered from 1. Number 0 stands for all others.

    Attributes:
        leanings: By kind of text and by number, the log-odds ratio towards toxic examples. For the
            kinds 0 and 1, which are the examples with that label, the text's own count is left out.
            They then look to the network as unseen texts will.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, sizes: list[int]
    ) -> None:
        """Take, by label, the examples that have each hash and the number of all examples."""
        self._hashes = pd.Index(hashes)
        priors = _PRIOR_EXAMPLES * np.add(sizes, 1)[:, None] / (sum(sizes) + 2)
        others = np.maximum(counts - np.eye(_NO_EXAMPLE + 1, 2)[:, :, None], 0)
        ratios = np.diff(np.log1p(others / priors), axis=1)[:, 0]
        leanings = np.maximum(ratios - _LOG_ODDS_NOISE_FLOOR, 0).astype(np.float32)
        self.leanings = np.pad(leanings, ((0, 0), (1, 0)))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash."""
        return self._hashes.get_indexer(hashes) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """A network, what it knows by heart, and its windows: `window` words long, `stride` apart."""

    weights: Weights
    words: Vocabulary
    fragments: Vocabulary
    window: int
    stride: int

    @classmethod
    def untrained(
        cls, words: Vocabulary, fragments: Vocabulary, window: int, stride: int
    ) -> "ToxicityModel":
        """A model with random units and vectors of zero, which scores no text above one half."""
        vectors = {
            "trigrams": np.zeros((TRIGRAM_BUCKETS, _CHARACTERS.stop), np.float32),
            "words": np.zeros(
                (words.leanings.shape[1], _WORD.stop - _WORD.start), np.float32
            ),
        }
        units = init_weights(_INPUT_SIZE, _HIDDEN_UNITS, np.random.default_rng(0))
        units["bias"] += np.log(np.expm1(_EVIDENCE_MIDPOINT / _TOP_K_WINDOWS))
        return cls(units | vectors, words, fragments, window, stride)

    def judge(
        self, texts: pa.Array, labels: pa.Array | None = None, by_leaning: bool = False
    ) -> pa.StructArray:
        """The `score` of each text, and the words of its `worst_windows`, the worst first.

        Args:
            labels: Those of the texts, if they are examples.
            by_leaning: Rank windows by their most suspect word, as an untrained network cannot.
        """
        words = Spelling.of(texts)
        kinds = (
            np.full(len(texts), _NO_EXAMPLE, np.int8)
            if labels is None
            else labels.to_numpy()
        )
        inputs = self._inputs(words, kinds[words.rows])
        rows, places = words.windows(self.window, self.stride)
        if by_leaning:
            logits = inputs[:, _LEANINGS].sum(axis=1)[places].max(axis=0)
        else:
            parts = np.array_split(places, len(rows) // _WINDOWS_PER_BATCH + 1, axis=1)
            logits = np.concatenate([self._run(inputs, part).logits for part in parts])
        ranks = np.arange(len(rows)) - compute_row_offsets(rows, len(texts))[rows]
        worst = np.lexsort((-logits, rows))[ranks < _TOP_K_WINDOWS]
        quotes = pa.ListArray.from_arrays(
            compute_row_offsets(rows[worst], len(texts)), words.quote(places[:, worst])
        )
        return struct_array(
            score=_aggregate_window_scores(logits[worst], rows[worst]),
            worst_windows=quotes,
        )

    def gradients(self, examples: pa.ListArray, labels: np.ndarray) -> Weights:
        """The gradients of the mean cross-entropy of examples, given as their worst windows."""
        words = Spelling.of(examples.flatten())
        rows = examples.value_parent_indices().to_numpy()
        inputs = self._inputs(words, labels[rows][words.rows])
        _, places = words.windows(self.window, self.stride)
        run = self._run(inputs, places)
        errors = (_aggregate_window_scores(run.logits, rows) - labels).astype(
            inputs.dtype
        ) / len(labels)
        of_units, of_steps = run.gradients(errors[rows] * sigmoid(run.logits))
        of_words = of_steps.transpose(2, 0, 1)[places.T >= 0]
        of_trigrams = (of_words[:, _CHARACTERS] * words.scales()).repeat(
            words.lengths, axis=0
        )
        numbers = self.words.numbers(words.hashes)
        return of_units | {
            "trigrams": _scatter_add(
                of_trigrams, words.trigrams, self.weights["trigrams"]
            ),
            "words": _scatter_add(of_words[:, _WORD], numbers, self.weights["words"]),
        }

    def _inputs(self, words: Spelling, kinds: np.ndarray) -> np.ndarray:
        """The input of each word, followed by a row of zeros for padding."""
        numbers = self.words.numbers(words.hashes)
        parts = self.fragments.numbers(words.fragments)
        by_part = self.fragments.leanings[kinds.repeat(words.lengths), parts]
        inputs = np.zeros((len(numbers) + 1, _INPUT_SIZE), self.weights["words"].dtype)
        inputs[:-1, _CHARACTERS] = (
            words.summed(self.weights["trigrams"]) * words.scales()
        )
        inputs[:-1, _WORD] = self.weights["words"].take(numbers, axis=0)
        inputs[:-1, _LEANINGS] = np.c_[
            self.words.leanings[kinds, numbers], words.greatest(by_part)
        ]
        inputs[:-1, -1] = 1
        return inputs

    def _run(self, inputs: np.ndarray, places: np.ndarray) -> ForwardPass:
        return ForwardPass(
            self.weights, inputs.take(places, axis=0).transpose(0, 2, 1), places >= 0
        )


def _aggregate_window_scores(logits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The score of each text from the outputs for its worst windows."""
    return sigmoid(np.bincount(rows, np.logaddexp(0, logits)) - _EVIDENCE_MIDPOINT)


def _scatter_add(rows: np.ndarray, numbers: np.ndarray, like: np.ndarray) -> np.ndarray:
    """A table shaped like another, to whose row of each number the given rows are added."""
    cells = numbers[:, None] * like.shape[1] + np.arange(like.shape[1])
    sums = np.bincount(cells.ravel(), rows.ravel(), like.size)
    return sums.reshape(like.shape).astype(like.dtype)
