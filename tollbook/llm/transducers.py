"""Text deobfuscation with offset mapping back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# Cyrillic and Greek homoglyphs, paired by position with their Latin equivalents.
_CONFUSABLES = "аеорсухіјѕһԁАВЕКМНОРСТУХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN_EQUIVALENTS = "aeopcyxijshdABEKMHOPCTYXIJSaikvopuABEZHIKMNOPTYX"
# Lookalikes of "." and "-" that Unicode normalization does not map to ASCII.
_PUNCTUATION_MAP = {
    "\N{IDEOGRAPHIC FULL STOP}": ".",
    "\N{MIDDLE DOT}": ".",
    "\N{MINUS SIGN}": "-",
}
# Unicode has no compatibility form of an ASCII character beyond its first two planes.
_MAX_VARIANT_CODE_POINT = 0x1FFFF

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_WORDS)})"
_WORD_TO_SYMBOL = {
    "plus": "+",
    **{word: str(digit) for digit, word in enumerate(_DIGIT_WORDS)},
}

_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot )"
_MARKED_AT = rf"(?:{_OPEN}(?:at|@){_CLOSE}| @ )"
# "at" is a common word, so only match it before a domain whose dot is also obfuscated.
_BARE_AT = rf" at (?=[a-z0-9.-]+{_DOT}[a-z0-9])"
_FLAGS = re.IGNORECASE | re.ASCII


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class AlignedText:
    """The output of a transducer, with the edits that map its offsets back to the input."""

    text: str
    edits: list[_Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the output span `[start, end)` to the corresponding input span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        if next_edit_idx := bisect_right(
            self.edits, offset, key=lambda edit: edit.start
        ):
            edit = self.edits[next_edit_idx - 1]
            if offset < edit.end:
                return edit.source_start, edit.source_end
            offset += edit.source_end - edit.end
        return offset, offset + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces the leftmost non-overlapping matches of a pattern and leaves the rest unchanged."""

    pattern: re.Pattern[str]
    output: Callable[[re.Match[str]], str]

    def __call__(self, text: str) -> AlignedText:
        edits: list[_Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = self.output(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return AlignedText(self.pattern.sub(replace, text), edits)


def deobfuscate(text: str) -> list[AlignedText]:
    """Normalize homoglyphs, spelled-out digits, and obfuscated `@` and `.`, in that order.

    Returns the output of each step that changed the text.
    """
    steps = []
    for transducer in _build_transducers():
        if (step := transducer(text)).edits:
            steps.append(step)
            text = step.text
    return steps


@cache
def disguise_pattern() -> str:
    """Return an RE2 pattern that finds a match in every text that `deobfuscate` would change."""
    return rf"{_homoglyph_class()}|(?i:\b{_DIGIT_WORD}\b|{_DOT}|{_MARKED_AT})"


@cache
def _build_transducers() -> tuple[Transducer, ...]:
    spelled_digits_pattern = rf"\b(?:plus )?{_DIGIT_WORD}\b(?:[ -]{_DIGIT_WORD}\b)*+"
    return (
        Transducer(
            re.compile(_homoglyph_class()), lambda match: _homoglyphs()[match[0]]
        ),
        Transducer(re.compile(spelled_digits_pattern, _FLAGS), _words_to_digits),
        Transducer(
            re.compile(f"({_DOT})|{_MARKED_AT}|{_BARE_AT}", _FLAGS),
            lambda match: "." if match[1] else "@",
        ),
    )


def _words_to_digits(match: re.Match[str]) -> str:
    return "".join(_WORD_TO_SYMBOL[word] for word in re.split("[ -]", match[0].lower()))


@cache
def _homoglyphs() -> dict[str, str]:
    """Map characters to their ASCII equivalents, and invisible characters to the empty string."""
    ascii_map = {
        **dict(zip(_CONFUSABLES, _LATIN_EQUIVALENTS, strict=True)),
        **_PUNCTUATION_MAP,
    }
    for character in map(chr, range(0x80, _MAX_VARIANT_CODE_POINT + 1)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKC", character)
        if category == "Nd":
            ascii_map[character] = str(unicodedata.digit(character))
        elif category == "Pd":
            ascii_map[character] = "-"
        elif category == "Cf":
            ascii_map[character] = ""
        elif len(normalized) == 1 and normalized.isascii():
            ascii_map[character] = normalized
    return ascii_map


@cache
def _homoglyph_class() -> str:
    """Build a regex character class for `_homoglyphs`, using ranges for faster matching."""
    code_points = set(map(ord, _homoglyphs()))
    range_starts = sorted(code for code in code_points if code - 1 not in code_points)
    range_ends = sorted(code for code in code_points if code + 1 not in code_points)
    return (
        "["
        + "".join(
            f"{chr(first)}-{chr(last)}" for first, last in zip(range_starts, range_ends)
        )
        + "]"
    )
