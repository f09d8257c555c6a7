"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the raw text, and again after transducers have normalized homoglyphs, spelled-out
digits and `[at]` or `dot` to plain characters. Spans from the second pass are mapped back through
each transducer, so all offsets are in code points of the source text. This requires a single scan
with no shuffle and runs in time linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tollbook.llm.arrays import as_strings
from tollbook.llm.columns import null_to_empty
from tollbook.llm.transducers import disguise_pattern, deobfuscate
from tollbook.llm.workers import text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = "[0-9@]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match covering the code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `disguised` flag of each PII match in `text`.

    Spans are sorted by kind in `PII_KINDS` order, then by start. Matches in the raw text are always
    included; an obfuscated match is added unless it duplicates one. Null and empty texts have no
    spans. Rows are processed independently, regardless of their other columns, and an existing
    `spans` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(
        "spans",
        text_udf(docs.sparkSession, _scan, _SPANS_SCHEMA)(null_to_empty("text")),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null text becomes the empty string.
    """
    return docs.withColumn(
        "text", text_udf(docs.sparkSession, _redact, "string")(null_to_empty("text"))
    )


def _scan(texts: pa.Array) -> pa.Array:
    # Most texts cannot contain PII, so prefilter with one vectorized search per pass.
    plain_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    obfuscated_mask = pc.match_substring_regex(texts, disguise_pattern()).to_pylist()
    spans_per_text = []
    for text, maybe_plain, maybe_obfuscated in zip(
        as_strings(texts), plain_mask, obfuscated_mask
    ):
        spans = set(_detect(text)) if maybe_plain else set()
        if maybe_obfuscated:
            spans |= {
                span._replace(disguised=True)
                for span in set(_detect_obfuscated(text)) - spans
            }
        spans_per_text.append(
            sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span))
        )
    return pa.array(spans_per_text, _SPANS_ARROW_TYPE)


def _redact(texts: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in zip(as_strings(texts), _scan(texts).to_pylist()):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
            cursor = max(cursor, span["end"])
        redacted.append("".join(parts) + text[cursor:])
    return pa.array(redacted, pa.string())


def _detect_obfuscated(text: str) -> Iterator[Span]:
    """Yield PII spans from the deobfuscated text, with offsets mapped back to the source text."""
    if steps := deobfuscate(text):
        for kind, start, end, _ in _detect(steps[-1].text):
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            yield Span(kind, start, end)


def _detect(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    yield from _find_emails(text)
    yield from _find_valid_matches("ip", _IP, _is_ip_address, text)
    yield from _find_valid_matches("card", _CARD, _is_card_number, text)
    yield from _find_valid_matches(
        "phone", _PHONE, lambda match: 9 <= len(_extract_digits(match)) <= 15, text
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outward from `@` to avoid testing every word as a local part."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()


def _find_valid_matches(
    kind: str, pattern: re.Pattern[str], is_valid: Callable[[str], bool], text: str
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    card_digits = _extract_digits(match)
    if not 13 <= len(card_digits) <= 19:
        return False
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in digits]
