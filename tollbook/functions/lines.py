"""Formatting, encoding and decoding for billing files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.schemas import BILLED_RECORD

# Spark only supports the billing file charset when a session-wide legacy config is enabled.
# Latin-1 maps characters to bytes one to one, so translating the upper half (128-255) is enough.
_BYTE_CODEC = "ISO-8859-1"
_UPPER_HALF = bytes(range(128, 256)).decode(codes.FILE_ENCODING, errors="ignore")
_UPPER_HALF_AS_LATIN = _UPPER_HALF.encode(codes.FILE_ENCODING).decode(_BYTE_CODEC)


def render_line() -> Column:
    """Join the billing fields in schema order, unquoted and with nulls as empty strings."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in BILLED_RECORD
    )
    return F.concat_ws(codes.FIELD_SEPARATOR, *fields)


def file_name(min_id: Column, record_count: Column) -> Column:
    """Build the billing file name for a batch."""
    return F.format_string(codes.FILE_NAME_FORMAT, min_id, record_count)


def encode_line(text: Column) -> Column:
    """Encode a line in the billing file charset, replacing unsupported characters with '?'."""
    # Java scans character class members linearly; the lookahead skips that scan for ASCII.
    sanitized = F.regexp_replace(text, rf"(?![\x00-\x7F])[^{_UPPER_HALF}]", "?")
    encoded = F.encode(
        F.translate(sanitized, _UPPER_HALF, _UPPER_HALF_AS_LATIN), _BYTE_CODEC
    )
    return F.when(_is_ascii(text), text.cast("binary")).otherwise(encoded)


def decode_line(raw_bytes: Column) -> Column:
    """Decode a billing file line from bytes to a string."""
    text = F.decode(raw_bytes, _BYTE_CODEC)
    return F.when(_is_ascii(text), text).otherwise(
        F.translate(text, _UPPER_HALF_AS_LATIN, _UPPER_HALF)
    )


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)
