"""Parsing the lines of published billing files into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import blank_to_null
from tollbook.functions.times import from_digits
from tollbook.schemas import BILLED_RECORD

LINE_KEY = ["file_name", "line_no"]

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


def parse_lines(archive: DataFrame) -> DataFrame:
    """Add each line's validation error (`problem`) and typed fields, which are null if invalid.

    Fields are unquoted, so an embedded separator or line break causes a field count error.
    Duplicate archive rows are preserved. A single regex validates the whole line, so downstream
    queries only cast the fields that they use.
    """
    separator = codes.FIELD_SEPARATOR
    line = F.col("line")
    prefix = F.substring_index(
        line, separator, list(BILLED_RECORD).index("starttime") + 1
    )
    start_time = from_digits(F.substring_index(prefix, separator, -1))
    parse_error = (
        F.when(line.rlike(_line_pattern()), F.when(start_time.isNull(), "bad_time"))
        .when(F.size(F.split(line, separator)) != len(BILLED_RECORD), "field_count")
        .otherwise("bad_number")
    )

    def parse_field(position: int, dtype: str) -> Column:
        text = blank_to_null(F.get("fields", position))
        return from_digits(text) if dtype == "timestamp_ntz" else text.cast(dtype)

    # The explode blocks predicate pushdown, which would duplicate the validation in every filter.
    return (
        archive.withColumn("problem", F.explode(F.array(parse_error)))
        .withColumn("fields", F.when(F.isnull("problem"), F.split(line, separator)))
        .select(
            *archive.columns,
            "problem",
            *(
                parse_field(n, dtype).alias(name)
                for n, (name, dtype) in enumerate(BILLED_RECORD.items())
            ),
        )
    )


def get_valid_lines(archive: DataFrame) -> DataFrame:
    """Return the parsed lines that pass validation, preserving duplicates."""
    return parse_lines(archive).filter(F.isnull("problem")).drop("problem")


def get_distinct_valid_lines(archive: DataFrame, *columns: str) -> DataFrame:
    """Select the key and given columns of valid lines, removing duplicates from reloaded files."""
    return get_valid_lines(archive).select(*LINE_KEY, *columns).distinct()


def _line_pattern() -> str:
    """Build a regex for a line with all fields, each integer in range or (except `id`) empty."""
    field_end = rf"(?={codes.FIELD_SEPARATOR}|\z)"
    field_patterns = []
    for name, dtype in BILLED_RECORD.items():
        if dtype in _INTEGER_BITS:
            bound = 2 ** (_INTEGER_BITS[dtype] - 1)
            choices = [
                _bounded_integer_pattern(bound - 1),
                f"-{_bounded_integer_pattern(bound)}",
            ]
            choices += [] if name == "id" else [""]
            field_patterns.append(f"(?>(?:{'|'.join(choices)}){field_end})")
        else:
            field_patterns.append(f"[^{codes.FIELD_SEPARATOR}]*+")
    return rf"\A{codes.FIELD_SEPARATOR.join(field_patterns)}\z"


def _bounded_integer_pattern(limit: int) -> str:
    """Build a regex for integers from 0 to `limit`, comparing by length and then digit by digit."""
    digits = str(limit)
    below_limit = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*?(?:[0-9]{{1,{len(digits) - 1}}}+|{'|'.join(below_limit)}|{digits})"
