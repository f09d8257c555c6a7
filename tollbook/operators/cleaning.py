"""Cleaning the source feed: deduplicating rows and converting empty strings to nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import blank_to_null


def blanks_to_nulls(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls in all string columns."""
    return df.withColumns(
        {
            name: blank_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call record, with its id and the given columns.

    Rows that share an id are exact duplicates, so `distinct` is sufficient. It deduplicates
    map-side first and shuffles only the selected columns.
    """
    return records.select("id", *columns).distinct()
