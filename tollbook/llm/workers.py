"""Helpers for running vectorized Arrow functions on the executors."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tollbook.llm.arrays import iter_bounded_slices
from tollbook.sources.shipping import ship_library


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a non-null string column.

    `func` receives rows in slices of about one megabyte of text, so its memory usage scales with
    the longest string rather than Spark's batch size.
    """
    ship_library(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[slc] for column in columns)) for slc in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)
