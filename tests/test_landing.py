"""Tests for data sources and the jobs that ingest them into a store."""

from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tollbook.operators.archive import parse_lines
from tollbook.schemas import BILLED_RECORD
from tollbook.plans.ingest import ingest
from tollbook.settings import AS_OF


@pytest.mark.parametrize(
    ("column", "bits"), [("dir", 16), ("subtype", 32), ("duration", 64)]
)
def test_parse_lines_flags_integer_overflow(spark, column, bits):
    bound = 2 ** (bits - 1)
    offsets = [0, *(sign * 10**power for power in range(20) for sign in (1, -1))]
    numbers = [0, *(sign * (bound + offset) for offset in offsets for sign in (1, -1))]
    texts = [f"{number:0{width}d}" for number in numbers for width in (1, 30)]
    fields = dict.fromkeys(BILLED_RECORD, "") | {
        "id": "1",
        "starttime": "20240101000000",
    }
    lines = [(text, ";".join((fields | {column: text}).values())) for text in texts]
    for row in parse_lines(
        spark.createDataFrame(lines, "text string, line string")
    ).collect():
        in_range = -bound <= int(row.text) < bound
        expected = (None, int(row.text)) if in_range else ("bad_number", None)
        assert (row.problem, row[column]) == expected
