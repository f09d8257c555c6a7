"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.statements import load_statement

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_fields",
    "_word",
    "_bits",
    "_passes",
    "_digest",
    "_source",
    "_url",
    "count",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, coalesced to three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add dummy array columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            F.array(F.lit("extra")).alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_names)
        ),
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate a list of random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: str = "ka to mi ra su ne lo"
) -> str:
    """Generate random text in a synthetic language built from the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)
    )


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: Path, query_name: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB and return the result."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return connection.sql(load_statement(query_name)).to_arrow_table()
