"""Builders for small test tables. All phone numbers, addresses and logs are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.skew import PIECE_ROWS_CONF
from tollbook.schemas import TABLES, to_ddl
from tollbook.settings import AS_OF

# Exercise the large-table code paths on small inputs: no broadcast joins, and many hot keys.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", PIECE_ROWS_CONF: "5"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ago(**offset: float) -> datetime:
    """Return the timestamp at the given offset before the end of the sample period."""
    return AS_OF - timedelta(**offset)


def record(id: int, **overrides) -> dict:
    """Build a raw CDR, by default a completed outgoing call with no arrival delay."""
    start = overrides.get("starttime") or ago(hours=1)
    defaults = {
        "sid": "s",
        "un": "100",
        "an": "a",
        "bn": "555",
        "dir": 1,
        "type": 1,
        "starttime": start,
        "duration": 30,
        "waitdur": 0,
        "ivrdur": 0,
        "recdur": 0,
        "subtype": 0,
        "handlerid": 1,
        "result": 1280,
        "loaded_at": start,
    }
    return dict.fromkeys(TABLES["cdr"]) | defaults | overrides | {"id": id}


def staged(id: int, **overrides) -> dict:
    """Build a pending `cdr_pool` row for a call."""
    row = record(id) | {"exp": 0} | overrides
    return {name: row.get(name) for name in TABLES["cdr_pool"]}


def make_pending_sms(
    id: int, segments: int | None = 1, tag: str | None = "OTHER", **overrides
) -> dict:
    """Build a pending `cdr_pool` row for an SMS."""
    return staged(id, type=7, duration=segments, tag=tag, **overrides)


def quota(un: str | None, group: str | None, balance: int | None) -> dict:
    """Build a quota row whose tariff codes are the group's first letter plus _ON and _OFF."""
    prefix = (group or "?")[0]
    return {
        "un": un,
        "group_id": group,
        "balance": balance,
        "on_limit": f"{prefix}_ON",
        "off_limit": f"{prefix}_OFF",
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to a directory, leaving it empty unless rows are provided."""
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def create_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    values = [[row.get(name) for name in TABLES[table]] for row in rows]
    return spark.createDataFrame(values, to_ddl(TABLES[table]))


def read_published_files(output_dir: str) -> dict[str, bytes]:
    """Return output file contents by name, asserting that `copy/` holds identical files."""

    def read_files(directory: Path) -> dict[str, bytes]:
        return {
            path.name: path.read_bytes()
            for path in directory.glob("*")
            if path.is_file()
        }

    assert read_files(Path(output_dir)) == read_files(Path(output_dir) / "copy")
    return read_files(Path(output_dir))
