import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import LARGE_DATA_CONF, write_rows, write_tables
from tests.comparing import get_physical_plan
from tollbook.session import build_session, session_options
from tollbook.sources.feed import read_feed
from tollbook.sources.tables import ParquetSource


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so run the tests in an unusual one.
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def supplied() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "billing")


@pytest.fixture
def source_of(spark: SparkSession, tmp_path: Path) -> Callable[..., ParquetSource]:
    """Return a source factory that overwrites the tables on each call, with handler 1 billable."""

    def make_source(**tables: list[dict]) -> ParquetSource:
        handlers = [{"id": 1, "export_flag": 1}]
        data_dir = write_tables(
            tmp_path / "tables", resourcehandlers=handlers, **tables
        )
        return ParquetSource(spark, data_dir)

    return make_source


@pytest.fixture
def deliver(
    spark: SparkSession, tmp_path: Path
) -> Callable[[str, list[dict]], DataFrame]:
    """Return a function that appends rows to the test feed as a new file and returns the feed."""
    file_numbers = count()

    def append_to_feed(table: str, rows: list[dict]) -> DataFrame:
        write_rows(tmp_path / "feed" / f"{next(file_numbers)}.parquet", table, rows)
        return read_feed(spark, str(tmp_path / "feed"), table)

    return append_to_feed
