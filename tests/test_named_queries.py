"""Compare each named query with its reference SQL statement, if it has one."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import LARGE_DATA_CONF
from tests.comparing import assert_matches_sql, get_physical_plan, query_reference_rows
from tollbook.catalog import discover_queries
from tollbook.session import session_options
from tollbook.statements import has_statement

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]
# Operator views share all their code with the jobs, so they only need testing on one dataset.
JOB_QUERY_NAMES = [
    name for name, query in QUERIES.items() if "operators" not in query.__module__
]


@pytest.fixture(scope="class")
def checks(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Check the class's selected queries concurrently, since one query leaves most cores idle."""

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, folder)
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result)
        )
        if name in SQL_QUERY_NAMES:
            assert_matches_sql(result, folder, name)
        else:
            assert result.collect() == []

    selected = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected]
    with session_options(spark, request.cls.options), ThreadPoolExecutor(4) as executor:
        yield {name: executor.submit(check_query, name) for name in names}
        executor.shutdown(cancel_futures=True)


def test_every_reference_query_returns_rows_on_some_dataset(supplied, awkward):
    def has_rows(name: str) -> bool:
        folders = [
            str(supplied / "sf0.001"),
            *([awkward] if name in JOB_QUERY_NAMES else []),
        ]
        return any(query_reference_rows(folder, name) for folder in folders)

    assert [name for name in SQL_QUERY_NAMES if not has_rows(name)] == []


class TestSampleTables:
    options = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(supplied) -> str:
        return str(supplied / "sf0.001")

    @pytest.mark.parametrize("name", SQL_QUERY_NAMES)
    def test_query(self, checks, name):
        checks[name].result()


class TestAwkwardTablesTreatedAsLarge:
    options = LARGE_DATA_CONF

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(awkward) -> str:
        return awkward

    @pytest.mark.parametrize(
        "name", [name for name in JOB_QUERY_NAMES if name in SQL_QUERY_NAMES]
    )
    def test_query(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    options = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(empty) -> str:
        return empty

    @pytest.mark.parametrize("name", JOB_QUERY_NAMES)
    def test_query(self, checks, name):
        checks[name].result()
