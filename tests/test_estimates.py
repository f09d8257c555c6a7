"""Check that approximate aggregates are within tolerance of the exact results."""

import pytest

from tests.comparing import connect
from tollbook.reports import queries
from tollbook.reports.estimates import estimate_destination_fanout
from tollbook.statements import load_statement


@pytest.fixture(params=["sample", "awkward"])
def folder(request, supplied, awkward) -> str:
    return str(supplied / "sf0.1") if request.param == "sample" else awkward


def run_exact_query(folder: str, sql: str) -> list[tuple]:
    return (
        connect(folder)
        .sql(f"WITH r AS ({load_statement('dialled_records')}) {sql}")
        .fetchall()
    )


def test_destination_fanout(spark, folder):
    counts = run_exact_query(
        folder,
        """
        SELECT un, count(DISTINCT dialled), count(DISTINCT dialled) FILTER (type = 7) FROM r
        WHERE dir = 1 AND un <> '' AND bn <> '' GROUP BY un
        """,
    )
    estimates = queries.approx_destination_fanout(spark, folder).collect()
    for column in (1, 2):
        expected = {row[0]: row[column] for row in counts}
        assert {row.un: row[column] for row in estimates} == pytest.approx(
            expected, rel=0.03
        )


def test_duration_quantiles(spark, folder):
    groups = run_exact_query(
        folder,
        """
        SELECT handlerid, dir, list(duration - waitdur) FROM r
        WHERE type = 1 AND result = 1280 AND duration >= waitdur GROUP BY handlerid, dir
        """,
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_duration_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for handler, direction, durations in groups:
        row = estimates[handler, direction]
        assert row.calls == len(durations)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in durations
            assert (
                sum(duration < value for duration in durations) / len(durations)
                <= quantile + 0.002
            )
            assert (
                sum(duration <= value for duration in durations) / len(durations)
                >= quantile - 0.002
            )


def test_heavy_destinations(spark, folder):
    sql = "SELECT dialled, count(*) FROM r WHERE dir = 1 AND bn <> '' GROUP BY dialled"
    counts = dict(run_exact_query(folder, sql))
    total = sum(counts.values())
    estimates = queries.approx_heavy_destinations(spark, folder).collect()
    heavy_hitters = {
        number for number, count in counts.items() if count * 1_000 >= total
    }
    assert heavy_hitters and heavy_hitters <= {row.dialled for row in estimates}
    for row in estimates:
        assert row.total_records == total and row.records * 1_000 >= total
        assert 0 <= row.records - counts[row.dialled] <= total / 5_000


def test_estimate_is_invariant_to_duplicates_and_row_order(spark):
    records = spark.range(50_000, numPartitions=1).selectExpr(
        "'100' AS un", "CAST(id AS STRING) AS bn", "1 AS dir", "7 AS type"
    )
    variants = (
        records,
        records.orderBy("bn").coalesce(1),
        records.union(records).repartition(5),
    )
    assert len({estimate_destination_fanout(df).first() for df in variants}) == 1
