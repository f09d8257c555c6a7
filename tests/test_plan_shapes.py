"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from tests.builders import create_dataframe
from tests.comparing import get_physical_plan
from tollbook.operators import queries as steps
from tollbook.operators.ingest import filter_billable
from tollbook.plans import queries as jobs
from tollbook.plans.cycle import run_cycle
from tollbook.plans.ingest import backfill
from tollbook.reports import queries as reports
from tollbook.settings import AS_OF
from tollbook.sources.tables import read_table


@pytest.fixture
def folder(supplied) -> str:
    return str(supplied / "sf0.001")


def test_lookback_filter_is_pushed_down_and_logs_are_not_shuffled(spark, folder):
    plan = get_physical_plan(steps.staged_lookback(spark, folder))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(starttime.*LessThanOrEqual\(starttime", plan
    )
    assert not re.search(r"Exchange\nInput .*\blog#", plan)


def test_handlers_without_statistics_are_measured_and_broadcast(spark, folder):
    handlers = create_dataframe(
        spark, "resourcehandlers", [{"id": 1, "export_flag": 1}]
    )
    plan = get_physical_plan(
        filter_billable(read_table(spark, folder, "cdr"), handlers)
    )
    assert "BroadcastHashJoin" in plan and not re.search(r"\) Exchange\n", plan)


def test_report_prunes_unused_columns(spark, folder):
    plan = get_physical_plan(reports.approx_destination_fanout(spark, folder))
    assert "ReadSchema: struct<un:string,bn:string,dir:smallint,type:smallint>" in plan


def test_rating_shuffles_messages_once(spark, folder):
    plan = get_physical_plan(jobs.rate_sms_segments(spark, folder))
    assert len(re.findall(r"\) Exchange\nInput .*\bid#", plan)) == 1


@pytest.mark.parametrize(
    "query", [reports.top_accounts_by_region, reports.billing_audit_sample]
)
def test_top_n_per_group_is_applied_before_shuffle(spark, folder, query):
    plan = get_physical_plan(query(spark, folder))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)
