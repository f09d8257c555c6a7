"""Tests for the billing cycle and the service that runs it repeatedly."""

from datetime import datetime, timedelta

import pytest
from tests.builders import read_rows
from tests.by_hand import QuotaLedger, numbered_lines
from tests.comparing import query_reference_rows
from tollbook.plans import cycle, queries
from tollbook.plans.cycle import run_cycle, run_service
from tollbook.plans.state import POOL, QUOTAS
from tollbook.settings import AS_OF, Settings


def run_reference_cycles(folder: str, cycle_times: list[datetime], arrived_only: bool):
    """Simulate billing cycles and return each cycle's exported lines and the final pool."""
    pool, ledger = read_rows(folder, POOL), QuotaLedger(read_rows(folder, QUOTAS))
    arrival_times = {
        row["id"]: row["loaded_at"] for row in query_reference_rows(folder, "billable")
    }
    billable = [
        row
        for row in query_reference_rows(folder, "pool_rows")
        if row["id"] in arrival_times
    ]
    lines = {}
    for as_of in cycle_times:
        existing_ids = {row["id"] for row in pool}
        new_rows = [
            dict(row)
            for row in billable
            if row["id"] not in existing_ids
            and as_of - timedelta(hours=24)
            < (row["starttime"] or datetime.min)
            <= as_of
            and (arrival_times[row["id"]] <= as_of or not arrived_only)
        ]
        pool += new_rows
        lines[as_of] = numbered_lines(ledger.export(pool) if new_rows else {})
        retention_cutoff = as_of - timedelta(hours=32)
        pool = [
            row
            for row in pool
            if row["exp"] != 1 or row["starttime"] >= retention_cutoff
        ]
    return lines, pool


def test_retention_must_exceed_lookback():
    with pytest.raises(ValueError, match="retention"):
        Settings(lookback_hours=32, retention_hours=32)
