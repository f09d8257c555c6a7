"""Compare quota refills and resets with a sequential reference implementation."""

from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import ago, make_pending_sms, quota, read_rows, write_tables
from tests.by_hand import QuotaLedger
from tests.comparing import collect_row_counts
from tollbook.plans import queries
from tollbook.plans.quotas import apply_grants
from tollbook.plans.state import POOL, QUOTAS


def grant(
    id: int, kind: str, amount: int, group: str = "TOTAL", hours_ago: int = 1
) -> dict:
    return {
        "grant_id": id,
        "un": "100",
        "group_id": group,
        "granted_at": ago(hours=hours_ago),
        "grant_kind": kind,
        "amount": amount,
        "on_limit": f"G{id}_ON",
        "off_limit": f"G{id}_OFF",
    }


def reference_ratings(folder: str) -> Counter:
    ledger = QuotaLedger(read_rows(folder, QUOTAS))
    events = {
        (row["granted_at"], False, row["grant_id"]): row
        for row in read_rows(folder, "quota_grants")
        if row["granted_at"]
    }
    for row in filter(ledger.accepts, read_rows(folder, POOL)):
        if row["type"] == 7:
            events[row["starttime"], True, row["id"]] = row
    ratings = Counter()
    for (_, is_message, _), row in sorted(events.items()):
        if is_message:
            ratings.update(ledger.rate(row))
        else:
            ledger.grant(row)
    return ratings


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rating_with_grants_on_edge_case_tables(spark, tmp_path, as_if_large, seed):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed))
    assert collect_row_counts(
        queries.rate_with_grants(spark, folder)
    ) == reference_ratings(folder)


def test_rating_with_grants_on_sample_tables(spark, supplied):
    folder = str(supplied / "sf0.01")
    assert collect_row_counts(
        queries.rate_with_grants(spark, folder)
    ) == reference_ratings(folder)


def test_negative_opening_balance_carries_over_but_overage_does_not(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        quotas=[quota("100", "MTS", -2)],
        quota_grants=[grant(1, "add", 1, "MTS", 8), grant(2, "add", 2, "MTS", 6)]
        + [grant(3, "set", 1, "MTS", 3)],
        cdr_pool=[
            make_pending_sms(n, 2, "MTS", starttime=ago(hours=n)) for n in (9, 7, 5, 3)
        ],
    )
    rated_df = queries.rate_with_grants(spark, folder).orderBy(
        ["id", "segment"], ascending=[0, 1]
    )
    codes = [row.code for row in rated_df.collect()]
    assert codes == ["M_OFF"] * 4 + ["M_ON", "M_OFF", "G3_ON", "G3_OFF"]
