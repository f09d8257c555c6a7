"""Tests for model accuracy on held-out data and handling of insufficient data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import ago, create_dataframe, make_pending_sms, record, staged
from tests.comparing import query_reference_rows
from tollbook.models import anomalies, forecasts, queries, segments
from tollbook.settings import AS_OF, PERIOD_START
from tollbook.sources.tables import read_table


@pytest.fixture
def folder(supplied) -> str:
    return str(supplied / "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, supplied, scale):
    phones = queries.subscriber_segments(spark, str(supplied / scale)).toPandas()
    features = phones[["sms_share", "out_share", "night_share"]].assign(
        size=np.log(phones.records)
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(phones.segment).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(phones)), phones.segment]
    assert assigned_distances.sum() <= 0.45 * (points**2).sum().sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("kinds", [1, 2])
def test_phones_with_identical_usage_share_a_segment(spark, kinds):
    rows = [record(n, un=str(n % 4), type=7 if n % kinds else 1) for n in range(40)]
    actual = segments.cluster_by_usage(
        create_dataframe(spark, "cdr", [*rows, record(99, un="idle")])
    ).collect()
    assert len(actual) == 4
    assert len({(row.sms_share, row.segment) for row in actual}) == kinds


def test_call_forecast_beats_previous_day_baseline(spark, folder):
    hourly = queries.handler_traffic_forecast(spark, folder).toPandas()
    assert (hourly.groupby("handlerid").size() == 18).all() and (
        hourly.forecast >= 0
    ).all()
    error, baseline_error = (
        (hourly[name] - hourly.actual).abs().sum()
        for name in ("forecast", "day_before")
    )
    assert error <= 0.85 * baseline_error


def test_sms_forecast_beats_previous_day_baseline(spark, folder):
    phones = queries.sms_demand_forecast(spark, folder).toPandas().set_index("un")
    assert (phones.forecast >= 0).all()
    errors = (np.log1p(phones).sub(np.log1p(phones.actual), axis=0) ** 2).sum()
    assert errors.forecast <= 0.7 * errors.day_before


def test_forecast_actuals_match_source_records(spark, awkward):
    records = [
        row for row in query_reference_rows(awkward, "records") if row["starttime"]
    ]

    def filter_window(rows: list[dict], start, **duration) -> list[dict]:
        return [
            row
            for row in rows
            if start <= row["starttime"] < start + timedelta(**duration)
        ]

    calls = [
        row for row in records if row["type"] == 1 and row["handlerid"] is not None
    ]
    call_forecasts = queries.handler_traffic_forecast(spark, awkward).collect()
    training_keys = {
        row["handlerid"] for row in filter_window(calls, PERIOD_START, days=4)
    }
    assert {forecast.handlerid for forecast in call_forecasts} == training_keys
    for forecast in call_forecasts:
        handler_calls = [row for row in calls if row["handlerid"] == forecast.handlerid]
        starts = forecast.hour_start, forecast.hour_start - timedelta(days=1)
        assert [forecast.actual, forecast.day_before] == [
            len(filter_window(handler_calls, start, hours=1)) for start in starts
        ]

    messages = [row for row in records if row["type"] == 7 and row["un"]]
    sms_forecasts = queries.sms_demand_forecast(spark, awkward).collect()
    training_keys = {row["un"] for row in filter_window(messages, PERIOD_START, days=3)}
    assert {row.un for row in sms_forecasts} == training_keys
    for forecast in sms_forecasts:
        for days, reported in ((3, forecast.actual), (2, forecast.day_before)):
            assert reported == sum(
                max(row["duration"] - row["waitdur"], 0)
                for row in filter_window(
                    messages, PERIOD_START + timedelta(days=days), days=1
                )
                if row["un"] == forecast.un
                and None not in (row["duration"], row["waitdur"])
            )


def test_forecasts_do_not_leak_target_day_data(spark, awkward):
    records = read_table(spark, awkward, "cdr")
    start_date = PERIOD_START.date()
    target_date = AS_OF.date()
    history = records.where(
        F.to_date("starttime").between(start_date, ago(days=1).date())
    )

    def collect_predictions(df) -> dict:
        call_forecasts = forecasts.hourly_calls(
            df, start_date, target_date, 18
        ).collect()
        sms_forecasts = forecasts.daily_segments(df, start_date, target_date).collect()
        return {row[:-3]: row.forecast for row in call_forecasts + sms_forecasts}

    assert collect_predictions(records) == pytest.approx(collect_predictions(history))


def test_injected_anomalies_are_flagged_with_responsible_feature(spark, folder):
    baseline = anomalies.fit_baseline(read_table(spark, folder, "cdr"))
    defaults = {"an": "2000000001", "bn": "82000000002", "duration": 90}
    injected = {
        "duration": staged(1, **defaults | {"duration": 10**7}),
        "calling_digits": staged(2, **defaults | {"an": "1" * 40}),
        "handler": staged(3, **defaults, handlerid=999),
        "tag": make_pending_sms(
            4, tag="NO SUCH GROUP", an=defaults["an"], bn=defaults["bn"], handlerid=8
        ),
    }
    df = create_dataframe(
        spark,
        "cdr_pool",
        [staged(0, **defaults), *injected.values(), staged(5, type=99)],
    )
    typical, *outliers, unknown_type = sorted(
        anomalies.score_records(df, baseline).collect()
    )
    assert not typical.implausible and unknown_type.implausible
    assert [row.trait for row in outliers] == list(injected)
    assert all(row.implausible and row.score > typical.score + 5 for row in outliers)


def test_pending_records_have_low_anomaly_rate(spark, folder):
    scores = queries.record_anomaly_scores(spark, folder).toPandas()
    assert sorted(scores.id) == sorted(
        row["id"] for row in query_reference_rows(folder, "pending_records")
    )
    assert (scores.score >= 0).all() and 0 < scores.implausible.mean() < 0.03
