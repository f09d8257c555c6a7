"""Named queries that run the models on the tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tollbook.models import anomalies, forecasts, fraud_scores, segments
from tollbook.operators.pool import pending
from tollbook.settings import AS_OF, PERIOD_START
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import read_table, read_tables


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active phones into six segments by usage pattern."""
    return segments.cluster_by_usage(read_table(spark, data_dir, "cdr"))


def handler_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Return forecast and actual calls per handler for each completed hour of the current day."""
    records = read_table(spark, data_dir, "cdr")
    return forecasts.hourly_calls(records, since.date(), as_of.date(), as_of.hour)


def sms_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Return forecast and actual SMS segments per phone for the last complete day."""
    records = read_table(spark, data_dir, "cdr")
    return forecasts.daily_segments(
        records, since.date(), as_of.date() - timedelta(days=1)
    )


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending record against all raw traffic and report its most anomalous feature."""
    records, pool = read_tables(spark, data_dir, "cdr", "cdr_pool")
    return anomalies.score_records(pending(pool), anomalies.fit_baseline(records))
