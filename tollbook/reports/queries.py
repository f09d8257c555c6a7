"""Named report queries over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.quotas import settle_quotas
from tollbook.operators.rating import select_messages, rate_backlog
from tollbook.operators.validation import get_accepted_records
from tollbook.operators.slices import read_lookback
from tollbook.reports import (
    assurance,
    calls,
    estimates,
    master_data,
    operations,
    tariffs,
    usage,
)
from tollbook.reports.itemised import store_statements
from tollbook.settings import AS_OF, DEFAULTS, PERIOD_START
from tollbook.sources.tables import ParquetSource, read_table, read_tables


def ingest_slice_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count scanned, billable and new records per hourly slice of the lookback window."""
    source = ParquetSource(spark, data_dir)
    lookback_hours = DEFAULTS.lookback_hours
    tables = source.read_all("resourcehandlers", "cdr_pool")
    return operations.count_records_by_slice(
        read_lookback(source, as_of, lookback_hours), *tables, as_of, lookback_hours
    )


def export_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the backlog's export files at 500, 5,000 and 50,000 records per file."""
    tables = read_tables(spark, data_dir, "cdr_pool", "quotas")
    return operations.plan_batches(*tables, file_sizes=(500, 5_000, 50_000))


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise the pool's backlog by age, including how much of it is blocked."""
    return operations.backlog_by_age(
        *read_tables(spark, data_dir, "cdr_pool", "quotas"), as_of
    )


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per handler and the records missed by lookbacks of 6 to 48 hours."""
    tables = read_tables(spark, data_dir, "cdr", "resourcehandlers")
    return operations.arrival_delays(*tables, lookbacks=(6, 12, 24, 48))


def handler_feed_silences(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Find gaps of over an hour in which a billed handler delivered no records."""
    tables = read_tables(spark, data_dir, "cdr", "resourcehandlers")
    return operations.find_feed_gaps(*tables, since, as_of)


def time_to_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long records took to reach a published file, per handler and day."""
    return operations.billing_delays(read_table(spark, data_dir, "billing_archive"))


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the record id sequence, which indicate lost or deleted records."""
    return assurance.find_id_gaps(*read_tables(spark, data_dir, "cdr", "cdr_pool"))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each published file is consistent with its name and sorted by id."""
    return assurance.audit_files(read_table(spark, data_dir, "billing_archive"))


def double_billed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records published in more than one file, with the amount to credit back."""
    return assurance.find_double_billing(read_table(spark, data_dir, "billing_archive"))


def pool_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pool rows whose export flag is inconsistent with the published lines."""
    return assurance.reconcile_pool(
        *read_tables(spark, data_dir, "cdr_pool", "billing_archive")
    )


def pool_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that no longer match their source record or its account."""
    return assurance.detect_source_drift(
        *read_tables(spark, data_dir, "cdr", "un_data", "cdr_pool")
    )


def duplicate_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate calls and messages recorded under a different id."""
    return assurance.find_duplicate_records(read_table(spark, data_dir, "cdr"))


def billing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 billed records per handler and record type."""
    return assurance.audit_sample(read_table(spark, data_dir, "billing_archive"))


def reference_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid keys and values in the subscriber and quota tables."""
    subscribers, quotas = read_tables(spark, data_dir, "un_data", "quotas")
    return master_data.audit_subscribers(subscribers).union(
        master_data.audit_quotas(quotas)
    )


def rerate_in_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tariff corrections for quotas consumed in id order instead of event-time order."""
    return tariffs.compute_order_corrections(
        *read_tables(spark, data_dir, "cdr_pool", "quotas")
    )


def unrated_sms_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending segments that would be exported without a tariff code, by cause."""
    return tariffs.classify_unrated_segments(
        rate_backlog(*read_tables(spark, data_dir, "cdr_pool", "quotas"))
    )


def tariff_code_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing control totals of rated segments per account and tariff code."""
    return tariffs.tariff_code_totals(
        rate_backlog(*read_tables(spark, data_dir, "cdr_pool", "quotas"))
    )


def quota_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog's quota utilisation and overrun per tariff."""
    pool, quotas = read_tables(spark, data_dir, "cdr_pool", "quotas")
    messages = select_messages(get_accepted_records(pool, quotas))
    return tariffs.utilisation(settle_quotas(quotas.distinct(), messages))


def sms_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outgoing messages whose quota group does not match the numbering plan."""
    return tariffs.find_group_mismatches(
        *read_tables(spark, data_dir, "cdr", "number_plan")
    )


def regional_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up staged traffic by region, record type and day, with subtotals and a grand total."""
    return usage.regional_rollup(read_table(spark, data_dir, "cdr_pool"))


def top_accounts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by staged talk time in each region."""
    return usage.top_accounts(read_table(spark, data_dir, "cdr_pool"))


def destination_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed outgoing calls by destination zone, handler and day."""
    return usage.traffic_by_zone(*read_tables(spark, data_dir, "cdr", "number_plan"))


def endpoint_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and failures by the source and destination IPs in the logs."""
    return usage.traffic_by_endpoints(read_table(spark, data_dir, "cdr"))


def handler_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each handler's hourly load, peak concurrent calls and daily busy hour."""
    return calls.hourly_load(read_table(spark, data_dir, "cdr"))


def call_session_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records by session id into end-to-end calls."""
    return calls.sessions(read_table(spark, data_dir, "cdr"))


def missed_call_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each missed incoming call to the callback that followed within an hour."""
    return calls.match_callbacks(read_table(spark, data_dir, "cdr"))


def approx_destination_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations per phone."""
    return estimates.estimate_destination_fanout(read_table(spark, data_dir, "cdr"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of talk time per handler and direction."""
    return estimates.estimate_talk_time_quantiles(read_table(spark, data_dir, "cdr"))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination numbers that receive at least 0.1% of all outgoing traffic."""
    return estimates.find_frequent_destinations(read_table(spark, data_dir, "cdr"))
