"""Standalone named queries that run each billing step over a directory of tables.

They persist no results and are meant for tracing a record: finding which step filtered it out,
or where one of its values came from.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.lines import render_line
from tollbook.functions.numbers import paying_phone, strip_trunk_prefix
from tollbook.functions.records import (
    blank_to_null,
    contract_region,
    extract_endpoints,
    is_billable,
    is_sms,
    line_count,
    net_duration,
    service_tag,
)
from tollbook.functions.times import to_digits
from tollbook.operators import (
    batching,
    ingest,
    pool,
    quotas,
    rating,
    slices,
    validation,
)
from tollbook.operators.cleaning import blanks_to_nulls, deduplicate_records
from tollbook.operators.skew import skew_join
from tollbook.schemas import BILLED_RECORD
from tollbook.settings import AS_OF, DEFAULTS
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import ParquetSource, read_table, read_tables


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct raw records in their declared types, with empty strings set to null."""
    return blanks_to_nulls(read_table(spark, data_dir, "cdr")).distinct()


def lookback_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the raw records that start within the lookback window."""
    return _read_lookback(spark, data_dir, as_of).distinct()


def record_slices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly slice number of each record in the lookback window."""
    slice_no = slices.slice_number(as_of).alias("slice_no")
    return deduplicate_records(
        _read_lookback(spark, data_dir, as_of), "starttime", slice_no
    )


def billable_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a non-null handler and a billable result."""
    billable = read_table(spark, data_dir, "cdr").filter(
        F.isnotnull("handlerid") & is_billable()
    )
    return deduplicate_records(billable, "handlerid", "result")


def enabled_handler_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from handlers that are enabled for billing."""
    tables = read_tables(spark, data_dir, "cdr", "resourcehandlers")
    return deduplicate_records(ingest.filter_by_enabled_handlers(*tables), "handlerid")


def record_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw record's account and contract in the subscriber table."""
    records, subscribers = read_tables(spark, data_dir, "cdr", "un_data")
    return ingest.with_account(
        deduplicate_records(blanks_to_nulls(records), "un", "type"), subscribers
    )


def billed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account to which each raw record would be billed."""
    return ingest.to_pool_rows(*read_tables(spark, data_dir, "cdr", "un_data")).select(
        "id", "un"
    )


def staged_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's called number as it would be staged."""
    return ingest.to_pool_rows(*read_tables(spark, data_dir, "cdr", "un_data")).select(
        "id", "bn"
    )


def net_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each raw record, excluding waiting time."""
    return deduplicate_records(
        read_table(spark, data_dir, "cdr"), net_duration().alias("duration")
    )


def service_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota group or service name of each raw record."""
    return deduplicate_records(
        read_table(spark, data_dir, "cdr"), blank_to_null(service_tag()).alias("tag")
    )


def log_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source and destination from each raw record's log."""
    endpoint_cols = (
        expr.alias(name) for name, expr in extract_endpoints(F.col("log")).items()
    )
    return deduplicate_records(read_table(spark, data_dir, "cdr"), *endpoint_cols)


def contract_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber row with its contract region."""
    subscribers = read_table(spark, data_dir, "un_data")
    return subscribers.withColumn("region", contract_region(F.col("contract")))


def staged_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert billable records in the lookback window to pool rows, even if already staged."""
    subscribers = read_table(spark, data_dir, "un_data")
    return ingest.to_pool_rows(
        _read_billable_lookback(spark, data_dir, as_of), subscribers
    )


def unseen_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the billable records in the lookback window that are not in the pool."""
    billable = deduplicate_records(
        _read_billable_lookback(spark, data_dir, as_of), "starttime"
    )
    return ingest.filter_unseen(billable, read_table(spark, data_dir, "cdr_pool"))


def unseen_per_slice(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows that an ingest would insert from each hourly slice."""
    unseen = unseen_records(spark, data_dir, as_of)
    return slices.count_by_slice(
        unseen, as_of, DEFAULTS.lookback_hours, inserted=F.lit(True)
    )


def unseen_total(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count all rows that an ingest would insert."""
    return unseen_records(spark, data_dir, as_of).agg(F.count("*").alias("inserted"))


def merged_pool(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the pool with the unseen records from the lookback window appended."""
    staged, subscribers = read_tables(spark, data_dir, "cdr_pool", "un_data")
    new_rows = ingest.to_pool_rows(
        _read_billable_lookback(spark, data_dir, as_of), subscribers, staged
    )
    return staged.unionByName(new_rows)


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool rows that are pending export."""
    return pool.pending(read_table(spark, data_dir, "cdr_pool"))


def pending_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the billing line fields from the pending rows, before rating."""
    fields = pending_records(spark, data_dir).select(*BILLED_RECORD)
    return fields.withColumn("starttime", to_digits(F.col("starttime")))


def start_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each pool row in billing line format."""
    staged = read_table(spark, data_dir, "cdr_pool")
    return staged.select("id", to_digits(F.col("starttime")).alias("starttime"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending rows that fail validation, with all columns and the rejection reason."""
    return validation.with_rejection_reason(
        *_read_backlog_tables(spark, data_dir)
    ).filter(validation.is_rejected())


def record_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each accepted record is rated as a message or passed through."""
    route = F.when(is_sms(), "sms").otherwise("other")
    return _read_accepted_records(spark, data_dir).select("id", route.alias("route"))


def normalised_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised called number used to bill each pending non-SMS record."""
    non_sms = pending_records(spark, data_dir).filter(~is_sms())
    return non_sms.select("id", strip_trunk_prefix(F.col("bn")).alias("bn"))


def message_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone whose quotas are charged for each pending message."""
    messages = pending_records(spark, data_dir).filter(is_sms())
    return messages.select("id", paying_phone(F.col("bn"), F.col("un")).alias("payer"))


def group_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the group quota's opening balance and tariff codes for each message to be rated."""
    return _lookup_message_quotas(spark, data_dir, F.col("tag"))


def total_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the total quota's opening balance and tariff codes for each message to be rated."""
    return _lookup_message_quotas(spark, data_dir, F.lit(codes.TOTAL_GROUP))


def message_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the accepted messages into segments, before rating."""
    messages = rating.select_messages(_read_accepted_records(spark, data_dir))
    return rating.explode_segments(messages).select("id", "segment", "payer", "tag")


def group_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each segment is within its group quota, and the remaining balance."""
    rated = rating.rate_backlog(*_read_backlog_tables(spark, data_dir))
    return rated.select("id", "segment", "within_group", "group_left")


def total_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each segment is within its payer's total quota, and the remaining balance."""
    rated = rating.rate_backlog(*_read_backlog_tables(spark, data_dir))
    return rated.select("id", "segment", "within_total", "total_left")


def segment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's tariff code, as determined by its group and total quotas."""
    return rating.rate_backlog(*_read_backlog_tables(spark, data_dir)).select(
        "id", "segment", "code"
    )


def draws_per_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's usage per quota key, including keys missing from the quota table."""
    return quotas.compute_quota_usage(
        rating.select_messages(_read_accepted_records(spark, data_dir))
    )


def lines_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of billing lines that each accepted record produces."""
    return _read_accepted_records(spark, data_dir).select(
        "id", line_count().alias("lines")
    )


def rewritten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that the export rewrites, for both SMS and non-SMS billing lines."""
    lines = rating.build_backlog_lines(*_read_backlog_tables(spark, data_dir))
    return lines.select("id", "segment", "type", "bn", "duration", "tag")


def lookback_lines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build billing lines from the raw records in the lookback window, assuming an empty pool."""
    staged = materialize(staged_lookback(spark, data_dir, as_of), "staged")
    return rating.build_backlog_lines(staged, read_table(spark, data_dir, "quotas"))


def rendered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each billing line in the backlog as text, before encoding."""
    lines = rating.build_backlog_lines(*_read_backlog_tables(spark, data_dir))
    return lines.select("id", "segment", render_line().alias("line"))


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the next billing file would contain, with their positions."""
    staged, balances = _read_backlog_tables(spark, data_dir)
    accepted = validation.get_accepted_records(staged, balances)
    return batching.get_first_batch(
        accepted, DEFAULTS.records_per_file, like=pool.pending(staged)
    )


def record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch number that each accepted record would be assigned."""
    batched = batching.with_batch_number(
        _read_numbered_records(spark, data_dir), DEFAULTS.records_per_file
    )
    return batched.select("id", "batch_no")


def backlog_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id range, record count and line count of each batch in the backlog."""
    return batching.build_batch_manifest(
        _read_numbered_records(spark, data_dir), DEFAULTS.records_per_file
    )


def batch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name under which each batch in the backlog would be published."""
    return backlog_manifest(spark, data_dir).select("batch_no", "file_name")


def flagged_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool as it would be after exporting the whole backlog."""
    validated = validation.with_rejection_reason(*_read_backlog_tables(spark, data_dir))
    return pool.mark_exported(validated, ~validation.is_rejected()).drop("reason")


def expired_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the pool rows that a purge would delete."""
    cutoff = pool.retention_cut(as_of, DEFAULTS.retention_hours)
    return read_table(spark, data_dir, "cdr_pool").filter(pool.is_expired(cutoff))


def _read_lookback(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return slices.read_lookback(
        ParquetSource(spark, data_dir), as_of, DEFAULTS.lookback_hours
    )


def _read_billable_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    handlers = read_table(spark, data_dir, "resourcehandlers")
    return ingest.filter_billable(_read_lookback(spark, data_dir, as_of), handlers)


def _read_backlog_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "cdr_pool", "quotas")


def _read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.get_accepted_records(*_read_backlog_tables(spark, data_dir))


def _read_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, balances = _read_backlog_tables(spark, data_dir)
    accepted = validation.get_accepted_records(staged, balances)
    return batching.number_records(accepted, like=pool.pending(staged))


def _lookup_message_quotas(
    spark: SparkSession, data_dir: str, group: Column
) -> DataFrame:
    staged, balances = _read_backlog_tables(spark, data_dir)
    message_keys = rating.select_messages(
        validation.get_accepted_records(staged, balances)
    ).select("id", F.col("payer").alias("un"), group.alias("group_id"))
    joined = skew_join(
        message_keys,
        balances.filter(quotas.is_matchable_key()).distinct(),
        quotas.QUOTA_KEY,
    )
    return joined.select("id", *balances.columns).fillna({"balance": 0})
