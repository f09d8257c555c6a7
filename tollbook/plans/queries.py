"""The billing jobs as named queries over a folder of tables.

Each query runs the real job end to end on a copy of the state in the shared scratch folder, and
returns what the job stored or published. The input tables are never modified.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.records import is_exported
from tollbook.functions.times import at
from tollbook.operators.archive import LINE_KEY
from tollbook.operators.grants import get_valid_grants, with_granted_balances
from tollbook.operators.pool import pending
from tollbook.operators.quotas import QUOTA_KEY, get_usable_balances
from tollbook.operators.rating import (
    build_backlog_lines,
    select_messages,
    rate_backlog,
    rate_segments,
)
from tollbook.operators.validation import get_accepted_records
from tollbook.plans.adjustments import post_adjustments
from tollbook.plans.cycle import read_published_lines, run_cycle, run_service
from tollbook.plans.export import (
    Export,
    export_backlog,
    preview_export,
    validate_backlog,
)
from tollbook.plans.ingest import backfill, ingest
from tollbook.plans.landing import extract_slices, load_archive, take_snapshot
from tollbook.plans.purge import purge
from tollbook.plans.quota_book import read_current_quotas
from tollbook.plans.quotas import apply_grants, write_back
from tollbook.plans.shared_quotas import QUOTA_JOURNAL
from tollbook.plans.state import FILES, LEDGER, POOL, QUOTAS, seed_state
from tollbook.plans.writeback import compare_balances, write_back_state
from tollbook.schemas import BILLED_RECORD
from tollbook.settings import AS_OF, DEFAULTS, PERIOD_START, Settings
from tollbook.sources.billing_files import (
    fingerprint_files,
    publish_files,
    read_billing_files,
)
from tollbook.sources.location import Location
from tollbook.sources.scratch import materialize, scratch_folder
from tollbook.sources.tables import ParquetSource, read_table, read_tables


def rate_sms_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending message segment with its two quota draw results and billing code."""
    return rate_backlog(*read_tables(spark, data_dir, POOL, QUOTAS)).select(
        "id",
        "segment",
        "payer",
        F.col("tag").alias("group_id"),
        "within_total",
        "within_group",
        "code",
    )


def billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed billing lines for the pending records."""
    return build_backlog_lines(*read_tables(spark, data_dir, POOL, QUOTAS))


def rate_with_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the pending segments in time order, applying refills and resets as they take effect."""
    pool, quotas, grants = read_tables(spark, data_dir, POOL, QUOTAS, "quota_grants")
    messages = select_messages(get_accepted_records(pool, quotas))
    messages_with_balances = with_granted_balances(
        messages, quotas, get_valid_grants(grants, quotas)
    )
    return rate_segments(messages_with_balances).select(
        "id", "segment", "within_total", "within_group", "code"
    )


def previewed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the files written by an export dry run, without persisting any state."""
    output = scratch_folder(spark, "billing")
    preview_export(ParquetSource(spark, data_dir), output)
    return read_billing_files(spark, output).drop("written_at")
