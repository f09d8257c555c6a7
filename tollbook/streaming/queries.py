"""Streaming jobs exposed as named queries over a directory of tables.

Each query replays a full table in arrival order, runs the real stream over it to completion with
its state in the shared scratch directory, and returns the stream's stored or published output.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook import codes
from tollbook.operators.ingest import filter_unseen
from tollbook.plans.state import BILLED_LINES, POOL, QUOTAS, seed_state
from tollbook.settings import AS_OF
from tollbook.sources.billing_files import read_billing_files
from tollbook.sources.feed import replay
from tollbook.sources.scratch import scratch_folder
from tollbook.sources.tables import ParquetSource
from tollbook.streaming import billing, intake, monitors, rating
from tollbook.streaming.cycle_log import CYCLE_LOG


def _replay_records(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[..., StreamingQuery],
    *args: object
) -> None:
    replay(
        ParquetSource(spark, data_dir), "cdr", lambda feed: start_stream(feed, *args)
    )
