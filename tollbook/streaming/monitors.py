"""Streaming monitors over the feed of raw call records.

Only timely records count: their start time is neither after their arrival nor a full lookback
before it. A watermark of one lookback on the start time therefore bounds the state, and no record
falls behind it as long as files are delivered in arrival order. Records that do fall behind are
written to the `late_records` table, from which a `Restatement` incorporates them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.times import plus_seconds, to_event_time
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.store import Store, Transaction
from tollbook.streaming import measures
from tollbook.streaming.lateness import (
    MicroBatchHandler,
    WatermarkedStream,
    start_watermarked,
    watermark,
)

HANDLER_HEALTH = "handler_health"
SMS_BURSTS = "sms_bursts"
LEG_PAIRS = "leg_pairs"
REDIAL_SESSIONS = "redial_sessions"

_OPEN, _CLOSED = "open", "closed"


def start_handler_health(
    feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
) -> StreamingQuery:
    """Maintain a table of each handler's hourly attempts, completions, talk time and wait time."""
    calls = measures.calls_with_handler(feed, settings)
    hourly_metrics = measures.hourly_health(calls, settings)
    stream = WatermarkedStream(
        HANDLER_HEALTH, calls, measures.started(), hourly_metrics, "update"
    )
    upsert = _make_upsert_handler(HANDLER_HEALTH, ["handlerid"], "hour_start")
    return start_watermarked(stream, store, upsert, every)


def start_sms_bursts(
    feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
    min_messages: int = measures.BURST_MESSAGES,
    min_recipients: int = measures.BURST_RECIPIENTS,
    slide_seconds: int = measures.BURST_SLIDE_SECONDS,
) -> StreamingQuery:
    """Maintain a table of the sliding windows in which a phone texted many recipients.

    Each window spans two slide intervals. A message that is late for its first window is written
    to `late_records`, although it may still count in the second.
    """
    messages = measures.sent_messages(feed, settings)
    bursts = measures.bursts(
        messages, settings, min_messages, min_recipients, slide_seconds
    )
    first_window_end = measures.window_ends(slide_seconds)[0]
    stream = WatermarkedStream(SMS_BURSTS, messages, first_window_end, bursts, "update")
    return start_watermarked(
        stream, store, _make_upsert_handler(SMS_BURSTS, ["un"], "window_start"), every
    )


def start_leg_pairing(
    feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
    max_setup_seconds: int = measures.SETUP_SECONDS,
) -> StreamingQuery:
    """Join outgoing and incoming call legs of the same session and append the pairs to a table."""
    calls = measures.call_legs(feed, settings)
    pairs = measures.leg_pairs(calls, settings, max_setup_seconds)
    stream = WatermarkedStream(LEG_PAIRS, calls, measures.started(), pairs)
    return start_watermarked(
        stream, store, lambda df, txn: txn.append(LEG_PAIRS, df), every
    )


def start_redial_sessions(
    feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
    gap_seconds: int = measures.REDIAL_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a table of call attempts sessionized by caller and dialled number.

    Spark's session windows emit a session only after the watermark passes it, a full lookback
    later. This stream also stores open sessions and merges each micro-batch into them.
    """
    calls = measures.placed_calls(feed, settings)
    stream = WatermarkedStream(
        "redials", calls, measures.started(), measures.attempts(calls, settings)
    )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        runs = measures.preaggregate_runs(
            materialize(batch_df, "attempts"), gap_seconds
        )
        if not txn.has(REDIAL_SESSIONS):
            txn.append(REDIAL_SESSIONS, runs.limit(0), F.lit(_OPEN))
        # Re-sort only the sessions whose keys appear in this micro-batch.
        stored = txn.read(REDIAL_SESSIONS, _is_open)
        keys = runs.select(*measures.REDIAL_KEY)
        affected, unaffected = (
            stored.join(keys, keys.columns, how) for how in ("semi", "anti")
        )
        sessions = measures.sessionize_runs(
            runs.unionByName(affected), gap_seconds
        ).unionByName(unaffected)
        session_end = to_event_time(plus_seconds(F.col("last_start"), gap_seconds))
        status = F.when(session_end <= watermark(txn, stream.name), _CLOSED).otherwise(
            _OPEN
        )
        txn.replace(REDIAL_SESSIONS, sessions, status, only=_is_open)

    return start_watermarked(stream, store, merge_batch, every)


def redial_sessions(
    store: Store, min_attempts: int = measures.REDIAL_ATTEMPTS
) -> DataFrame:
    """Return the stored sessions with at least `min_attempts` attempts, including open ones."""
    return store.read(REDIAL_SESSIONS).filter(F.col("attempts") >= min_attempts)


def _make_upsert_handler(
    table: str, key: Sequence[str], time_col: str
) -> MicroBatchHandler:
    """Build a handler that upserts a streaming aggregate, rewriting only changed day partitions."""
    day = F.to_date(time_col).cast("string")

    def upsert(batch_df: DataFrame, txn: Transaction) -> None:
        if txn.has(table):
            changed, days = materialize_with_metric(
                batch_df, "changes", F.collect_set(day)
            )
            unchanged = txn.read(table, days.__contains__).join(
                changed, [*key, time_col], "anti"
            )
            txn.replace(
                table, changed.unionByName(unchanged), day, only=days.__contains__
            )
        else:
            txn.append(table, batch_df, day)

    return upsert


def _is_open(partition: str) -> bool:
    return partition == _OPEN
