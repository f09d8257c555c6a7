"""Monitor results restated to include late records.

A late record cannot be applied incrementally: it may duplicate an on-time record, its recipient
may already be counted, and its matching leg has been evicted from the stream's state. Affected
hours, windows, pairs and sessions are therefore recomputed from the stored call records. Only the
days they cover are read, and all other results are returned unchanged.
"""

from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    floor_to,
    from_seconds,
    plus_seconds,
    to_seconds,
)
from tollbook.operators.skew import skew_join, measured
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.scratch import materialize
from tollbook.sources.store import Store
from tollbook.sources.tables import Period, Source
from tollbook.streaming import measures
from tollbook.streaming.lateness import LATE_RECORDS
from tollbook.streaming.monitors import (
    HANDLER_HEALTH,
    LEG_PAIRS,
    REDIAL_SESSIONS,
    SMS_BURSTS,
)


class Restatement:
    """Recomputes a monitor's results as if no file had arrived behind its watermark.

    Reads a single commit of the monitor's store and never writes to it, so the stream can keep
    running. Call each method with the same arguments the monitor was started with.

    Args:
        source: Must contain every record the monitor received, e.g. the store of a history stream
            over the same feed. Records found only in `source` also count in the restated results.
    """

    def __init__(
        self, store: Store, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        self._state = store.begin()
        self._source = source
        self._settings = settings

    def handler_health(self) -> DataFrame:
        """Return each handler's hourly attempts, completions, talk time and wait time."""

        def restate(stored: DataFrame, late: DataFrame) -> DataFrame:
            hour = _slot_start(SECONDS_PER_HOUR).alias("hour_start")
            affected_hours = _keys(late, "handlerid", hour)
            calls = measures.calls_with_handler(
                self._records_near(late, 0), self._settings
            )
            recomputed = measures.hourly_health(
                _semi_join(calls.select("*", hour), affected_hours), self._settings
            )
            return _anti_join(stored, affected_hours).unionByName(recomputed)

        return self._restated(HANDLER_HEALTH, restate)

    def sms_bursts(
        self,
        min_messages: int = measures.BURST_MESSAGES,
        min_recipients: int = measures.BURST_RECIPIENTS,
        slide_seconds: int = measures.BURST_SLIDE_SECONDS,
    ) -> DataFrame:
        """Return SMS bursts, including those that meet the thresholds only with late messages."""

        def restate(stored: DataFrame, late: DataFrame) -> DataFrame:
            slide_start = _slot_start(slide_seconds)
            starts = F.explode(
                F.array(plus_seconds(slide_start, -slide_seconds), slide_start)
            )
            affected_windows = _keys(late, "un", starts.alias("window_start"))
            records = self._records_near(late, 2 * slide_seconds)
            messages = _semi_join(
                measures.sent_messages(records, self._settings), _keys(late, "un")
            )
            burst_args = min_messages, min_recipients, slide_seconds
            recomputed = _semi_join(
                measures.bursts(messages, self._settings, *burst_args), affected_windows
            )
            return _anti_join(stored, affected_windows).unionByName(recomputed)

        return self._restated(SMS_BURSTS, restate)

    def leg_pairs(self, max_setup_seconds: int = measures.SETUP_SECONDS) -> DataFrame:
        """Return call leg pairs, including those where one or both legs arrived late."""

        def restate(stored: DataFrame, late: DataFrame) -> DataFrame:
            records = self._records_near(late, max_setup_seconds)
            legs = _semi_join(
                measures.call_legs(records, self._settings), _keys(late, "sid")
            )
            recomputed = measures.leg_pairs(legs, self._settings, max_setup_seconds)
            recomputed = materialize(recomputed, "pairs")
            return _anti_join(stored, recomputed.select("out_id", "in_id")).unionByName(
                recomputed
            )

        return self._restated(LEG_PAIRS, restate)

    def redial_sessions(
        self,
        min_attempts: int = measures.REDIAL_ATTEMPTS,
        gap_seconds: int = measures.REDIAL_GAP_SECONDS,
    ) -> DataFrame:
        """Return sessions with at least `min_attempts`. Late attempts may extend or merge them."""

        def restate(stored: DataFrame, late: DataFrame) -> DataFrame:
            # Marker runs add no attempts; they only flag the sessions that contain late records.
            markers = measures.preaggregate_runs(
                measures.attempts(late, self._settings), gap_seconds
            )
            markers = markers.withColumnRenamed("attempts", "late").drop("completed")
            keys = _keys(markers, *measures.REDIAL_KEY)
            is_affected = F.isnotnull("late")

            def sessionize_with_markers(runs: DataFrame) -> DataFrame:
                combined = runs.unionByName(markers, allowMissingColumns=True)
                return measures.sessionize_runs(combined, gap_seconds)

            # The stored sessions determine the new session bounds, and thus which days to read.
            bounds = materialize(
                sessionize_with_markers(_semi_join(stored, keys)), "sessions"
            )
            records = self._records(
                bounds.filter(is_affected), "first_start", "last_start"
            )
            calls = measures.placed_calls(records, self._settings)
            calls = _semi_join(
                calls.withColumn("dialled", dialled_number(F.col("bn"))), keys
            )
            runs = measures.preaggregate_runs(
                measures.attempts(calls, self._settings), gap_seconds
            )
            sessions = bounds.filter(~is_affected).unionByName(
                sessionize_with_markers(runs).filter(is_affected)
            )
            return _anti_join(stored, keys).unionByName(sessions.drop("late"))

        return self._restated(REDIAL_SESSIONS, restate).filter(
            F.col("attempts") >= min_attempts
        )

    def _restated(
        self, table: str, restate: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        stored = self._state.read(table)
        if not self._state.has(LATE_RECORDS):
            return stored
        return restate(stored, self._state.read(LATE_RECORDS)).select(*stored.columns)

    def _records_near(self, late: DataFrame, seconds: int) -> DataFrame:
        start = F.col("starttime")
        return self._records(
            late, plus_seconds(start, -seconds), plus_seconds(start, seconds)
        )

    def _records(
        self, ranges: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Read the call records for every day overlapping the given time ranges (at least one)."""
        days = ranges.select(
            F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")
        )
        periods = _consecutive_periods(days.agg(F.collect_set("day")).first()[0])
        return reduce(
            DataFrame.unionByName, (self._source.read_records([p]) for p in periods)
        )


def _consecutive_periods(days: list[date]) -> list[Period]:
    """Merge each run of consecutive days into a single period."""
    periods = []
    for _, run in groupby(
        enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
    ):
        day_ends = [datetime.combine(day, time.max) for _, day in run]
        periods.append((day_ends[0] - timedelta(days=1), day_ends[-1]))
    return periods


def _slot_start(seconds: int) -> Column:
    return from_seconds(floor_to(to_seconds(F.col("starttime")), seconds))


def _keys(df: DataFrame, *columns: Column | str) -> DataFrame:
    return measured(df.select(*columns).distinct())


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(df, keys, keys.columns, "semi")


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(df, keys, keys.columns, "anti")
