"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession

from tollbook.catalog import discover_queries
from tollbook.operators.validation import RejectedRecordError
from tollbook.plans import cycle, export, ingest, landing, purge, quotas
from tollbook.plans.adjustments import post_adjustments
from tollbook.plans.ingest import PurgedPeriodError
from tollbook.plans.landing import BilledStoreError
from tollbook.plans.state import (
    BILLED_LINES,
    POOL,
    QUARANTINE,
    QUOTAS,
    StoredTables,
    seed_state,
)
from tollbook.plans.writeback import (
    BalanceConflictError,
    compare_balances,
    write_back_state,
)
from tollbook.reports.itemised import store_statements
from tollbook.reports.usage import store_daily_usage
from tollbook.session import build_session
from tollbook.settings import Settings
from tollbook.sources.billing_files import read_billing_files
from tollbook.sources.feed import read_feed
from tollbook.sources.history import HistorySource
from tollbook.sources.store import MissingTableError, Store
from tollbook.sources.tables import (
    JdbcSource,
    MissingColumnError,
    ParquetSource,
    Source,
)
from tollbook.streaming import billing, history, intake, monitors, rating
from tollbook.streaming.restatement import Restatement

_MONITORS = {
    "health": Restatement.handler_health,
    "bursts": Restatement.sms_bursts,
    "pairing": Restatement.leg_pairs,
    "redials": Restatement.redial_sessions,
}
_RECORD_STREAMS = ("dedup", "history", "ingest", "billing", *_MONITORS)
_POOL_STREAMS = ("rating", "alerts", "export")

_USER_ERRORS = (
    BalanceConflictError,
    BilledStoreError,
    MissingColumnError,
    MissingTableError,
    PurgedPeriodError,
    RejectedRecordError,
)

_OPTIONS = {
    "source": {
        "help": "a folder of Parquet tables, store:FOLDER, or jdbc:FILE naming a JSON file with "
        "the arguments of JdbcSource",
    },
    "history": {
        "help": "take the call records from the store of a history stream instead"
    },
    "state": {"required": True, "help": "the folder of the stored tables"},
    "target": {
        "help": "the store of operational tables; a write-back makes it if it is new"
    },
    "merge": {
        "action": "store_true",
        "help": "keep both changes where a balance has two",
    },
    "shared_quotas": {
        "help": "a store of quotas that others refill; from the source if new"
    },
    "output": {"help": "the folder to write to"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the local time of the run; default now",
    },
    "first": {"type": datetime.fromisoformat, "help": "the start of the period"},
    "last": {"type": datetime.fromisoformat, "help": "the end of the period"},
    "one_batch": {"action": "store_true", "help": "export only the next file"},
    "slices": {"type": int, "nargs": "+", "help": "redo only these hourly slices"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rebuild only these days",
    },
    "files": {"help": "a folder of published billing files"},
    "job": {"choices": _RECORD_STREAMS + _POOL_STREAMS},
    "monitor": {"choices": tuple(_MONITORS)},
    "feed": {"help": "the folder in which the Parquet files of the stream arrive"},
    "files_per_portion": {
        "type": int,
        "help": "the most files in one portion of the stream",
    },
    "every": {
        "type": int,
        "help": "keep running, with a portion every so many seconds",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "end the billing stream with this cycle",
    },
    "grace_seconds": {
        "type": int,
        "help": "how long a cycle of the stream waits for its records",
    },
    "name": {"help": "the named query"},
    "data": {"help": "a folder of Parquet tables"},
}


def _ingest(source: Source, state: Store, as_of: datetime, settings: Settings) -> str:
    """Ingest new billable records from the lookback window into the pool."""
    report = ingest.ingest(source, seed_state(state, source, POOL), as_of, settings)
    return f"added {report.added} records; per slice, newest first: {report.per_slice}"


def _backfill(
    source: Source, state: Store, first: datetime, last: datetime, settings: Settings
) -> str:
    """Backfill the pool with billable records from a past period that were never billed."""
    if state.begin().has(BILLED_LINES):
        added_df = billing.backfill_stream(source, state, first, last, settings)
    else:
        added_df = ingest.backfill(source, seed_state(state, source, POOL), first, last)
    return f"added {added_df.count()} records"


def _validate(source: Source, state: Store, settings: Settings) -> str:
    """Quarantine pending records that cannot be billed."""
    export.validate_backlog(seed_state(state, source, POOL, QUOTAS), state, settings)
    return f"{state.read(QUARANTINE).count()} records are in quarantine"


def _export(
    source: Source, state: Store, output: str, settings: Settings, one_batch=False
) -> str:
    """Rate pending records and publish them as billing files."""
    seed_state(state, source, POOL, QUOTAS)
    return str(export.export_backlog(state, output, settings, one_batch))


def _preview(source: Source, output: str, settings: Settings) -> str:
    """Dry-run an export: write the billing files without updating export flags or balances."""
    export.preview_export(source, output, settings)
    return f"written to {output}"


def _purge(state: Store, as_of: datetime, settings: Settings) -> str:
    """Delete exported pool rows older than the retention period."""
    return f"purged {purge.purge(state, as_of, settings)} records"


def _cycle(
    source: Source,
    state: Store,
    output: str,
    as_of: datetime,
    settings: Settings,
    shared_quotas=None,
) -> str:
    """Run one billing cycle: ingest, export and purge."""
    quota_store = _init_billing_stores(source, state, shared_quotas)
    return str(cycle.run_cycle(source, state, output, as_of, settings, quota_store))


def _service(
    source: Source, state: Store, output: str, settings: Settings, shared_quotas=None
) -> str:
    """Run billing cycles until SIGTERM, finishing the current cycle before shutting down."""
    stop_event = _create_sigterm_event()
    quota_store = _init_billing_stores(source, state, shared_quotas)
    cycle.run_service(
        source, state, output, settings, stop=stop_event, shared=quota_store
    )
    return "stopped"


def _grants(source: Source, state: Store) -> str:
    """Apply new refills and resets to the quotas."""
    quotas_df = quotas.apply_grants(
        source.read("quota_grants"), seed_state(state, source, QUOTAS)
    )
    return f"changed {quotas_df.filter('grants > 0').count()} quotas"


def _quotas(source: Source, state: Store) -> str:
    """Sync new, corrected and recoded quotas from the source, preserving debited balances."""
    changes = quotas.refresh_quotas(
        source.read(QUOTAS), seed_state(state, source, QUOTAS)
    )
    return ", ".join(f"{change_type} {count}" for change_type, count in changes.items())


def _write_back(source: Source, state: Store, target: str, merge=False) -> str:
    """Write new pool rows, export flags, purges and balances back to the operational tables."""
    target_store = seed_state(Store(state.spark, target), source, POOL, QUOTAS)
    return f"made {write_back_state(state, target_store, merge).count()} changes"


def _compare(state: Store, target: str, output: str) -> str:
    """Save the balance changes a write-back would make, and all conflicts, to a new directory."""
    compare_balances(state, Store(state.spark, target)).write.parquet(output)
    counts_df = state.spark.read.parquet(output).groupBy("changed_by").count()
    return (
        f"written to {output}; balances changed by: {dict(sorted(counts_df.collect()))}"
    )


def _adjust(source: Source, state: Store) -> str:
    """Post credits and debits to reconcile published lines with the current source data."""
    return f"posted {post_adjustments(source, state).count()} adjustments"


def _snapshot(source: Source, state: Store) -> str:
    """Snapshot the operational tables into a store."""
    counts_df = (
        landing.take_snapshot(source, state)
        .select("table_name", "rows_stored")
        .distinct()
    )
    return f"stored rows: {dict(sorted(counts_df.collect()))}"


def _extract(
    source: Source, state: Store, as_of: datetime, settings: Settings, slices=None
) -> str:
    """Extract raw records from the lookback window and store them by hourly slice."""
    extract_df = landing.extract_slices(source, state, as_of, settings, slices)
    return f"the extract holds {extract_df.count()} records"


def _load_files(files: str, state: Store) -> str:
    """Load a directory of published billing files into a typed table."""
    archive_df = landing.load_archive(read_billing_files(state.spark, files), state)
    return f"the archive holds {archive_df.count()} lines"


def _usage(source: Source, state: Store, days=()) -> str:
    """Build the per-account daily usage table."""
    return (
        f"the usage table holds {store_daily_usage(source, state, days).count()} rows"
    )


def _statements(source: Source, state: Store) -> str:
    """Build monthly itemised statements from the billing archive."""
    items_df = store_statements(source.read("billing_archive"), state)
    return f"the statements hold {items_df.count()} items"


def _unused(state: Store) -> str:
    """List orphaned directories and old commit files that no table references."""
    return "\n".join(state.unused_folders() + state.old_commits())


def _stream(
    job: str,
    feed: str,
    state: Store,
    settings: Settings,
    source=None,
    output=None,
    files_per_portion=None,
    every=None,
    until=datetime.max,
    grace_seconds=billing.GRACE_SECONDS,
) -> str:
    """Start or resume a streaming job over a directory of incoming files; stop on SIGTERM."""
    if job in ("export", "billing") and not output:
        raise SystemExit(f"the {job} stream needs --output")
    if job in (*_POOL_STREAMS, "billing", "ingest"):
        if not source:
            raise SystemExit(f"the {job} stream needs --source")
        seed_state(state, source, POOL if job == "ingest" else QUOTAS)
    feed_df = read_feed(
        state.spark, feed, POOL if job in _POOL_STREAMS else "cdr", files_per_portion
    )
    stop_event = _create_sigterm_event()
    if job == "billing":
        billing_stream = billing.BillingStream(source, state, output, settings)
        billing_stream.run(feed_df, every, until, grace_seconds, stop_event)
        return "stopped"
    query_factories = {
        "dedup": lambda: intake.start_dedup(feed_df, state, settings, every),
        "history": lambda: history.start_history(feed_df, state, settings, every),
        "ingest": lambda: intake.start_ingest(feed_df, source, state, settings, every),
        "rating": lambda: rating.start_rating(feed_df, state, settings, every),
        "alerts": lambda: rating.start_quota_alerts(feed_df, state, settings, every),
        "export": lambda: billing.start_export(feed_df, state, output, settings, every),
        "health": lambda: monitors.start_handler_health(
            feed_df, state, settings, every
        ),
        "bursts": lambda: monitors.start_sms_bursts(feed_df, state, settings, every),
        "pairing": lambda: monitors.start_leg_pairing(feed_df, state, settings, every),
        "redials": lambda: monitors.start_redial_sessions(
            feed_df, state, settings, every
        ),
    }
    query = query_factories[job]()
    while not query.awaitTermination(1):
        if stop_event.is_set():
            query.stop()
    return "stopped"


def _restate(
    monitor: str, source: Source, state: Store, output: str, settings: Settings
) -> str:
    """Write a monitor's results, including late-arriving records, to a new Parquet directory."""
    _MONITORS[monitor](Restatement(state, source, settings)).write.parquet(output)
    return f"written to {output}"


def _query(spark: SparkSession, name: str, data: str, output=None) -> str:
    """Run a named query and write the result to a new Parquet directory or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"no query is named {name}; choose from {', '.join(queries)}")
    result_df = queries[name](spark, data)
    if output:
        result_df.write.parquet(output)
        return f"written to {output}"
    result_df.show(truncate=False)
    return "use --output for the whole result"


_COMMANDS: tuple[Callable[..., str], ...] = (
    _cycle,
    _service,
    _ingest,
    _backfill,
    _validate,
    _export,
    _preview,
    _purge,
    _grants,
    _quotas,
    _write_back,
    _compare,
    _adjust,
    _snapshot,
    _extract,
    _load_files,
    _usage,
    _statements,
    _unused,
    _stream,
    _restate,
    _query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    command_params = inspect.signature(command).parameters
    if "settings" in command_params:
        try:
            args["settings"] = Settings(
                *(args.pop(field.name) for field in fields(Settings))
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tollbook").setLevel(logging.INFO)
    spark = args["spark"] = build_session()
    args["as_of"] = args.get("as_of") or datetime.now().replace(microsecond=0)
    if args.get("source"):
        args["source"] = _open_source(spark, args["source"])
        if args["history"]:
            args["source"] = HistorySource(
                Store(spark, args["history"]), args["source"]
            )
    if "state" in command_params:
        args["state"] = Store(spark, args["state"])
    original_handler = signal.getsignal(signal.SIGTERM)
    try:
        print(command(**{name: args[name] for name in command_params}))
    except _USER_ERRORS as error:
        raise SystemExit(f"tollbook: {error}") from error
    finally:
        # Long-running jobs replace the SIGTERM handler. Restore it so the caller can be terminated.
        if signal.getsignal(signal.SIGTERM) is not original_handler:
            signal.signal(signal.SIGTERM, original_handler or signal.SIG_DFL)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tollbook", description="Telecom pre-billing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.name == "settings":
                _add_settings_arguments(subparser)
            elif param.name in _OPTIONS:
                has_default = param.default is not param.empty
                base_kwargs = {
                    "required": not has_default and param.name != "as_of",
                    "default": param.default if has_default else None,
                }
                subparser.add_argument(
                    _to_cli_flag(param.name), **base_kwargs | _OPTIONS[param.name]
                )
            if param.name == "source":
                subparser.add_argument("--history", **_OPTIONS["history"])
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    for field in fields(Settings):
        kwargs = (
            {"action": "store_true"}
            if field.type is bool
            else {"type": int, "metavar": "N"}
        )
        parser.add_argument(
            _to_cli_flag(field.name),
            default=field.default,
            help=f"default {field.default}",
            **kwargs,
        )


def _init_billing_stores(
    source: Source, state: Store, shared_quotas: str | None
) -> Store | None:
    """Seed the billing stores from the source and return the shared quota store, if any."""
    if shared_quotas is None:
        seed_state(state, source, POOL, QUOTAS)
        return None
    seed_state(state, source, POOL)
    return seed_state(Store(state.spark, shared_quotas), source, QUOTAS)


def _create_sigterm_event() -> Event:
    stop_event = Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    return stop_event


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _open_source(spark: SparkSession, uri: str) -> Source:
    scheme, _, path = uri.partition(":")
    if scheme == "store":
        return StoredTables(Store(spark, path))
    if scheme == "jdbc":
        return JdbcSource(spark, **json.loads(Path(path).read_text(encoding="utf-8")))
    return ParquetSource(spark, uri)
