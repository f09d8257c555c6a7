"""CLI tests that run in the shared test Spark session."""

import signal
from datetime import datetime

import pytest

from tests import worked_example as example
from tests.builders import ago, read_published_files, record, write_rows, write_tables
from tollbook.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_tables(tmp_path / "tables", **example.TABLES)

    def run_command(command: str) -> str:
        main(command.format(dir=tmp_path, as_of=example.AS_OF.isoformat()).split())
        return capsys.readouterr().out

    return run_command


def test_snapshot_cycle_and_load_files(run, tmp_path):
    assert "'cdr': 18" in run("snapshot --source {dir}/tables --state {dir}/snapshot")
    run(
        "cycle --source store:{dir}/snapshot --state {dir}/s --output {dir}/out --as-of {as_of}"
    )
    assert read_published_files(tmp_path / "out") == {
        example.EXPECTED_FILE_NAME: example.EXPECTED_FILE_CONTENT
    }
    assert "20 lines" in run("load-files --files {dir}/out --state {dir}/archive")


def test_service_stops_on_sigterm_and_restores_signal_handler(run, monkeypatch):
    def fake_run_service(*args, stop, shared):
        signal.raise_signal(signal.SIGTERM)
        assert stop.is_set()

    monkeypatch.setattr("tollbook.plans.cycle.run_service", fake_run_service)
    original_handler = signal.getsignal(signal.SIGTERM)
    assert "stopped" in run(
        "service --source {dir}/tables --state {dir}/s --output {dir}/out"
    )
    assert signal.getsignal(signal.SIGTERM) is original_handler


def test_individual_pipeline_commands(run, tmp_path):
    path_args = "--source {dir}/tables --state {dir}/s"
    assert "added 15" in run(f"ingest {path_args} --as-of {{as_of}}")
    assert "0 records" in run(f"validate {path_args} --strict")
    assert "changed 0" in run(f"grants {path_args}")
    run(f"export {path_args} --output {{dir}}/out --records-per-file 7 --one-batch")
    assert list(read_published_files(tmp_path / "out")) == ["cdr_1_7.txt"]
    assert "purged 5" in run("purge --state {dir}/s --as-of 2024-01-02T18:00:01")
    assert "added 1" in run(
        f"backfill {path_args} --first 2024-01-01 --last 2024-01-01T09:00"
    )
    assert "holds 1 " in run(f"extract {path_args} --as-of {{as_of}} --slices 0 1")
    assert "added 0, mended 0" in run(f"quotas {path_args}")
    assert "made 0" not in run(f"write-back {path_args} --target {{dir}}/t")
    assert "made 0" in run(f"write-back {path_args} --target {{dir}}/t")
    assert "hold 0 " in run(f"statements {path_args}")
    with pytest.raises(SystemExit, match="has billed"):
        run(f"snapshot {path_args}")
    assert "holds 1 " in run(f"usage {path_args} --days 2024-01-02")


def test_billing_stream_publishes_all_records_when_feed_is_idle(run, tmp_path):
    def run_stream(name: str, *ids: int, until: datetime | None = None) -> set[str]:
        options = f"--until {until.isoformat()}" if until else ""
        rows = [record(id, starttime=ago(hours=id)) for id in ids]
        write_rows(tmp_path / "feed" / f"{name}.parquet", "cdr", rows)
        path_args = (
            "--feed {dir}/feed --source {dir}/tables --state {dir}/s --output {dir}/out"
        )
        run(f"stream --job billing {path_args} {options}")
        return set(read_published_files(tmp_path / "out"))

    assert run_stream("a", 1, 2, until=ago(hours=2)) == {"cdr_2_1.txt"}
    assert run_stream("b", until=ago(days=-3)) == {"cdr_1_1.txt", "cdr_2_1.txt"}
    assert run_stream("c", 1, 2, 3) == {"cdr_1_1.txt", "cdr_2_1.txt", "cdr_3_1.txt"}


def test_missing_pool_table_exits_with_clear_error(run):
    with pytest.raises(SystemExit, match="no table cdr_pool"):
        run("purge --state {dir}/s")


def test_rejects_retention_not_exceeding_lookback(run, capsys):
    with pytest.raises(SystemExit):
        run("purge --state {dir}/s --retention-hours 24")
    assert "must be longer than the lookback" in capsys.readouterr().err
