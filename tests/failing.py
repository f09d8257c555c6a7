"""Fault injection helpers that simulate a crash at a specific step of a job."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


@contextmanager
def crash_in(owner: object, name: str, on_call: int = 1) -> Iterator[None]:
    """Patch a callable so that call number `on_call` raises `InjectedFailure` without running."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise InjectedFailure(f"crash in {name}")
        return original(*args, **kwargs)

    with patch.object(owner, name, fail_on_nth_call):
        yield


def corrupt_parquet_files(directories: Iterable[str]) -> None:
    """Zero out the Parquet files in the given directories so that reading them fails."""
    files = [
        file
        for path in directories
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ]
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))
