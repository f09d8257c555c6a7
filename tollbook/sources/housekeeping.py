"""Reclaim storage from files and folders that a run wrote and later replaced."""

import time
from collections.abc import Callable, Container

from tollbook.sources.location import NewFolder


class Housekeeping:
    """Tracks the store and staging paths created by one run, and how to clean up each of them.

    Only tracked paths are ever removed. This bounds the storage used by a long-running service or
    stream. Paths orphaned by other runs are left to `Store.unused_folders`.

    Attributes:
        staging: Staging folders of unfinished exports.
    """

    def __init__(self, grace_seconds: float) -> None:
        self.staging: list[NewFolder] = []
        self._grace_seconds = grace_seconds
        self._removers: dict[str, Callable[[], None]] = {}
        self._unused_since: dict[str, float] = {}

    def made(self, path: str, cleanup: Callable[[], None]) -> None:
        """Register a file or folder that this run has just written, with its cleanup callback."""
        self._removers[path] = cleanup

    def sweep(self, in_use: Container[str]) -> None:
        """Remove paths left unused for the grace period, which gives readers time to finish."""
        now = time.monotonic()
        for path in [path for path in self._removers if path not in in_use]:
            if now - self._unused_since.setdefault(path, now) >= self._grace_seconds:
                self._removers.pop(path)()
                del self._unused_since[path]

    def clear_staging(self) -> None:
        """Remove the staging folders. Call only when no staged file is waiting to be published."""
        while self.staging:
            self.staging.pop().remove()
