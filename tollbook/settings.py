"""Configurable settings for the billing service."""

from dataclasses import dataclass
from datetime import datetime

# Default reporting period for the named queries.
PERIOD_START = datetime(2024, 1, 22)
AS_OF = datetime(2024, 1, 26, 18)


@dataclass(frozen=True)
class Settings:
    """Settings for the billing jobs.

    Attributes:
        lookback_hours: How late a call record may arrive and still be ingested.
        retention_hours: How long an exported record is retained in the pool.
        records_per_file: Maximum number of records per billing file.
        strict: Fail on a record that cannot be billed, instead of quarantining it.
        cycle_seconds: Interval between billing cycles.
        retry_seconds: Delay before retrying a failed cycle.
        follow_quotas: Sync new, corrected and recoded quotas from the source before each cycle.
        ledger: Keep a permanent ledger of the file and lines in which each record was billed.
    """

    lookback_hours: int = 24
    retention_hours: int = 32
    records_per_file: int = 50_000
    strict: bool = False
    cycle_seconds: int = 600
    retry_seconds: int = 180
    follow_quotas: bool = False
    ledger: bool = False

    def __post_init__(self) -> None:
        for name in ("lookback_hours", "records_per_file", "cycle_seconds"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.retention_hours <= self.lookback_hours:
            raise ValueError(
                f"the retention ({self.retention_hours} h) must be longer than the lookback "
                f"({self.lookback_hours} h), or purged records would be billed again"
            )


DEFAULTS = Settings()
