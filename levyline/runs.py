"""Run metadata for a load. Transformations take it as an argument and never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = timezone(timedelta(hours=8))
# Run ID prefix for streaming micro-batches.
BATCH_PREFIX = "batch_"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Run:
    """A single load's ID and the audit timestamp applied to all of its output."""

    id: str
    time: datetime

    @classmethod
    def at(cls, start_time: datetime | str) -> Run:
        """Create a run starting at ``start_time``. Naive timestamps are interpreted in ``LOCAL_ZONE``."""
        if isinstance(start_time, str):
            start_time = datetime.fromisoformat(start_time)
        local_time = (
            start_time.astimezone(LOCAL_ZONE)
            if start_time.tzinfo
            else start_time.replace(tzinfo=LOCAL_ZONE)
        )
        return cls(f"run_{local_time:%Y%m%dT%H%M%S%z}", local_time)

    @classmethod
    def at_micros(cls, epoch_micros: int) -> Run:
        """Create a run from a start time in microseconds since the Unix epoch."""
        return cls.at(_EPOCH + timedelta(microseconds=epoch_micros))

    @classmethod
    def now(cls) -> Run:
        """Create a run starting at the current time."""
        return cls.at(datetime.now(LOCAL_ZONE))

    @property
    def local_date(self) -> date:
        """The run's local date, used as the load date for its files and rows."""
        return self.time.astimezone(LOCAL_ZONE).date()

    @property
    def timestamp(self) -> Column:
        """The run's start time as a timestamp literal."""
        return F.expr(f"TIMESTAMP_LTZ'{self.time.isoformat()}'")

    def stamp(self, *timestamp_columns: str) -> dict[str, Column]:
        """Return a ``withColumns`` mapping for both run ID columns and the given timestamp columns."""
        run_id_columns = dict.fromkeys(
            ("created_run_id", "last_seen_run_id"), F.lit(self.id)
        )
        return run_id_columns | dict.fromkeys(timestamp_columns, self.timestamp)

    def audit(self) -> dict[str, Column]:
        """Return the four audit columns for rows inserted by this run."""
        return self.stamp("created_at", "updated_at")
