"""Metadata that identifies a job run."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Run:
    """A job's name and start time.

    Quarantined rows, reports and alerts are keyed by job name, so a rerun replaces its own records.
    """

    job_name: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def batch(self, batch_no: int) -> "Run":
        """Return a run for one batch, with its own job name so its records are kept separate."""
        return Run(f"{self.job_name}-{batch_no}", self.started_at)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's `_processed_at` and `_job_name` audit columns."""
        return df.withColumns(
            {"_processed_at": lit(self.started_at), "_job_name": lit(self.job_name)}
        )
