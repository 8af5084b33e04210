"""Quality gate between Silver and Gold: row count, null rate, schema, value range and freshness.

Each table's metrics come from a single-row aggregation that scans only the required columns once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, isnull, unix_micros, when
from pyspark.sql.types import DoubleType, FloatType

from chartlake.functions.parsing import read_instant
from chartlake.quality.faults import QualityError
from chartlake.schemas import (
    BOOLEAN,
    LONG,
    MAX_PLAUSIBLE_VIEWS,
    DOUBLE,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    record,
)
from chartlake.session import run_concurrently
from chartlake.sources.dataset import (
    READ_ERRORS,
    summarize_error,
    create_local_dataframe,
)

# Required columns of each Silver table.
CRITICAL_STATISTICS_COLUMNS = ("video_id", "title", "channel_title", "views", "region")
CRITICAL_CATEGORY_COLUMNS = ("id", "region")
# Write timestamp columns for the freshness check, in order of preference.
_TIME_COLUMNS = ("_processed_at", "_ingestion_timestamp")
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

REPORT_SCHEMA = record(
    table_name=STRING,
    check_name=STRING,
    column_name=STRING,
    measured=DOUBLE,
    threshold=DOUBLE,
    passed=BOOLEAN,
    message=STRING,
    missing_columns=STRING_ARRAY,
    negative_count=LONG,
    extreme_count=LONG,
    latest_record=TIMESTAMP,
    cutoff=TIMESTAMP,
    quality_passed=BOOLEAN,
    checks_passed=LONG,
    checks_total=LONG,
    as_of=TIMESTAMP,
)


@dataclass(frozen=True)
class Thresholds:
    """Quality check thresholds. A value equal to its threshold passes."""

    min_rows: int = 10
    max_null_pct: float = 5.0
    max_views: int = MAX_PLAUSIBLE_VIEWS
    max_age_hours: float = 48.0


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class CheckedTable:
    """A table and its check configuration. The gate calls `open` so it can report read errors."""

    name: str
    open: Callable[[], DataFrame]
    critical_columns: tuple[str, ...] = ()
    ranged_column: str | None = None

    @classmethod
    def statistics(cls, name: str, open: Callable[[], DataFrame]) -> "CheckedTable":
        """Configure the checks for a Silver statistics table."""
        return cls(name, open, CRITICAL_STATISTICS_COLUMNS, "views")

    @classmethod
    def categories(cls, name: str, open: Callable[[], DataFrame]) -> "CheckedTable":
        """Configure the checks for a Silver categories table."""
        return cls(name, open, CRITICAL_CATEGORY_COLUMNS)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check on one table. Fields that do not apply to the check are None."""

    table_name: str
    check_name: str
    passed: bool
    message: str
    measured: float | None = None
    threshold: float | None = None
    column_name: str | None = None
    missing_columns: list[str] | None = None
    negative_count: int | None = None
    extreme_count: int | None = None
    latest_record: datetime | None = None
    cutoff: datetime | None = None


@dataclass(frozen=True)
class GateResult:
    """All check results from one quality gate run."""

    checks: tuple[CheckResult, ...]
    as_of: datetime

    @property
    def failures(self) -> tuple[CheckResult, ...]:
        """The checks that failed."""
        return tuple(check for check in self.checks if not check.passed)

    @property
    def passed(self) -> bool:
        """Whether every check passed, allowing Gold to be built."""
        return not self.failures

    def require(self) -> None:
        """Raise `QualityError` unless every check passed."""
        if not self.passed:
            raise QualityError(
                " ".join(f"{c.table_name}: {c.message}" for c in self.failures)
            )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, each including the overall gate result."""
        summary = {
            "quality_passed": self.passed,
            "checks_passed": len(self.checks) - len(self.failures),
            "checks_total": len(self.checks),
            "as_of": self.as_of,
        }
        return create_local_dataframe(
            spark, REPORT_SCHEMA, [asdict(check) | summary for check in self.checks]
        )


def check_tables(
    spark: SparkSession,
    tables: Sequence[CheckedTable],
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> GateResult:
    """Run every check on every table. An unreadable table fails without stopping the others."""
    results = run_concurrently(
        spark, *[partial(_check_table, table, as_of, limits) for table in tables]
    )
    return GateResult(tuple(check for checks in results for check in checks), as_of)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that matches null or NaN. Empty strings do not count as missing."""
    if isinstance(df.schema[name].dataType, FloatType | DoubleType):
        return isnull(name) | isnan(name)
    return isnull(name)


def _check_table(
    table: CheckedTable, as_of: datetime, limits: Thresholds
) -> list[CheckResult]:
    try:
        metrics = _compute_metrics(table, limits)
    except READ_ERRORS as error:
        return [CheckResult(table.name, "read_table", False, summarize_error(error))]
    return [
        _check_row_count(table, metrics, limits),
        *_check_null_rates(table, metrics, limits),
        _check_schema(table, metrics),
        *_check_value_range(table, metrics, limits),
        _check_freshness(table, metrics, as_of, limits),
    ]


def _compute_metrics(table: CheckedTable, limits: Thresholds) -> dict[str, int | None]:
    """Compute all check metrics in one aggregation, omitting those for missing columns."""
    df = table.open()
    metrics = {"rows": count("*")}
    for name in set(table.critical_columns) & set(df.columns):
        metrics[f"nulls in {name}"] = count_if(is_missing(df, name))
    if table.ranged_column in df.columns:
        value = when(~is_missing(df, table.ranged_column), col(table.ranged_column))
        metrics["negative"] = count_if(value < 0)
        metrics["extreme"] = count_if(value > limits.max_views)
    if name := next((name for name in _TIME_COLUMNS if name in df.columns), None):
        raw_time = col(name)
        is_string = df.schema[name].dataType == STRING
        written_at = (
            read_instant(raw_time) if is_string else raw_time.try_cast("timestamp")
        )
        metrics["latest"] = unix_micros(F.max(written_at))
        metrics["unreadable times"] = count(raw_time) - count(written_at)
    return (
        df.agg(*[expr.alias(name) for name, expr in metrics.items()]).first().asDict()
    )


def _check_row_count(
    table: CheckedTable, metrics: dict, limits: Thresholds
) -> CheckResult:
    row_count = metrics["rows"]
    message = f"{row_count} rows; at least {limits.min_rows} are needed."
    return CheckResult(
        table.name,
        "row_count",
        row_count >= limits.min_rows,
        message,
        row_count,
        limits.min_rows,
    )


def _check_null_rates(
    table: CheckedTable, metrics: dict, limits: Thresholds
) -> Iterator[CheckResult]:
    limit = limits.max_null_pct
    for name in table.critical_columns:
        null_count = metrics.get(f"nulls in {name}")
        if null_count is None:
            yield CheckResult(
                table.name, "null_pct", False, f"There is no {name}.", None, limit, name
            )
            continue
        null_pct = Decimal(100 * null_count) / max(metrics["rows"], 1)
        rounded_pct = float(null_pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
        message = f"{name} is null in {rounded_pct} percent of the rows; up to {limit} is allowed."
        yield CheckResult(
            table.name,
            "null_pct",
            float(null_pct) <= limit,
            message,
            rounded_pct,
            limit,
            name,
        )


def _check_schema(table: CheckedTable, metrics: dict) -> CheckResult:
    missing = sorted(
        name for name in table.critical_columns if f"nulls in {name}" not in metrics
    )
    message = f"Critical columns that are absent: {', '.join(missing) or 'none'}."
    return CheckResult(
        table.name,
        "schema",
        not missing,
        message,
        len(missing),
        0,
        missing_columns=missing,
    )


def _check_value_range(
    table: CheckedTable, metrics: dict, limits: Thresholds
) -> Iterator[CheckResult]:
    if "negative" in metrics:
        negative = metrics["negative"]
        extreme = metrics["extreme"]
        name = table.ranged_column
        message = f"{name} is below 0 in {negative} rows and above {limits.max_views} in {extreme}."
        out_of_range = negative + extreme
        counts = {"negative_count": negative, "extreme_count": extreme}
        yield CheckResult(
            table.name,
            "value_range",
            out_of_range == 0,
            message,
            out_of_range,
            0,
            name,
            **counts,
        )


def _check_freshness(
    table: CheckedTable, metrics: dict, as_of: datetime, limits: Thresholds
) -> CheckResult:
    make_result = partial(
        CheckResult, table.name, "freshness", threshold=limits.max_age_hours
    )
    if "latest" not in metrics:
        return make_result(
            True, "Not checked: the table does not say when it was written."
        )
    if metrics["unreadable times"]:
        return make_result(
            True, f"Not checked: {metrics['unreadable times']} times are unreadable."
        )
    if metrics["latest"] is None:
        return make_result(False, "No row has a time.")
    latest = _EPOCH + timedelta(microseconds=metrics["latest"])
    age_hours = (as_of - latest) / timedelta(hours=1)
    cutoff = as_of - timedelta(hours=limits.max_age_hours)
    message = f"Last written at {latest.isoformat()}."
    return make_result(
        latest >= cutoff, message, age_hours, latest_record=latest, cutoff=cutoff
    )
