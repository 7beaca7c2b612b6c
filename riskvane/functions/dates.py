"""Date arithmetic that does not depend on the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, for month differences and range window frames."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month_index)


def explode_periods(date_col: Column | str, *grains: str) -> Column:
    """Generate a row of `grain` and `period_start` for each grain; the grain 'all' has a null start."""
    starts = {
        grain: F.lit(None).cast("date") if grain == "all" else F.trunc(date_col, grain)
        for grain in grains
    }
    periods = [
        F.struct(F.lit(name).alias("grain"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def resolve_run_date(as_of: date | None = None) -> date:
    """Return the logical run date, defaulting to today in UTC."""
    return as_of or datetime.now(UTC).date()


def resolve_run_timestamp(run_at: datetime | None = None) -> datetime:
    """Return the timestamp recorded on a run's rows, defaulting to the current UTC time."""
    return run_at or datetime.now(UTC)
