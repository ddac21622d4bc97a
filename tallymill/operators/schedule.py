"""Date ranges for daily incremental loads. Days are half-open intervals in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymill.functions.dates import timestamp_ntz_literal

_DAY = timedelta(days=1)


def get_due_days(start: date, as_of: datetime, catchup: bool = False) -> list[date]:
    """Return the completed days to load: all since `start` if `catchup` is set, otherwise only the latest."""
    first_day = _utc_day(start)
    last_day = _utc_day(as_of) - _DAY
    days = [
        first_day + offset * _DAY for offset in range((last_day - first_day).days + 1)
    ]
    return days if catchup else days[-1:]


def filter_by_date_range(
    df: DataFrame, timestamp_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Filter on a TIMESTAMP_NTZ column from `first_day` to `last_day` inclusive, and prepend `run_day`.

    Filters on the raw column to allow predicate pushdown. Also supports streaming DataFrames.
    """
    start_ts, end_ts = (
        timestamp_ntz_literal(datetime.combine(day, time.min))
        for day in (first_day, last_day + _DAY)
    )
    filtered_df = df.filter(
        (col(timestamp_col) >= start_ts) & (col(timestamp_col) < end_ts)
    )
    return filtered_df.select(col(timestamp_col).cast("date").alias("run_day"), "*")


def daily_increment(
    df: DataFrame,
    timestamp_col: str,
    start: date,
    as_of: datetime,
    catchup: bool = False,
) -> DataFrame:
    """Return the rows for the days from `get_due_days`. The result is empty until the first day is complete."""
    days = get_due_days(start, as_of, catchup)
    if not days:
        return filter_by_date_range(df, timestamp_col, start, start).filter(lit(False))
    return filter_by_date_range(df, timestamp_col, days[0], days[-1])


def _utc_day(value: date) -> date:
    if not isinstance(value, datetime):
        return value
    return (value.astimezone(UTC) if value.tzinfo else value).date()
