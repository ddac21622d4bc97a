"""Date and `timestamp_ntz` expressions, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    substring_index,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    typeof,
    unix_micros,
    when,
)

# Date formats used by upstream sources: yyyy-MM-dd HH:mm:ss, yyyy-MM-dd and M/d/yyyy.
DATE_FORMAT_PATTERNS = {
    "timestamp": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "iso": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "slash": r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z",
}
_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(
    value: Column, extra_formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse a string matching `DATE_FORMAT_PATTERNS` or one of the Spark datetime patterns in `extra_formats`.

    The entire string must be a valid date. Padded, out-of-range or unrecognized values return null, or fail
    the job if `strict` is set. Date and timestamp columns are cast without parsing.
    """
    text = value.cast("string")
    iso_text = coalesce(
        when(text.rlike(DATE_FORMAT_PATTERNS["slash"]), _slash_date_to_iso(text)),
        when(
            text.rlike(DATE_FORMAT_PATTERNS["iso"])
            | text.rlike(DATE_FORMAT_PATTERNS["timestamp"]),
            text,
        ),
    )
    parsed = coalesce(
        iso_text.try_cast("timestamp_ntz"),
        *[_parse_as_utc(text, fmt) for fmt in extra_formats],
    )
    if strict:
        parse_error = raise_error(concat(lit("Unreadable date: '"), text, lit("'")))
        parsed = coalesce(parsed, when(text.isNotNull(), parse_error))
    is_datetime_type = typeof(value).isin("date", "timestamp", "timestamp_ntz")
    return when(is_datetime_type, value.try_cast("timestamp_ntz")).otherwise(parsed)


def parse_date(value: Column, strict: bool = False) -> Column:
    """Parse a value with `parse_timestamp` and cast it to a date."""
    return parse_timestamp(value, strict=strict).cast("date")


def detect_date_format(raw_date: Column, parsed: Column) -> Column:
    """Return the format of a raw date: a key of `DATE_FORMAT_PATTERNS`, 'missing' or 'invalid'."""
    text = raw_date.cast("string")
    return (
        when(text.isNull(), "missing")
        .when(parsed.isNull(), "invalid")
        .when(text.contains("/"), "slash")
        .when(text.contains(":"), "timestamp")
        .otherwise("iso")
    )


def extract_year(moment: Column) -> Column:
    """Return the calendar year of a date or timestamp."""
    return F.year(moment.cast("date"))


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would interpret the value in the local time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to timestamps."""
    return _microsecond_interval(lit(duration // timedelta(microseconds=1)))


def epoch_micros(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since 1970-01-01 00:00."""
    return (
        (moment - timestamp_ntz_literal(_EPOCH)).cast("decimal(19,6)") * 1_000_000
    ).cast("bigint")


def ntz_to_instant(moment: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to an instant (`timestamp`), as required for watermarks."""
    return timestamp_micros(epoch_micros(moment))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant (`timestamp`) to a UTC `timestamp_ntz`."""
    return timestamp_ntz_literal(_EPOCH) + _microsecond_interval(unix_micros(instant))


def _slash_date_to_iso(slash_date: Column) -> Column:
    month = substring_index(slash_date, "/", 1)
    year = substring_index(slash_date, "/", -1)
    day = substring_index(substring_index(slash_date, "/", 2), "/", -1)
    return concat_ws("-", year, month, day)


def _microsecond_interval(micros: Column) -> Column:
    return micros * expr("INTERVAL '0.000001' SECOND")


def _parse_as_utc(text: Column, pattern: str) -> Column:
    return instant_to_ntz(
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    )
