"""Date and time arithmetic in UTC, independent of the session time zone. Durations are in microseconds."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    to_date,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

from aftercast.functions.columns import ColumnOrName

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UTC = "+00:00"
KST = "+09:00"

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

PERIODS = ("day", "week", "month", "quarter", "year")
_PERIOD_DAYS = {"day": 1, "week": 7}
_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}

_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_HTTP_DATE_PATTERN = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) GMT\z"
)
_ISO_DURATION_PATTERN = r"^P(?:(\d{1,7})D)?(?:T(?:(\d{1,8})H)?(?:(\d{1,10})M)?)?\z"


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999, so bad values cannot fail the job."""
    return timestamp_seconds(
        when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: int) -> Column:
    """Return the number of units from ``start`` to ``end``, rounded down: -30 minutes is -1 hours."""
    return floor_div(unix_micros(end) - unix_micros(start), unit)


def lead_hours() -> Column:
    """Return the forecast lead time, from ``issued_at`` to ``target_start``, in whole hours."""
    return elapsed_units("issued_at", "target_start", HOUR)


def lead_day() -> Column:
    """Return the forecast lead time in whole days, aliased for use as a grouping column."""
    return elapsed_units("issued_at", "target_start", DAY).alias("lead_day")


def target_day() -> Column:
    """Return the UTC date of a forecast's ``target_start``, aliased for use as a grouping column."""
    return utc_day("target_start").alias("target_day")


def add_duration(timestamp: ColumnOrName, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def truncate_timestamp(timestamp: ColumnOrName, unit: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket of ``unit`` microseconds."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), unit))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_day(timestamp))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def first_day(day: ColumnOrName, period: str) -> Column:
    """Truncate a date to the start of its calendar period; weeks start on Monday."""
    return to_date(day) if period == "day" else trunc(day, period)


def next_period_start(period_start: ColumnOrName, period: str) -> Column:
    """Return the start date of the next period, given the start date of the current one."""
    if period in _PERIOD_DAYS:
        return date_add(period_start, _PERIOD_DAYS[period])
    return add_months(period_start, _PERIOD_MONTHS[period])


def expand_to_full_periods(
    start: datetime | None, end: datetime | None, period: str
) -> tuple[date, date]:
    """Expand ``[start, end)`` to calendar period boundaries and return it as a half-open date range."""
    if any(bound and bound.tzinfo is None for bound in (start, end)) or (
        start and end and start >= end
    ):
        raise ValueError("a window needs time zones, and a start before its end")

    def get_boundary(timestamp: datetime, period_offset: int) -> date:
        day = timestamp.astimezone(timezone.utc).date()
        if length := _PERIOD_DAYS.get(period):
            return day + timedelta(period_offset * length - day.weekday() % length)
        length = _PERIOD_MONTHS[period]
        years, month = divmod(((day.month - 1) // length + period_offset) * length, 12)
        return date(day.year + years, month + 1, 1)

    return get_boundary(start, 0) if start else date.min, (
        get_boundary(end - timedelta.resolution, 1) if end else date.max
    )


def parse_local_time(text: Column, pattern: str, offset: str) -> Column:
    """Parse a local time string at a fixed UTC offset into a timestamp; null if invalid."""
    return try_to_timestamp(concat(text, lit(offset)), lit(f"{pattern}XXX"))


def format_local_time(timestamp: ColumnOrName, pattern: str, offset: str) -> Column:
    """Format a timestamp at a fixed UTC offset; ``date_format`` would use the session time zone."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": offset})


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string with an offset or Z into a timestamp; null if invalid."""
    return try_to_timestamp(text, lit(ISO_TIMESTAMP_FORMAT))


def parse_iso_duration(text: Column) -> Column:
    """Parse an ISO 8601 duration of days, hours and minutes, such as P7DT1H, into microseconds; null otherwise."""
    days, hours, minutes = (
        concat(lit("0"), regexp_extract(text, _ISO_DURATION_PATTERN, group)).cast(
            "bigint"
        )
        for group in (1, 2, 3)
    )
    return when(
        text.rlike(_ISO_DURATION_PATTERN), days * DAY + hours * HOUR + minutes * MINUTE
    )


def parse_http_date(text: Column) -> Column:
    """A header date such as "Fri, 31 Dec 2021 03:45:07 GMT" as an instant, else null."""
    datetime_str = when(
        text.rlike(_HTTP_DATE_PATTERN), regexp_extract(text, _HTTP_DATE_PATTERN, 1)
    )
    return parse_local_time(datetime_str, "dd MMM yyyy HH:mm:ss", UTC)
