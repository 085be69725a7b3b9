"""Date and timestamp parsing for service and fetcher data, and calendar helpers for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    dayofmonth,
    format_string,
    lit,
    month,
    pmod,
    regexp_extract,
    trunc,
    when,
    year,
)

_YEAR = r"^(?!0000)[0-9]{4}"
_PART = r"-[0-9]{2}"
_NO_FURTHER_DIGIT = r"(?![0-9])"

_CLOCK = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"[+-](?:0\d|1[0-4])(?::?[0-5]\d)?"
_FETCH_TIME = rf"\A([+-]?\d{{4,}}-\d\d-\d\d(?:{_CLOCK}|\z)) ?(?:Z|UTC|({_OFFSET}))?\z"


def parse_release_date(text: Column, precision: Column | None = None) -> Column:
    """Parse a release date, returning null unless it is a valid date in year 1 or later.

    With a ``precision`` of ``year`` or ``month``, finer date parts are set to 1 regardless of the
    input. Otherwise a full date is required, and any trailing time is ignored.
    """

    def parse_date_prefix(num_parts: int) -> Column:
        pattern = _YEAR + _PART * (num_parts - 1) + _NO_FURTHER_DIGIT
        return regexp_extract(text, pattern, 0).try_cast("date")

    if precision is None:
        return parse_date_prefix(3)
    return (
        when(precision == "year", parse_date_prefix(1))
        .when(precision == "month", parse_date_prefix(2))
        .otherwise(parse_date_prefix(3))
    )


def parse_fetch_time(text: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, returning null unless it has a valid date.

    Values with an offset are converted to UTC regardless of the session time zone; others are
    unchanged. A plain cast would drop the offset and parse a number like ``123456`` as a year.
    """
    local_ts = regexp_extract(text, _FETCH_TIME, 1).try_cast("timestamp_ntz")
    offset = regexp_extract(text, _FETCH_TIME, 2)
    utc_ts = convert_timezone(offset, lit("UTC"), local_ts)
    return when(offset == "", local_ts).otherwise(utc_ts)


def day_of(timestamp_col: str) -> Column:
    """Return the date of a ``timestamp_ntz`` column."""
    return col(timestamp_col).cast("date")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def format_date(date_col: str) -> Column:
    """Format a date with a zero-padded month and an unpadded day, like ``1987-05-3``."""
    formatted = format_string(
        "%04d-%02d-%d", year(date_col), month(date_col), dayofmonth(date_col)
    )
    return when(col(date_col).isNotNull(), formatted)


def decade_label(date_col: str) -> Column:
    """Return the date's decade, like ``1980s``, or ``unknown`` if the date is null."""
    decade = year(date_col) - pmod(year(date_col), lit(10))
    return coalesce(concat(decade.cast("string"), lit("s")), lit("unknown"))
