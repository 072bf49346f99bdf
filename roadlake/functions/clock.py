"""Column expressions for an accident's year, date and time of day. All are timezone-naive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lpad,
    regexp_replace,
    substring,
    try_make_timestamp_ntz,
    when,
)

from roadlake.functions.numbers import parse_integer
from roadlake.functions.text import drop_float_suffix, zero_pad

# Years outside this range, including abbreviated ones such as 5, produce a null date.
CALENDAR_YEARS = (1900, 2100)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_year(text: Column) -> Column:
    """Return a record's raw zone partition year, or 0 if the year is missing or unparseable."""
    return coalesce(parse_integer(text), lit(0))


def normalize_clock(text: Column) -> Column:
    """Normalize a time for the raw zone: ``9:30`` and ``930.0`` become ``0930``, null becomes ``0000``."""
    return zero_pad(_extract_digits(drop_float_suffix(text)), 4)


def _parse_hhmm(text: Column) -> Column:
    hhmm = lpad(_extract_digits(text), 4, "0").cast("int")
    return when((hhmm < 2400) & (hhmm % 100 < 60), hhmm)


def derive_hour(text: Column) -> Column:
    """Parse the digits, padded or truncated to four, as HHmm and return the hour; null if the time is invalid."""
    return (_parse_hhmm(text) / 100).cast("int")


def derive_minute(text: Column) -> Column:
    """Return the minute, using the same parsing rules as ``derive_hour``."""
    return _parse_hhmm(text) % 100


def prefix_hour(text: Column) -> Column:
    """Parse the first two characters as the hour. This shortcut does not pad, so ``930`` yields 93."""
    prefix = substring(text, 1, 2)
    return when(prefix.rlike(r"^[0-9]+\z"), prefix).cast("int")


def _make_local_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    valid_year = when(year.between(*CALENDAR_YEARS), year)
    return try_make_timestamp_ntz(valid_year, month, day, hour, minute, lit(0))


def derive_date(year: Column, month: Column, day: Column) -> Column:
    """Return the calendar date, or null if it is invalid."""
    return _make_local_timestamp(year, month, day, lit(0), lit(0)).cast("date")


def derive_timestamp(
    year: Column, month: Column, day: Column, time_of_day: Column
) -> Column:
    """Return the accident's local timestamp, or null if the date or time is missing or invalid."""
    return _make_local_timestamp(
        year, month, day, derive_hour(time_of_day), derive_minute(time_of_day)
    )
