"""Date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    month,
    pmod,
    raise_error,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MICROS_PER_DAY = 86_400 * 10**6


def parse_iso_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid yyyy-MM-dd date at the start of ``text``, ignoring any trailing time component.

    There is no trimming, format inference or date rollover. Malformed input returns null, or raises if ``strict``.
    """
    parsed_date = when(
        text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date")
    )
    if not strict:
        return parsed_date
    parse_error = raise_error(format_string("Malformed date '%s'", text))
    return coalesce(parsed_date, when(text.isNotNull(), parse_error))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def nanos_to_timestamp(nanos: Column, is_instant: bool = False) -> Column:
    """Convert epoch nanoseconds to TIMESTAMP_LTZ if ``is_instant``, otherwise to TIMESTAMP_NTZ."""
    micros = _floor_divide(nanos, 1000)
    if is_instant:
        return timestamp_micros(micros)
    return timestamp_add("MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01'"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that subtracting two values gives calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, including fractional seconds."""
    return (end - start).cast("decimal(24,6)").cast("double")
