"""Column expressions that decode the feeds' text records.

Everything here is a built-in Spark expression, so decoding stays inside whole-stage
code generation and never leaves the JVM.

Rules shared by every feed:

* trailing CR and LF characters are removed from a line before it is split;
* each field is trimmed of ASCII spaces;
* an integer is an optional minus sign and digits (leading zeros allowed) that fits
  in 64 bits;
* a number is an optional sign, digits with at most one decimal point and an optional
  exponent, and it must be finite, so ``NaN`` and ``Infinity`` never pass;
* a location is two numbers joined by one comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the accepted field forms.
INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
MAX_DOUBLE = 1.7976931348623157e308


def strip_line_end(line: Column) -> Column:
    """The line without its trailing CR and LF characters."""
    return F.rtrim(line, F.lit("\r\n"))


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a cleaned line, keeping empty trailing ones."""
    return F.split(strip_line_end(line), sep, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) trimmed of spaces; null when the line is shorter."""
    return F.trim(F.get(parts, index))


def parse_integer(text: Column) -> Column:
    """A 64-bit integer, or null when the text is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """A finite double, or null when the text is not one."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) <= F.lit(MAX_DOUBLE)), value)


def parse_epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds within years 1 to 9999, or null."""
    secs = parse_integer(text)
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def parse_epoch_millis(text: Column) -> Column:
    """Whole epoch milliseconds within years 1 to 9999, or null."""
    millis = parse_integer(text)
    return F.when(millis.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999), millis)


def parse_flag(text: Column) -> Column:
    """A 0/1 status flag as an int, or null."""
    return F.when(text.isin("0", "1"), text.cast("int"))


def location_parts(text: Column) -> Column:
    """The two sides of a ``lat,lon`` field."""
    return F.split(text, ",", -1)


def parse_latitude(parts: Column) -> Column:
    """The latitude of a location's ``location_parts``, or null."""
    return F.when(F.size(parts) == 2, parse_number(F.get(parts, 0)))


def parse_longitude(parts: Column) -> Column:
    """The longitude of a location's ``location_parts``, or null."""
    return F.when(F.size(parts) == 2, parse_number(F.get(parts, 1)))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later minus earlier, in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def truncate_to_minute(ts: Column) -> Column:
    """The UTC minute of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
