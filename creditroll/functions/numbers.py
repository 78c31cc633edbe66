"""Number parsing, bucketing and formatting. Invalid input returns null instead of raising, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    floor,
    format_number,
    lit,
    regexp_replace,
    trim,
    try_divide,
    when,
)

from creditroll.schemas import NULL_TEXT

# Spark's built-in cast also accepts "Inf", "12d", hexadecimal and tab-padded text, none of which is a decimal number.
_DECIMAL = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def to_double(text: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Invalid input returns null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DECIMAL), trimmed).try_cast("double")


def to_int(text: Column | str) -> Column:
    """Parse a decimal string as an int, truncating the fraction. Invalid or out-of-range input returns null."""
    trimmed = trim(text)
    # Truncate as a string: casting to double would round 1999.99999999999999999 up to 2000.
    truncated = when(
        trimmed.contains("."), regexp_replace(trimmed, r"\.\d++\z", ".0")
    ).otherwise(trimmed)
    return when(trimmed.rlike(_DECIMAL), truncated).try_cast("double").try_cast("int")


def is_infinite(number: Column | str) -> Column:
    """Return true for positive or negative infinity and false for anything else, including null."""
    return F.abs(number).eqNullSafe(float("inf"))


def infinite_to_null(number: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return when(~is_infinite(number), number)


def decade(year: Column | str, width: int = 10) -> Column:
    """Round the year down to the start of its ``width``-year bucket."""
    return floor(try_divide(year, lit(width))) * width


def decade_label(year: Column | str, width: int = 10) -> Column:
    """Return the decade as a string, or ``NA`` if the year is null."""
    return coalesce(decade(year, width).cast("string"), lit(NULL_TEXT))


def percent(
    part: Column | str, total: Column | str, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total`` (null if it is 0), rounded half to even if ``digits`` is given."""
    percentage = try_divide(part, total) * 100
    return percentage if digits is None else bround(percentage, digits)


def format_thousands(count: Column | str) -> Column:
    """Format a count with commas as thousands separators, regardless of locale."""
    return format_number(count, 0)
