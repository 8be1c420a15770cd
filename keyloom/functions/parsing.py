"""Strict parsers for manually entered numbers and dates.

Spark's casts are too lenient for this: they accept ``1e3`` as a number and ``2019`` as a date. Each parser
trims surrounding spaces, matches the entire string against its pattern and returns null if it doesn't match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, trim, when, year

from keyloom.functions.columns import ColumnOrName

_UNSIGNED_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = "([0-9]{2})/([0-9]{2})/([0-9]{4})"


def parse_digits(text: ColumnOrName, max_digits: int) -> Column:
    """Parse one to ``max_digits`` ASCII digits as a ``bigint``."""
    return _trim_and_match(text, f"[0-9]{{1,{max_digits}}}").try_cast("bigint")


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a number like ``-12.75``, rounding half away from zero to the given scale. Returns null on overflow."""
    return _trim_and_match(text, f"-?{_UNSIGNED_NUMBER_PATTERN}").try_cast(
        f"decimal({precision},{scale})"
    )


def parse_date(
    text: ColumnOrName, first_year: int = 1900, last_year: int = 2099
) -> Column:
    """Parse a valid date within the given year range, formatted as ``2019-03-27`` or ``27/03/2019``."""
    iso_text = regexp_replace(trim(text), rf"\A{_DAY_FIRST_DATE_PATTERN}\z", "$3-$2-$1")
    date = _trim_and_match(iso_text, _ISO_DATE_PATTERN).try_cast("date")
    return when(year(date).between(first_year, last_year), date)


def number_between(text: ColumnOrName, lower_bound: int, upper_bound: int) -> Column:
    """Return whether an unsigned numeric string is between two inclusive integer bounds, or null for other strings.

    The fractional part is never cast, so the result is exact for any number of decimal places.
    """
    number = _trim_and_match(text, _UNSIGNED_NUMBER_PATTERN)
    int_part = substring_index(number, ".", 1).cast("double")
    return (int_part >= lower_bound) & (
        (int_part < upper_bound)
        | ((int_part == upper_bound) & ~number.rlike(r"\.0*[1-9]"))
    )


def _trim_and_match(text: ColumnOrName, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed)
