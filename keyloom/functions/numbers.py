"""Exact arithmetic on amounts and means."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, try_divide, when

from keyloom.functions.columns import ColumnOrName, to_column


def to_amount(value: ColumnOrName) -> Column:
    """Cast a floating-point value to ``decimal(18,2)``, so that sums don't depend on row order.

    Rounds half away from zero. NaN, infinities and values that overflow become null.
    """
    return to_column(value).try_cast("decimal(18,2)")


def safe_divide(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` as a double for display, or null if the count is zero."""
    return try_divide(to_column(total).cast("double"), count)


def exact_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a struct that compares and sorts like the fraction ``total / count``, or null if it is undefined.

    Doubles and Spark's decimal ``avg`` both lose precision, which creates false ties between large groups.
    The struct keeps the integer part and 24 decimal places. That is enough to distinguish any two unequal means
    of amounts in cents, as long as the product of their counts is below 10^22.
    """
    total = to_column(total)
    divisor = to_column(count).cast("decimal(19,0)")
    integer_part = (total / divisor).cast("bigint")
    remainder = (total - integer_part.cast("decimal(16,0)") * divisor).cast(
        "decimal(18,4)"
    )
    ratio = struct(integer_part.alias("whole"), (remainder / divisor).alias("fraction"))
    return when(total.isNotNull() & (divisor > 0), ratio)
