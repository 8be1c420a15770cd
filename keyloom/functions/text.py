"""String formatting and length enforcement."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, rpad, when

from keyloom.functions.columns import ColumnOrName, to_column


def format_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in the template with that keyword argument, falling back to the column of that name.

    Nulls render as empty strings instead of making the result null. Decimals render at their full scale.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(to_column(values.get(name, name)).cast("string"))
    return concat_ws("", *parts)


def varchar(text: ColumnOrName, length: int) -> Column:
    """Return the string if it has at most ``length`` code points, otherwise null. It is never truncated."""
    return when(F.length(text) <= length, to_column(text))


def char(text: ColumnOrName, length: int) -> Column:
    """Like :func:`varchar`, but right-pad shorter strings with spaces."""
    return rpad(varchar(text, length), length, " ")
