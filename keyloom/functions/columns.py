"""Type aliases and helpers for column and key arguments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace

ColumnOrName = Column | str

# A single column name, or the column names of a composite key.
Key = str | Sequence[str]

# A key with the same column names on both sides, or a mapping from left to right column names.
JoinKey = Key | Mapping[str, str]


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def get_key_columns(key: Key) -> list[str]:
    """Return the column names of a key as a list."""
    return [key] if isinstance(key, str) else list(key)


def get_join_key_mapping(on: JoinKey) -> dict[str, str]:
    """Return a join key as a mapping from left to right column names."""
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {name: name for name in get_key_columns(on)}
    )


def serialize_key(key: Key) -> Column:
    """Serialize string and integer key columns to one string, like ``GEN-100|1|Fall|2024``, to reduce shuffle size.

    Two keys serialize to the same string only if all their columns are equal under null-safe comparison: separators
    within a value are escaped, and null is encoded as ``\\N``.
    """

    def escape_column(name: str) -> Column:
        escaped = replace(col(name).cast("string"), lit("\\"), lit("\\\\"))
        return coalesce(replace(escaped, lit("|"), lit("\\|")), lit("\\N"))

    return concat_ws("|", *map(escape_column, get_key_columns(key)))
