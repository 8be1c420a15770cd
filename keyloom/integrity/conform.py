"""Conform rows to a declared schema, flagging invalid values instead of failing the job or silently losing them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, size, struct, when
from pyspark.sql.types import StructType

from keyloom.functions.logic import matching_labels

FAILED_COLUMNS = "problems"
RAW = "raw"


def apply_conversions(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Replace columns with their conversion expressions, each of which must return null for invalid input.

    :data:`FAILED_COLUMNS` lists the columns where a non-null value became null. For those rows, :data:`RAW` is a
    struct of the original values of all converted columns. For other rows it is null, which saves storage.
    """
    converted_df = df.withColumns({RAW: struct(*conversions), **conversions})
    failure_conditions = {
        name: isnull(name) & col(RAW)[name].isNotNull() for name in conversions
    }
    flagged_df = converted_df.withColumn(
        FAILED_COLUMNS, matching_labels(failure_conditions)
    )
    return flagged_df.withColumn(RAW, when(size(FAILED_COLUMNS) > 0, col(RAW)))


def align_columns(
    df: DataFrame,
    schema: StructType,
    *,
    by_name: bool = True,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename and reorder columns to match the schema, without changing their types.

    Matching by name is case-insensitive and fills missing columns with their default, or null if there is none.
    Explicit nulls are preserved. Matching by position requires all columns.
    """
    if not by_name:
        if len(df.columns) != len(schema):
            raise ValueError(f"expected {len(schema)} columns, not {len(df.columns)}")
        return df.toDF(*schema.names)
    if df.columns == schema.names:
        return df
    input_columns = {name.lower(): col(name) for name in df.columns}
    if unknown_columns := input_columns.keys() - {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    fallbacks = {
        field.name: expr((defaults or {}).get(field.name, "NULL")).cast(field.dataType)
        for field in schema
    }
    return df.select(
        *(
            input_columns.get(name.lower(), fallbacks[name]).alias(name)
            for name in schema.names
        )
    )


def build_casts(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Build the expressions for :func:`apply_conversions` that cast aligned columns to the schema's types."""
    return {
        field.name: col(field.name).try_cast(field.dataType)
        for field in schema
        if df.schema[field.name].dataType.simpleString()
        != field.dataType.simpleString()
    }
