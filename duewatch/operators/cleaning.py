"""DataFrame cleaning: region filters, type casts and missing value normalisation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType

from duewatch.functions.values import (
    any_null,
    empty_to_null,
    nan_to_null,
    parse_numeric_id,
)
from duewatch.sources.schemas import quoted


def filter_by_region(df: DataFrame, region: str, column: str = "country") -> DataFrame:
    """Filter to one region. The match is sensitive to case and whitespace."""
    return df.filter(col(column) == region)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for use in features and reports."""
    return _transform_columns_by_type(
        df, (DecimalType,), lambda amount: amount.cast("double")
    )


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_columns_by_type(df, (DoubleType, FloatType), nan_to_null)


def replace_empty_strings_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return _transform_columns_by_type(df, (StringType,), empty_to_null)


def cast_ids_to_numeric(df: DataFrame, column: str) -> DataFrame:
    """Parse a string ID column as a number and drop rows that fail to parse."""
    return df.withColumn(column, parse_numeric_id(col(column))).filter(
        col(column).isNotNull()
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, using a filter that supports pushdown."""
    return df.filter(~any_null(columns))


def _transform_columns_by_type(
    df: DataFrame,
    types: tuple[type[DataType], ...],
    transform: Callable[[Column], Column],
) -> DataFrame:
    names = [field.name for field in df.schema if isinstance(field.dataType, types)]
    return df.withColumns({name: transform(col(quoted(name))) for name in names})
