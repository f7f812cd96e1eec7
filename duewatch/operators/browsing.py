"""Helpers for filtering, sorting and previewing results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
)


def filter_by_values(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows that match every equality filter, casting each value to its column's type."""
    for name, value in filters.items():
        df = df.filter(col(name) == lit(value).cast(df.schema[name].dataType))
    return df


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by keys of the form ``name`` or ``name:desc``, with nulls last in both directions."""
    return df.orderBy(*map(_parse_sort_key, keys)) if keys else df


def preview_rows(
    df: DataFrame, keys: Sequence[str], n: int, last: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows in sort order. Each task keeps only its top ``n``."""
    if last and keys:
        return sort_rows(
            df.orderBy(*(_parse_sort_key(k, backwards=True) for k in keys)).limit(n),
            keys,
        )
    return sort_rows(df, keys).limit(n)


def _parse_sort_key(key: str, backwards: bool = False) -> Column:
    name = key.removesuffix(":desc")
    if name == key:
        return desc_nulls_first(name) if backwards else asc_nulls_last(name)
    return asc_nulls_first(name) if backwards else desc_nulls_last(name)
