"""Column expressions for null handling, id parsing and basic arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, isnull, lit, rint, when

# Up to 18 ASCII digits always fit in a bigint. Leading and trailing spaces are allowed.
NUMERIC_ID_PATTERN = r"\A *[0-9]{1,18} *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return when(~isnan(value), value)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def parse_numeric_id(text: Column) -> Column:
    """Parse a manually entered id as a bigint, or return null unless it is plain digits."""
    return when(text.rlike(NUMERIC_ID_PATTERN), text.try_cast("bigint"))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def recode(value: Column, mapping: Mapping[object, object]) -> Column:
    """Map values through a small dictionary. Unmapped values become null."""
    return coalesce(*(when(value == old, lit(new)) for old, new in mapping.items()))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, so row order cannot affect the result, then cast to double."""
    return total(amount).cast("double")


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale by 100, round half to even, and scale back."""
    return rint(value * 100) / 100
