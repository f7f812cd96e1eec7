"""Document table conventions and helpers shared by all corpus operators.

- The table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- Ids need not be unique. A document is identified by its id and text, so rows that match on both
  are duplicates of the same document.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text.
- An operator that returns its input columns overwrites those with the same name as a result column
  and passes all others through unchanged, regardless of name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from duewatch.workspace import join_path

# Words are delimited by ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null ``key`` struct: ``doc_id`` and a ``digest`` of text and ``extra_cols``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty(), *extra_cols).alias("digest")).alias(
        "key"
    )


def document_sort_columns(prefix: str = "") -> list[Column]:
    """Return the document sort expressions for the key fields under ``prefix``, e.g. ``key.``."""
    return [asc_nulls_last(f"{prefix}doc_id"), asc(f"{prefix}digest")]


def wrap_rows(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return documents.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(wrapped_df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending the columns in ``result_cols``."""
    names = wrapped_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in result_cols.items()}
    return wrapped_df.select(*columns.values())


def deduplicate_wrapped_rows(wrapped_df: DataFrame) -> DataFrame:
    """Keep the first wrapped row per ``key``, ordered by the JSON of its non-text fields."""
    window = Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
    return (
        wrapped_df.withColumn("_nth", row_number().over(window))
        .filter("_nth = 1")
        .drop("_nth")
    )
