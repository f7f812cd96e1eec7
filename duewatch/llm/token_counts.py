"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a document's token count with a ``sign``: +1 for an insert and -1 for a delete, so an
update is one of each. Because totals are sums, the cost of a commit depends on its deltas rather
than the corpus size, and the final totals do not depend on commit order.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from duewatch.llm.arrays import Batches, slice_batches_by_bytes
from duewatch.llm.tokenization import (
    SLICE_BYTES,
    BroadcastTokenizer,
    sanitized_text,
    get_tokenizer_version,
)
from duewatch.sources.files import list_dir, publish_text, read_text
from duewatch.workspace import join_path

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens``.

    No special tokens are added, so a null or empty text has 0 tokens. Rows are not deduplicated.
    """
    tokenizer = BroadcastTokenizer.load(documents.sparkSession, tokenizer_path)

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            _, offsets = tokenizer.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    texts = documents.select("doc_id", "source", "lang", sanitized_text())
    counts = texts.mapInArrow(
        count_partition, texts.drop("text").schema.add("n_tokens", "long")
    )
    return counts.withColumn("tokenizer", lit(get_tokenizer_version(tokenizer_path)))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with these counts."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", lit(1).alias("sign"))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents that were inserted with these counts."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", lit(-1).alias("sign"))


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose count, source, language or tokenizer has changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Versioned token totals stored in a directory. Supports one writer at a time.

    A commit writes a new snapshot of the totals and then publishes a commit marker named after its
    batch id. A writer that fails before publishing has no visible effect and can safely retry.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [marker.partition("-")[2] for marker in self._markers()]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per group, as of the given or latest batch."""
        markers = self._markers()
        if as_of is None and not markers:
            return self.spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
        marker = markers[-1 if as_of is None else self.batches().index(as_of)]
        version = read_text(self.spark, join_path(self.path, "commits", marker))
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            join_path(self.path, "totals", version)
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch idempotently. Return False if its id was already committed, else True.

        A null source or language is a valid group key, and a null count adds no tokens. A group is
        dropped when both totals reach zero, and can be negative if a delete arrives before its
        insert. An empty batch only records its id. A sign other than 1 or -1 fails the whole batch.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                "a batch id may hold only letters, digits, '_', '.' and '-'"
            )
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False

        sign = when(F.abs("sign") == 1, col("sign").cast("bigint"))
        sign = sign.otherwise(raise_error("the sign of a change must be 1 or -1"))
        signed_tokens = sign * coalesce(col("n_tokens").cast("bigint"), lit(0))
        increments = deltas.select(
            *GROUP_COLUMNS, sign.alias("n_documents"), signed_tokens.alias("n_tokens")
        )
        updated_totals = (
            self.totals()
            .unionByName(increments)
            .groupBy(*GROUP_COLUMNS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .filter("n_documents != 0 OR n_tokens != 0")
        )
        version = uuid.uuid4().hex
        marker = f"{len(committed_ids):010d}-{batch_id}"
        updated_totals.write.parquet(join_path(self.path, "totals", version))
        publish_text(self.spark, join_path(self.path, "commits", marker), version)
        return True

    def _markers(self) -> list[str]:
        names = list_dir(self.spark, join_path(self.path, "commits"))
        return [name for name in names if name[0].isdigit()]
