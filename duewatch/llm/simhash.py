"""Detect near-duplicate documents by clustering SimHash fingerprints on Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from duewatch.llm.arrays import Batches
from duewatch.llm.components import connected_components
from duewatch.llm.documents import (
    document_key,
    text_or_empty,
    unwrap_rows,
    deduplicate_wrapped_rows,
    wrap_rows,
)
from duewatch.llm.hamming_search import FINGERPRINT_BITS, find_near_duplicate_edges
from duewatch.operators.joins import salted_join
from duewatch.workspace import write_scratch_table

SHINGLE_HASH_SEED = 42
# Small enough that the per-bit counts of one pass fit in a uint16.
SHINGLES_PER_PASS = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Repeated shingles count once per occurrence. A text with too
    few words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_PASS):
        chunk = np.fromiter(hashes, "<u8", min(SHINGLES_PER_PASS, n_shingles - start))
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components of fingerprints at most ``distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``key``, ``fingerprint`` (signed), ``component_id``
    (the minimum id in the cluster; null only if all ids are null) and ``kept`` (whether this is the
    cluster's first document). Null texts and texts with no words have fingerprint 0 and are
    clustered like any other. Duplicate rows get the same result. Only distinct fingerprints are
    searched, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = texts.mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "key struct<doc_id: bigint, digest: bigint>, fingerprint bigint",
    )
    fingerprints = write_scratch_table(fingerprints, "fingerprints")
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct = write_scratch_table(distinct, "distinct-fingerprints")

    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), distance)
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = write_scratch_table(
        members.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    assignments = salted_join(
        members.drop("first"), representatives, "root", "inner"
    ).drop("root")
    return salted_join(fingerprints, assignments, "fingerprint", "inner").select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster, with all its columns."""
    kept_keys = (
        cluster_by_simhash(documents, shingle_words, distance)
        .filter("kept")
        .select("key")
    )
    rows = wrap_rows(documents, document_key()).join(kept_keys, "key", "left_semi")
    return unwrap_rows(deduplicate_wrapped_rows(rows), {})


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )
