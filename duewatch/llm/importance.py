"""Select documents similar to a target set by importance resampling (DSIR; Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the target documents and
one on the full corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from duewatch.llm.arrays import HASH_BASE, Batches, PrefixHashes, get_bytes_and_offsets
from duewatch.llm.documents import document_key, document_sort_columns, text_or_empty
from duewatch.operators.joins import prepare_lookup_join
from duewatch.operators.ordering import add_running_totals
from duewatch.workspace import write_scratch_table

BUCKET_BITS = 16
MAX_BUCKET_BITS = 22
# Texts are hashed in chunks of about this many bytes to bound memory regardless of text length.
STEP_BYTES = 1 << 18

# A token is a run of punctuation or a run of any other non-whitespace bytes.
SPACE, PUNCTUATION, LETTER = range(3)
BYTE_CLASSES = np.full(256, LETTER, np.uint8)
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE
BYTE_CLASSES[list(string.punctuation.encode())] = PUNCTUATION


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_grams`` and ``log_weight``; the last two are 0 for blank text."""
        broadcast_ratios = documents.sparkSession.sparkContext.broadcast(
            self.log_ratios
        )
        bucket_bits = len(self.log_ratios).bit_length() - 1

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                ngram_counts = np.zeros(len(batch), np.int64)
                log_weights = np.zeros(len(batch))
                for rows, buckets in hash_ngrams(batch["text"], bucket_bits):
                    ngram_counts += np.bincount(rows, minlength=len(batch))
                    log_weights += np.bincount(
                        rows, broadcast_ratios.value[buckets], len(batch)
                    )
                scores = {
                    "key": batch["key"],
                    "n_grams": ngram_counts,
                    "log_weight": log_weights,
                }
                yield pa.record_batch(scores)

        return documents.select(
            document_key(), text_or_empty().alias("text")
        ).mapInArrow(
            score_batches,
            "key struct<doc_id: bigint, digest: bigint>, n_grams bigint, log_weight double",
        )


def fit_importance_model(
    documents: DataFrame,
    target_ids: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    prior: float = 1.0,
) -> ImportanceModel:
    """Fit the target and raw models in one pass. ``target_ids`` must have a ``doc_id`` column.

    The target model is smoothed towards the raw model with an average of ``prior`` pseudo-counts per
    bucket, so buckets unseen in a small target keep a nonzero probability and an empty target gives
    uniform weights. Null, duplicate and unknown target ids have no effect. Null text has no n-grams.
    """
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS or prior <= 0:
        raise ValueError(f"use 1 to {MAX_BUCKET_BITS} bucket bits and a positive prior")
    n_buckets = 1 << bucket_bits

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            bucket_offsets = n_buckets * batch["in_target"].to_numpy(
                zero_copy_only=False
            )
            for rows, buckets in hash_ngrams(batch["text"], bucket_bits):
                counts += np.bincount(
                    buckets + bucket_offsets[rows], minlength=2 * n_buckets
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices]})

    targets = target_ids.select("doc_id", lit(True).alias("listed")).distinct()
    flagged_documents = prepare_lookup_join(targets, "doc_id")(
        documents.select("doc_id", "text"), "left"
    )
    texts = flagged_documents.select(
        text_or_empty().alias("text"), isnotnull("listed").alias("in_target")
    )
    sums = (
        texts.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    indices, counts = (column.to_numpy() for column in sums.columns)
    non_target_counts, target_counts = np.bincount(
        indices, counts, 2 * n_buckets
    ).reshape(2, n_buckets)

    raw_probs = (non_target_counts + target_counts + 1) / (
        non_target_counts + target_counts + 1
    ).sum()
    target_probs = (target_counts + prior * n_buckets * raw_probs) / (
        target_counts.sum() + prior * n_buckets
    )
    # Round to multiples of 2**-20 so floating-point sums are exact regardless of n-gram order.
    return ImportanceModel(np.round(np.log(target_probs / raw_probs) * 2**20) / 2**20)


def resample(
    documents: DataFrame, model: ImportanceModel, k: int, seed: int = 42
) -> DataFrame:
    """Sample ``k`` rows by importance weight, or all rows if there are fewer than ``k``.

    Returns one row per input row (none for empty input) with ``doc_id``, ``key``, ``n_grams``,
    ``log_weight``, ``draw`` (1-based sampling rank) and ``kept``. The noise is derived from a hash of
    the document and seed, so results are deterministic. Null or empty text has weight 1, and long
    text is scored without truncation. Duplicate rows tie and get consecutive ranks, so exactly ``k``
    rows are still kept. Null ids are sampled like any other, and extra columns are ignored.
    """
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2.0**52
    weights = write_scratch_table(model.weigh(documents), "weights")
    perturbed_weights = weights.withColumn(
        "noisy", col("log_weight") - log(-log(uniform))
    )
    sort_order = [desc("noisy"), *document_sort_columns("key.")]
    return add_running_totals(
        perturbed_weights, [], sort_order, {"draw": lit(1)}
    ).select(
        "key.doc_id",
        "key",
        "n_grams",
        "log_weight",
        "draw",
        (col("draw") <= k).alias("kept"),
    )


def hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all unigrams and bigrams, one chunk at a time."""
    data, offsets = get_bytes_and_offsets(texts)
    prefix_hashes = PrefixHashes()
    multiplier = np.uint64(HASH_BASE)
    shift = np.uint64(64 - bucket_bits)
    last_row = np.array([-1])
    last_token = np.zeros(1, np.uint64)
    chunk_start, chunk_size = 0, STEP_BYTES
    while chunk_start < len(data):
        byte_classes = BYTE_CLASSES[data[chunk_start : chunk_start + chunk_size]]
        is_boundary = np.concatenate(
            [[True], byte_classes[1:] != byte_classes[:-1], [False]]
        )
        is_boundary[
            offsets[
                (offsets >= chunk_start) & (offsets <= chunk_start + len(byte_classes))
            ]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != SPACE)
        starts = boundaries[token_idx]
        stops = boundaries[token_idx + 1]

        raw_hashes = prefix_hashes.load(
            data[chunk_start : chunk_start + boundaries[-1]]
        ).between(starts, stops)
        token_hashes = np.append(
            last_token, (raw_hashes ^ raw_hashes >> np.uint64(32)) * multiplier
        )
        rows = np.append(
            last_row, np.searchsorted(offsets, chunk_start + starts, "right") - 1
        )
        is_same_row = rows[1:] == rows[:-1]
        bigram_hashes = (token_hashes[:-1] * multiplier + token_hashes[1:])[is_same_row]
        buckets = (np.append(token_hashes[1:], bigram_hashes) >> shift).astype(np.int64)
        yield np.append(rows[1:], rows[1:][is_same_row]), buckets

        # The next chunk resumes at this chunk's trailing incomplete token.
        last_row = rows[-1:]
        last_token = token_hashes[-1:]
        chunk_start = chunk_start + boundaries[-1]
        chunk_size = STEP_BYTES if boundaries[-1] else 2 * chunk_size
