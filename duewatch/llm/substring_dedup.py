"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the n-gram in it with
the smallest hash, so equal windows have equal anchors. A *segment* is a run of consecutive windows
that share an anchor. The suffix array is bucketed by anchor:

1. Count the anchors. A segment whose anchor occurs once cannot contain a duplicate window, so most
   text never has to be sorted.
2. Shuffle the remaining segments by anchor and sort each bucket's suffixes with :mod:`suffix_sort`.
   Equal suffixes become adjacent, and the earliest is marked as the first occurrence.
3. Join the first occurrences back to their documents and remove every byte covered by any other
   window.

Only first occurrences are joined back, so even a very common passage is never used as a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from duewatch.llm.arrays import (
    Batches,
    PrefixHashes,
    expand_counts,
    get_bytes_and_offsets,
    slice_batches_by_bytes,
    align_batches_to_groups,
    find_run_boundaries,
    assign_run_ids,
)
from duewatch.llm.documents import (
    document_key,
    document_sort_columns,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from duewatch.llm.suffix_sort import Suffixes
from duewatch.operators.joins import prepare_lookup_join
from duewatch.session import SHUFFLE_PARTITIONS
from duewatch.workspace import write_scratch_table

# Texts are hashed in chunks of this many windows, which bounds memory for texts of any length.
CHUNK_SIZE = 1 << 16
POSITION_MASK = np.uint64((1 << 24) - 1)
# The default bucket size limit is the average number of segments per task, clamped to this range.
BUCKET_SIZE_LIMITS = (1_000, 10_000)

# A span of window offsets is packed into one bigint: start in the high half, stop in the low half.
HALF_WORD_BITS = 32
SPAN_SCHEMA = "doc_id bigint, digest bigint, span bigint"
DEDUPED_TEXT_SCHEMA = "struct<text: string, kept: binary, removed: array<struct<start: bigint, stop: bigint>>>"


class Segments(NamedTuple):
    """Runs of window offsets in a batch of texts; ``lead`` is the anchor's offset in each run."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, max_bucket: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in an earlier document, or at a lower offset in the same one. Substrings are
    matched against the original input, may overlap, and never cross document boundaries.

    Every row is returned, with ``text`` deduplicated and three additional columns: ``n_bytes`` (the
    original size), ``removed`` (the maximal byte ranges removed, as ``start`` and ``stop``) and
    ``kept_bytes``. A range may split a multi-byte character; ``kept_bytes`` retains the partial
    character and ``text`` drops it. Null texts become empty, and short texts are unchanged. Rows
    with the same id and text count as one document, so they get the same result and are not
    deduplicated against each other. ``max_bucket`` overrides the maximum number of segments per
    bucket and does not affect the output.
    """
    if not 1 <= min_bytes <= CHUNK_SIZE:
        raise ValueError(f"min_bytes must be between 1 and {CHUNK_SIZE}")
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    unique_spans = write_scratch_table(
        _collect_spans_per_document(_find_unique_spans(texts, min_bytes)),
        "unique-spans",
    )
    shared_segments = texts.join(unique_spans, "key", "left").mapInArrow(
        partial(_extract_shared_segments, window=min_bytes),
        f"{SPAN_SCHEMA}, anchor bigint, lead bigint, text binary",
    )
    first_spans = _find_first_occurrence_spans(
        write_scratch_table(shared_segments, "shared-segments"), min_bytes, max_bucket
    )
    all_first_spans = (
        unique_spans.unionByName(
            write_scratch_table(_collect_spans_per_document(first_spans), "first-spans")
        )
        .groupBy("key")
        .agg(flatten(collect_list("spans")).alias("spans"))
    )

    text = text_or_empty("row.text").cast("binary")
    dedup_udf = arrow_udf(
        lambda *columns: _remove_duplicate_ranges(*columns, min_bytes),
        DEDUPED_TEXT_SCHEMA,
    )
    joined_df = wrap_rows(documents, document_key()).join(
        all_first_spans, "key", "left"
    )
    output_columns = {
        "text": col("cut.text"),
        "n_bytes": length(text).cast("bigint"),
        "removed": col("cut.removed"),
        "kept_bytes": col("cut.kept"),
    }
    return unwrap_rows(
        joined_df.withColumn("cut", dedup_udf(text, "spans")), output_columns
    )


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    grouped = spans.repartition("digest").groupBy("doc_id", "digest")
    grouped = grouped.agg(sort_array(collect_list("span")).alias("spans"))
    return grouped.select(struct("doc_id", "digest").alias("key"), "spans")


def _find_unique_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of segments whose anchor occurs only once, without shuffling any text."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window), f"{SPAN_SCHEMA}, anchor bigint"
    )
    span_aggs = (F.max(name).alias(name) for name in ("doc_id", "digest", "span"))
    return (
        anchors.groupBy("anchor").agg(count("*").alias("n"), *span_aggs).filter("n = 1")
    )


def _find_first_occurrence_spans(
    segments: DataFrame, window: int, max_bucket: int | None
) -> DataFrame:
    """Return the spans covering the first occurrence of each window in ``segments``."""
    if max_bucket is None:
        n_partitions = int(segments.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        max_bucket = int(np.clip(segments.count() // n_partitions, *BUCKET_SIZE_LIMITS))
    bucket_sizes = segments.groupBy("anchor").count()
    join_hot_keys = prepare_lookup_join(
        bucket_sizes.filter(col("count") > max_bucket).select("anchor"), "anchor"
    )
    return (
        join_hot_keys(segments, "left_anti")
        .unionByName(
            _split_oversized_buckets(join_hot_keys(segments, "left_semi"), window)
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor", *document_sort_columns(), "span")
        .mapInArrow(
            partial(_find_first_occurrences_in_buckets, window=window), SPAN_SCHEMA
        )
    )


def _split_oversized_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Split skewed buckets by making each window a segment anchored on the hash of all its bytes.

    Identical segments, and then identical windows, are deduplicated map-side, keeping the earliest,
    so even a passage found in a third of all documents is shuffled only once per task.
    """

    def keep_earliest(df: DataFrame, text: Column, span: Column) -> DataFrame:
        origin = struct(isnull("doc_id"), "doc_id", "digest", span.alias("span"))
        earliest_df = df.groupBy(text.alias("text")).agg(F.min(origin).alias("origin"))
        return earliest_df.select(
            "origin.doc_id", "origin.digest", "origin.span", "text"
        )

    span_start = shiftright("span", HALF_WORD_BITS)
    span_stop = col("span") % (1 << HALF_WORD_BITS)
    window_start = col("start")
    distinct_segments = keep_earliest(segments, col("text"), col("span"))
    windows = keep_earliest(
        distinct_segments.withColumn(
            "start", explode(sequence(span_start, span_stop - 1))
        ),
        substring("text", (window_start - span_start + 1).cast("int"), window),
        shiftleft(window_start, HALF_WORD_BITS) + window_start + 1,
    )
    return windows.withColumns(
        {"anchor": xxhash64("text"), "lead": lit(0).cast("bigint")}
    )


def _find_segments(
    texts: pa.Array, window: int, hashes: PrefixHashes
) -> Iterator[Segments]:
    """Split texts into segments, a few chunks at a time. Boundaries depend only on each text."""
    anchor_bytes = max(window // 3, 1)
    data, offsets = get_bytes_and_offsets(texts)
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    chunk_rows, chunk_in_row = expand_counts(-(-n_windows // CHUNK_SIZE))
    chunk_starts = offsets[chunk_rows] + chunk_in_row * CHUNK_SIZE
    chunk_stops = np.minimum(
        chunk_starts + CHUNK_SIZE, (offsets[:-1] + n_windows)[chunk_rows]
    )

    for low, high in pairwise(find_run_boundaries(chunk_starts // CHUNK_SIZE)):
        base = chunk_starts[low]
        ngram_hashes = hashes.load(
            data[base : chunk_stops[high - 1] + window - 1]
        ).sliding(anchor_bytes)
        sort_keys = ngram_hashes & ~POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(sort_keys, window - anchor_bytes + 1)
        boundaries = np.union1d(
            find_run_boundaries(minimizers) + base, chunk_starts[low:high]
        )
        chunk_idx = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
        valid_idx = np.flatnonzero(boundaries[:-1] < chunk_stops[chunk_idx])
        start = boundaries[valid_idx]
        chunk_idx = chunk_idx[valid_idx]
        stop = np.minimum(boundaries[valid_idx + 1], chunk_stops[chunk_idx])
        anchor_pos = (minimizers[start - base] & POSITION_MASK).astype(np.int64)
        row = chunk_rows[chunk_idx]
        anchor = ngram_hashes[anchor_pos].view(np.int64)
        yield Segments(
            row,
            start - offsets[row],
            stop - offsets[row],
            anchor_pos + base - start,
            anchor,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _build_span_columns(
    keys: pa.StructArray, start: np.ndarray, stop: np.ndarray
) -> dict:
    span = start << HALF_WORD_BITS | stop
    return {
        "doc_id": keys.field("doc_id"),
        "digest": keys.field("digest"),
        "span": span,
    }


def _extract_anchors(batches: Batches, window: int) -> Batches:
    hashes = PrefixHashes()
    for batch in batches:
        for segments in _find_segments(batch["text"], window, hashes):
            spans = _build_span_columns(
                batch["key"].take(segments.row), segments.start, segments.stop
            )
            yield pa.record_batch({**spans, "anchor": segments.anchor})


def _extract_shared_segments(batches: Batches, window: int) -> Batches:
    """Yield the segments outside each text's unique spans, along with their bytes."""
    hashes = PrefixHashes()
    for batch in slice_batches_by_bytes(batches, "text", 16 * CHUNK_SIZE):
        texts = batch["text"].to_pylist()
        span_rows, _ = expand_counts(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        unique_keys = (
            span_rows << HALF_WORD_BITS
            | batch["spans"].flatten().to_numpy() >> HALF_WORD_BITS
        )
        for segments in _find_segments(batch["text"], window, hashes):
            segment_keys = segments.row << HALF_WORD_BITS | segments.start
            is_shared = np.searchsorted(unique_keys, segment_keys) == np.searchsorted(
                unique_keys, segment_keys, "right"
            )
            candidates = np.column_stack([np.arange(len(segment_keys)), *segments[:3]])[
                is_shared
            ].tolist()
            # Repetitive text yields many identical segments; only the first can hold a first occurrence.
            first_seen: dict[tuple[int, bytes], int] = {}
            for index, row, start, stop in candidates:
                first_seen.setdefault(
                    (row, texts[row][start : stop + window - 1]), index
                )
            distinct_idx = np.fromiter(first_seen.values(), np.int64)
            row, start, stop, anchor_offset, anchor = (
                field[distinct_idx] for field in segments
            )
            spans = _build_span_columns(batch["key"].take(row), start, stop)
            text = pa.array([text for _, text in first_seen], pa.binary())
            yield pa.record_batch(
                {**spans, "anchor": anchor, "lead": anchor_offset, "text": text}
            )


def _find_first_occurrences_in_buckets(batches: Batches, window: int) -> Batches:
    """Yield first-occurrence spans. Segments must be sorted by anchor, then in corpus order."""
    hashes = PrefixHashes()
    for batch in align_batches_to_groups(batches, "anchor"):
        data, offsets = get_bytes_and_offsets(batch["text"])
        bucket_ids = assign_run_ids(batch["anchor"].to_numpy())
        sizes = np.diff(offsets)

        # Sort each segment's longest suffix first, to drop duplicate segments at one comparison each.
        full_suffixes = Suffixes(data, offsets[:-1], sizes, bucket_ids)
        distinct_idx = np.flatnonzero(full_suffixes.first_occurrences(hashes))
        parent_idx, window_offsets = expand_counts(sizes[distinct_idx] - window + 1)
        segment_idx = distinct_idx[parent_idx]

        # Equal windows have their anchor at the same offset, so subdivide each bucket by that offset.
        candidate_idx = np.flatnonzero(
            np.bincount(bucket_ids[distinct_idx])[bucket_ids[segment_idx]] > 1
        )
        candidate_segments = segment_idx[candidate_idx]
        candidate_offsets = window_offsets[candidate_idx]
        sub_bucket_ids = (
            bucket_ids[candidate_segments] * window
            + batch["lead"].to_numpy()[candidate_segments]
            - candidate_offsets
        )
        suffixes = Suffixes(
            data,
            offsets[candidate_segments] + candidate_offsets,
            np.full(len(candidate_segments), window),
            sub_bucket_ids,
        )
        is_first = np.ones(len(segment_idx), bool)
        is_first[candidate_idx] = suffixes.first_occurrences(hashes)

        boundaries = find_run_boundaries(2 * segment_idx + is_first)
        run_starts = boundaries[:-1][is_first[boundaries[:-1]]]
        run_lengths = np.diff(boundaries)[is_first[boundaries[:-1]]]
        start = (
            batch["span"].to_numpy()[segment_idx[run_starts]] >> HALF_WORD_BITS
        ) + window_offsets[run_starts]
        keys = (
            batch.select(["doc_id", "digest"])
            .to_struct_array()
            .take(segment_idx[run_starts])
        )
        yield pa.record_batch(_build_span_columns(keys, start, start + run_lengths))


def _compute_removed_ranges(
    n_bytes: int, first_spans: list[int], window: int
) -> list[list[int]]:
    """Return the maximal byte ranges covered by windows outside the first-occurrence spans."""
    ranges: list[list[int]] = []
    prev_stop = 0
    for span in [*sorted(first_spans), max(n_bytes - window + 1, 0) << HALF_WORD_BITS]:
        start, stop = divmod(span, 1 << HALF_WORD_BITS)
        if start > prev_stop and ranges and ranges[-1][1] >= prev_stop:
            ranges[-1][1] = start + window - 1
        elif start > prev_stop:
            ranges.append([prev_stop, start + window - 1])
        prev_stop = stop
    return ranges


def _remove_duplicate_ranges(
    texts: pa.Array, first_spans: pa.Array, window: int
) -> pa.Array:
    def generate_rows() -> Iterator[tuple]:
        for value, spans in zip(texts, first_spans):
            text = value.as_py()
            spans = spans.values.to_numpy().tolist() if spans.is_valid else []
            removed = _compute_removed_ranges(len(text), spans, window)
            boundaries = [
                0,
                *(offset for byte_range in removed for offset in byte_range),
                len(text),
            ]
            parts = [
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            decoded = "".join(part.decode(errors="ignore") for part in parts)
            yield decoded, b"".join(parts), list(map(tuple, removed))

    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    result_type = pa.struct(
        {"text": pa.string(), "kept": pa.binary(), "removed": ranges_type}
    )
    return pa.array(generate_rows(), result_type, size=len(texts))
