"""Pack tokenised documents into training sequences with little padding and few splits.

A document is split only if it exceeds the sequence length. :mod:`cutting_stock` turns the histogram
of piece lengths into packing patterns, which define a list of slots for each length. Pieces are
ranked globally within each length, and that rank alone determines a piece's slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
)

from duewatch.llm.arrays import Batches, expand_counts, slice_batches_by_bytes
from duewatch.llm.cutting_stock import Pattern, plan_bins
from duewatch.llm.documents import document_key, document_sort_columns
from duewatch.llm.tokenization import (
    EOS_TOKEN_ID,
    SLICE_BYTES,
    SMALL_ARROW_BATCH_CONF,
    BroadcastTokenizer,
    sanitized_text,
)
from duewatch.operators.ordering import add_running_totals
from duewatch.session import override_settings
from duewatch.workspace import write_scratch_table

SEQUENCE_TOKENS = 2048
# The linear programme has one row per length class. At 2048 tokens a class spans four lengths.
LENGTH_CLASSES = 512
PIECE_SCHEMA = "doc_id bigint, digest bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class PackingResult:
    """Tokenised document pieces and their sequence assignments.

    Attributes:
        pieces: ``piece_id``, ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and
            ``ids`` (little-endian 32-bit token ids).
        places: ``piece_id``, ``sequence_id`` (contiguous from 0) and ``offset`` in the sequence.
        sequence_tokens: The sequence length in tokens.
    """

    pieces: DataFrame
    places: DataFrame
    sequence_tokens: int

    def manifest(self) -> DataFrame:
        """Return each piece's assignment, with an ``ids_crc32`` checksum instead of token ids."""
        checksum = crc32("ids").alias("ids_crc32")
        pieces = self.pieces.select(
            "piece_id", "doc_id", "start", "length", checksum, "doc_tokens"
        )
        return pieces.join(self.places, "piece_id").drop("piece_id")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with padded ``ids`` and ``pieces`` for attention masks."""
        piece = struct("offset", "length", "doc_id", "start", "ids")
        grouped = (
            self.pieces.join(self.places, "piece_id")
            .groupBy("sequence_id")
            .agg(sort_array(collect_list(piece)).alias("pieces"))
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        return grouped.select(
            "sequence_id",
            rpad(
                ids, 4 * self.sequence_tokens, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> PackingResult:
    """Tokenise each text, append ``end_id``, and assign every token to exactly one sequence.

    A null or empty text yields only ``end_id``. A long text is split into full sequences plus a
    remainder. Every row is packed, including duplicates (which share a ``doc_id``) and rows with a
    null id. Pieces of equal length are assigned to slots in document order. Other columns are
    ignored, and an empty input produces no sequences.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = BroadcastTokenizer.load(documents.sparkSession, tokenizer_path)
    tokenize_partition = partial(
        _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, longest=sequence_tokens
    )
    pieces = documents.select(document_key(), sanitized_text()).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )
    pieces = pieces.withColumn("piece_id", monotonically_increasing_id())
    with override_settings(documents.sparkSession, SMALL_ARROW_BATCH_CONF):
        pieces = write_scratch_table(pieces, "pieces")
    return PackingResult(
        pieces.drop("digest"),
        _assign_pieces_to_sequences(pieces, sequence_tokens),
        sequence_tokens,
    )


def _assign_pieces_to_sequences(pieces: DataFrame, sequence_tokens: int) -> DataFrame:
    tokens_per_unit = -(-sequence_tokens // LENGTH_CLASSES)
    capacity = sequence_tokens // tokens_per_unit
    width = least(ceil(col("length") / tokens_per_unit), lit(capacity))
    items = pieces.select(
        "piece_id", "doc_id", "digest", "start", "length", width.alias("width")
    )
    plan = plan_bins(dict(items.groupBy("width").count().collect()), capacity)

    sort_columns = [*document_sort_columns(), "start", "piece_id"]
    ranked = add_running_totals(items, ["width"], sort_columns, {"rank": lit(1)})
    slot_ranges = broadcast(_build_slot_ranges(pieces.sparkSession, plan))
    slot_index = col("rank") - 1 - col("first_slot")
    sequence_id = col("first_sequence") + floor(slot_index / col("per_sequence"))
    assigned = ranked.join(slot_ranges, "width").filter(
        (slot_index >= 0) & (slot_index < col("n_slots"))
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    assigned = assigned.withColumn("sequence_id", sequence_id)
    return assigned.select("piece_id", "sequence_id", offset.alias("offset"))


def _build_slot_ranges(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Build one row per (pattern, width). The number of length classes bounds the row count."""
    ranges = []
    slot_offsets = Counter()
    sequence_offset = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for width, per_sequence in Counter(pattern).items():
            ranges.append(
                (
                    width,
                    slot_offsets[width],
                    per_sequence * n_sequences,
                    per_sequence,
                    sequence_offset,
                )
            )
            slot_offsets[width] += per_sequence * n_sequences
        sequence_offset += n_sequences
    names = ["width", "first_slot", "n_slots", "per_sequence", "first_sequence"]
    columns = np.array(ranges, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))


def _tokenize_and_split(
    batches: Batches, tokenizer: BroadcastTokenizer, end_id: int, longest: int
) -> Batches:
    for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        row_indices, piece_indices = expand_counts(-(-doc_lengths // longest))
        boundaries = np.append(offsets[row_indices] + piece_indices * longest, len(ids))
        buffers = [
            None,
            *map(pa.py_buffer, (4 * boundaries.astype(np.int32), ids.astype("<u4"))),
        ]
        keys = batch["key"].take(row_indices)
        pieces = {
            "doc_id": keys.field("doc_id"),
            "digest": keys.field("digest"),
            "start": piece_indices * longest,
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[row_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
        }
        yield pa.record_batch(pieces)
