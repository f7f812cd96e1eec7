"""Tokenised corpus shards that support random access, counting and search without a separate index.

Each shard is one Zstandard-compressed Parquet file with a single row: the bit planes of a
:mod:`wavelet` matrix over its token ids, and the ids and lengths of its documents. Spark writes and
commits the files, so any file system is supported and task retries leave no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.arrays import Batches, slice_batches_by_bytes
from duewatch.llm.documents import document_key, document_sort_columns
from duewatch.llm.tokenization import (
    EOS_TOKEN_ID,
    SLICE_BYTES,
    BroadcastTokenizer,
    sanitized_text,
)
from duewatch.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21
# ``part`` is the id of the partition that wrote the shard. Partitions are in corpus order, and
# ``start_in_part`` is the shard's token offset within its partition.
SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint,"
    " doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>"
)
SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


class Shard(NamedTuple):
    """A loaded shard: its corpus offset, token ids, document ids and document boundaries."""

    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    edges: np.ndarray

    def locate(self, local_positions: np.ndarray) -> dict:
        """Map shard-local positions to corpus ``position``, ``doc_id`` and document ``offset``."""
        doc_idx = np.searchsorted(self.edges, local_positions, "right") - 1
        return {
            "position": self.start + local_positions,
            "doc_id": self.doc_ids.take(doc_idx),
            "offset": local_positions - self.edges[doc_idx],
        }


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards read as one token sequence. Queries run on all shards in parallel."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard) -> dict:
            ids_per_doc = np.split(shard.matrix.decode(), shard.edges[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.edges[:-1],
                "n_tokens": np.diff(shard.edges),
                "ids": pa.array(
                    [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
                ),
            }

        return self._ask(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token``, ``doc_id`` and ``offset`` at each in-range ``position``."""
        query_positions = np.array(positions, np.int64)

        def lookup_tokens(shard: Shard) -> dict:
            local_positions = query_positions - shard.start
            local_positions = local_positions[
                (local_positions >= 0) & (local_positions < shard.matrix.length)
            ]
            return {
                **shard.locate(local_positions),
                "token": shard.matrix.access(local_positions),
            }

        return self._ask(
            lookup_tokens, "position bigint, doc_id bigint, offset bigint, token bigint"
        )

    def count(
        self, tokens: Sequence[int], start: int = 0, stop: int = 1 << 62
    ) -> DataFrame:
        """Return the ``count`` of each ``token`` in the position range ``[start, stop)``."""
        query_tokens = sorted(set(tokens))
        bounds = np.array([start, max(start, stop)])

        def count_in_shard(shard: Shard) -> dict:
            local_bounds = np.clip(bounds - shard.start, 0, shard.matrix.length)
            counts = [
                np.diff(shard.matrix.rank(token, local_bounds))[0]
                for token in query_tokens
            ]
            return {
                "token": np.array(query_tokens, np.int64),
                "n": np.array(counts, np.int64),
            }

        counts = self._ask(count_in_shard, "token bigint, n bigint")
        return counts.groupBy("token").agg(F.sum("n").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and ``offset`` of every occurrence of a token."""
        return self._ask(
            lambda shard: shard.locate(shard.matrix.occurrences(token)),
            "position bigint, doc_id bigint, offset bigint",
        )

    def _ask(self, query_fn: Callable[[Shard], dict], schema: str) -> DataFrame:
        shards_df = self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)
        # Collects only one total per written partition, and column pruning skips the bit planes.
        partition_sizes = dict(
            sorted(shards_df.groupBy("part").sum("n_tokens").collect())
        )
        partition_starts = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )

        def run_query(batches: Batches) -> Batches:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard = Shard(
                    partition_starts[row["part"].as_py()]
                    + row["start_in_part"].as_py(),
                    WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py()),
                    row["doc_ids"].values,
                    np.concatenate(
                        [[0], np.cumsum(row["doc_tokens"].values.to_numpy())]
                    ),
                )
                yield pa.record_batch(query_fn(shard))

        return shards_df.mapInArrow(run_query, schema)


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenise documents and write them as shards to a new directory, ordered by document id.

    Each document is terminated by ``end_id``. A shard holds whole documents and is flushed once it
    reaches ``shard_tokens`` tokens, so a very long text produces a larger shard. A null or empty
    text encodes to just ``end_id``. Null ids sort last, duplicate rows are all written, other
    columns are ignored, and an empty input produces a corpus with no shards.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path)
    build_shards = partial(
        _build_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens
    )
    (
        documents.select(document_key(), sanitized_text())
        .select("key.*", "text")
        .repartitionByRange(*document_sort_columns())
        .sortWithinPartitions(*document_sort_columns())
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .write.options(**SHARD_WRITE_OPTIONS)
        .parquet(path)
    )
    return TokenShards(spark, path)


def _build_shards(
    batches: Batches, tokenizer: BroadcastTokenizer, end_id: int, shard_tokens: int
) -> Batches:
    def iter_shard_buffers() -> Iterator[list[tuple]]:
        buffer, buffered_tokens = [], 0
        for batch in slice_batches_by_bytes(
            batches, "text", min(SLICE_BYTES, 4 * shard_tokens)
        ):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            buffer.append((batch["doc_id"], np.diff(offsets), ids))
            buffered_tokens += len(ids)
            if buffered_tokens >= shard_tokens:
                yield buffer
                buffer, buffered_tokens = [], 0
        if buffer:
            yield buffer

    bit_width = max(tokenizer.vocabulary_size - 1, end_id).bit_length()
    start = 0
    for shard_buffer in iter_shard_buffers():
        doc_ids, doc_lengths, token_chunks = zip(*shard_buffer)
        ids = np.concatenate(token_chunks)
        shard = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_part": [start],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array(
                [pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64())
            ),
            "doc_tokens": [np.concatenate(doc_lengths)],
            "planes": [
                WaveletMatrix.encode(ids, max(bit_width, int(ids.max()).bit_length()))
            ],
        }
        yield pa.record_batch(shard)
        start += len(ids)
