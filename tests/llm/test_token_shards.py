"""Round-trip tests for tokenization, the wavelet matrix and token shard files."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from duewatch.llm import queries
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.token_shards import write_token_shards
from duewatch.llm.tokenization import BroadcastTokenizer, resolve_tokenizer_path
from duewatch.llm.wavelet import WaveletMatrix
from duewatch.session import override_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_token_ids,
    add_conflicting_columns,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    collect_dicts,
    collect_sorted_rows,
    get_sample_data_dir,
)

EDGE_CASE_STRINGS = [
    "'s",
    "'",
    "́",
    "Σ",
    "İ",
    "\xa0",
    "\x1c",
    "\x85",
    "<|endoftext|>",
    "12",
    *" \n\x0b",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=8
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request, spark) -> tuple[BroadcastTokenizer, str]:
    path = str(resolve_tokenizer_path().with_name(request.param))
    return BroadcastTokenizer.load(spark, path), path


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(tokenizer, texts):
    broadcast_tokenizer, path = tokenizer
    ids, offsets = broadcast_tokenizer.encode(
        pa.array(["skipped", *texts])[1:], end_id=1
    )
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [[*reference_token_ids(text, path), 1] for text in texts]


def test_per_word_encoding_is_used_only_when_tokenizer_drops_whitespace(tokenizer):
    broadcast_tokenizer, path = tokenizer
    assert broadcast_tokenizer.by_word == ("word" in path)


@pytest.mark.parametrize(
    "bits, length", [(1, 1), (3, 512), (8, 1500), (16, 700), (17, 1024)]
)
def test_wavelet_matrix_queries_match_plain_array(bits, length):
    ids = np.random.default_rng(bits).choice(
        [0, 1, (1 << bits) - 1, (1 << bits) // 3], length
    )
    matrix = WaveletMatrix(WaveletMatrix.encode(ids, bits), length)
    positions = np.arange(length + 1)
    assert (
        matrix.decode().tolist()
        == matrix.access(positions[:-1]).tolist()
        == ids.tolist()
    )
    for token in {*ids.tolist(), 5, 1 << bits, -1}:
        assert matrix.rank(token, positions).tolist() == [0, *np.cumsum(ids == token)]
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_shards_are_read_counted_and_searched_as_one_sequence(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, doc_id % 50) for doc_id in range(0, 300, 3)}
    with override_settings(spark, NO_COALESCE_SETTINGS):
        df = documents(spark, texts.items())
        shards = write_token_shards(df, str(tmp_path / "shards"), shard_tokens=200)
    files = list((tmp_path / "shards").glob("*.zstd.parquet"))
    assert len(files) > 8 and {pq.read_metadata(file).num_rows for file in files} == {1}

    encoded = (
        (doc_id, [*reference_token_ids(text), 1]) for doc_id, text in texts.items()
    )
    flattened = [
        (doc_id, offset, token)
        for doc_id, ids in encoded
        for offset, token in enumerate(ids)
    ]
    stream = [(position, *entry) for position, entry in enumerate(flattened)]
    (token_id,) = reference_token_ids("the")
    hits = [entry[:3] for entry in stream if entry[3] == token_id]
    assert (
        sorted(collect_sorted_rows(shards.tokens_at(range(-7, len(stream) + 7, 7))))
        == stream[::7]
    )
    assert sorted(collect_sorted_rows(shards.occurrences(token_id))) == hits
    assert dict(collect_sorted_rows(shards.count([token_id, 1, 49_000]))) == {
        token_id: len(hits),
        1: 100,
        49_000: 0,
    }
    assert collect_sorted_rows(shards.count([token_id], hits[3][0], hits[40][0])) == [
        (token_id, 37)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = collect_dicts(
        write_token_shards(df, str(tmp_path / "s")).documents().orderBy("start")
    )
    assert [row["doc_id"] for row in rows] == [-7, 1, 1, 2, 2, 3, 4, 5, 6, None, None]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ]
    expected = [
        (doc_id, [*reference_token_ids(text), 1])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert write_token_shards(documents(spark, []), path).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, [(1, "text")]), path)


def test_sample_corpus_round_trips_through_shard_files(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_dicts(
        read_corpus_table(spark, data_dir, "documents").orderBy("doc_id")
    )
    ids = [np.array([*reference_token_ids(row["text"]), 1], "<u4") for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    doc_ids = (row["doc_id"] for row in rows)
    expected = list(zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids)))
    assert (
        sorted(collect_sorted_rows(queries.token_shard_contents(spark, data_dir)))
        == expected
    )
