"""Tests for the cutting-stock solver (known optima) and sequence packing (exact round trips)."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import cutting_stock, queries
from duewatch.llm.cutting_stock import plan_bins, solve_relaxation
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.packing import pack_documents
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


def assert_valid_packing(pieces: list[dict], sequence_tokens: int) -> int:
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows; return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= sequence_tokens
    )
    return len(sequence_lengths)


def test_lp_relaxation_reaches_optimum_of_textbook_problem():
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(widths, demand, 100)
    assert amounts.sum() == pytest.approx(452.25)
    assert amounts @ patterns == pytest.approx(demand)
    assert sum(plan_bins(dict(zip(widths, demand)), 100).values()) == 453


def test_column_generation_uses_fewer_bins_than_greedy_initialization(monkeypatch):
    histogram = Counter(
        np.random.default_rng(0).normal(44, 9, 50_000).clip(9).astype(int).tolist()
    )
    lower_bound = sum(width * n for width, n in histogram.items()) / 128
    assert sum(plan_bins(histogram, 128).values()) < 1.005 * lower_bound
    monkeypatch.setattr(cutting_stock, "MAX_PRICINGS", 0)
    assert sum(plan_bins(histogram, 128).values()) > 1.04 * lower_bound


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_bin_plan_matches_demand_exactly_within_capacity(histogram):
    packed_counts = Counter()
    for pattern, n_bins in plan_bins(histogram, 40).items():
        assert n_bins > 0 and sum(pattern) <= 40
        for width in pattern:
            packed_counts[width] += n_bins
    assert packed_counts == histogram


@pytest.mark.parametrize("sequence_tokens", [64, 1027])
def test_edge_case_rows_round_trip_through_padded_sequences(spark, sequence_tokens):
    rows = [
        *make_edge_case_rows(),
        (9, "a " * (sequence_tokens - 1)),
        (10, "a " * sequence_tokens),
    ]
    df = add_conflicting_columns(documents(spark, rows))
    actual = Counter()
    for sequence in collect_dicts(
        pack_documents(df, None, sequence_tokens).sequences(pad_id=7)
    ):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            end = piece["offset"] + piece["length"]
            actual[piece["doc_id"], piece["start"], *ids[piece["offset"] : end]] += 1
        assert ids[end:] == [7] * (sequence_tokens - end)

    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + sequence_tokens])
        for doc_id, ids in encoded
        for start in range(0, len(ids), sequence_tokens)
    )


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(0, 9) if n % 2 else generate_text(n, n % 60))
        for n in range(400)
    ]
    single_partition_df = pack_documents(
        documents(spark, rows, 1), None, 128
    ).manifest()
    with override_settings(spark, NO_COALESCE_SETTINGS):
        multi_partition_df = pack_documents(
            documents(spark, rows[::-1], 7), None, 128
        ).manifest()
        assert collect_sorted_rows(multi_partition_df) == collect_sorted_rows(
            single_partition_df
        )
    assert_valid_packing(collect_dicts(single_partition_df), 128)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).sequences().count() == 0


def test_sample_corpus_is_packed_losslessly_with_minimal_padding(spark):
    data_dir = get_sample_data_dir("sf0.01")
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir))
    by_document = defaultdict(dict)
    for piece in pieces:
        by_document[piece["doc_id"]][piece["start"]] = piece
    for row in collect_dicts(read_corpus_table(spark, data_dir, "documents")):
        ids = np.array([*reference_token_ids(row["text"]), 1], "<u4")
        start = 0
        while start < len(ids):
            piece = by_document[row["doc_id"]].pop(start)
            piece_ids = ids[start : start + piece["length"]]
            start = start + piece["length"]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(piece_ids),
                len(ids),
            )
    assert not any(by_document.values())
    assert sum(
        piece["length"] for piece in pieces
    ) > 0.99 * 2048 * assert_valid_packing(pieces, 2048)
