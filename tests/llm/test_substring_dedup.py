"""Tests for suffix sorting and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import queries
from duewatch.llm.arrays import HASH_BASE, PrefixHashes
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.substring_dedup import remove_repeated_passages
from duewatch.llm.suffix_sort import Suffixes
from duewatch.operators.joins import MAX_ROWS_PER_KEY_SETTING
from duewatch.session import override_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import NO_COALESCE_SETTINGS, collect_dicts, get_sample_data_dir

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def brute_force_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        result[doc_id] = np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), n_spans
    return result


def run_substring_dedup(
    spark, texts: dict[int, str], **options
) -> dict[int, tuple[bytes, int]]:
    result = collect_dicts(
        remove_repeated_passages(documents(spark, texts.items()), **options)
    )
    return {row["doc_id"]: (row["kept_bytes"], len(row["removed"])) for row in result}


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound hash", "anagrams collide"])
@settings(deadline=None, max_examples=60)
@given(text=st.text("abc", min_size=1, max_size=200), depth=st.integers(1, 12))
def test_suffix_array_is_correct_despite_hash_collisions(base, text, depth):
    starts = np.arange(len(text))
    depths = np.minimum(depth, len(text) - starts)
    suffixes = Suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, depths, starts % 2
    )
    order, repeats = suffixes.sort(PrefixHashes(base))

    keys = [(start % 2, text[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert repeats.tolist() == [
        i for i in starts[1:] if keys[order[i]] == keys[order[i - 1]]
    ]


@pytest.mark.parametrize("window, max_bucket", [(12, None), (12, 3), (1, None)])
def test_dense_repeats_match_brute_force_with_and_without_bucket_splitting(
    spark, window, max_bucket
):
    rng = random.Random(window)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(150))) for n in range(40)}
    with override_settings(spark, NO_COALESCE_SETTINGS | SMALL_BATCH_SETTINGS):
        actual = run_substring_dedup(
            spark, texts, min_bytes=window, max_bucket=max_bucket
        )
    assert actual == brute_force_dedup(texts, window)


def test_deduplicates_shared_passage_when_skewed_buckets_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("duewatch.operators.joins.MAX_BROADCAST_KEYS", 0)
    texts = {
        n: f"{generate_text(n, 20)} {generate_text('hot', 40)} {generate_text(-n, 20)}"
        for n in range(1, 60)
    }
    with override_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "10"}):
        assert run_substring_dedup(spark, texts, max_bucket=5) == brute_force_dedup(
            texts, 100
        )


def test_handles_min_length_boundary_overlapping_repeats_and_long_duplicates(spark):
    passage = generate_text("passage")
    long_text = generate_text("long", 25_000)
    texts = {
        9: f"<{passage[:100]}>",
        8: f"[{passage[:99]}]",
        1: passage,
        2: "z" * 350,
        3: passage[:60],
        4: passage[60:130],
        5: long_text,
        6: f"{long_text[:70_000]} changed {long_text[70_000:]}",
    }
    actual = run_substring_dedup(spark, texts)
    assert actual == brute_force_dedup(texts, 100)
    assert (actual[9], actual[8][1], actual[2]) == ((b"<>", 1), 0, (b"z", 1))


def test_span_ending_inside_multibyte_character_leaves_valid_utf8(spark):
    shared_prefix = generate_text("shared")
    df = documents(spark, [(1, shared_prefix + "é"), (2, shared_prefix + "è and more")])
    (second_doc,) = collect_dicts(remove_repeated_passages(df).filter("doc_id = 2"))
    assert second_doc["kept_bytes"] == "è and more".encode()[1:]
    assert second_doc["text"] == " and more"
    assert second_doc["removed"] == [{"start": 0, "stop": len(shared_prefix) + 1}]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (None, generate_text(2))]
    result = collect_dicts(
        remove_repeated_passages(add_conflicting_columns(documents(spark, rows)))
    )
    assert len(result) == len(rows)
    assert {row[name] for row in result for name in ("key", "spans", "cut", "a.b")} == {
        "mine"
    }
    changed = {row["doc_id"]: row["text"][-2:] for row in result if row["removed"]}
    assert changed == {None: "", -7: " x"}
    assert [row["text"] for row in result if row["doc_id"] == 3] == [""]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, {}) == {}


def test_sample_corpus_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_dicts(read_corpus_table(spark, data_dir, "documents"))
    expected = brute_force_dedup({row["doc_id"]: row["text"] for row in rows}, 100)
    actual = collect_dicts(queries.repeated_passages(spark, data_dir))
    assert len(actual) == len(rows) and any(row["n_spans"] for row in actual)
    for row in actual:
        kept_bytes, n_spans = expected[row["doc_id"]]
        assert (row["n_bytes"] - row["n_removed"], row["n_spans"]) == (
            len(kept_bytes),
            n_spans,
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
