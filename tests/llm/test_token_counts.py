"""Tests for token totals under inserts, deletes, updates, replays and interrupted commits."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from duewatch.llm import token_counts
from duewatch.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from duewatch.llm.tokenization import resolve_tokenizer_path, get_tokenizer_version
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_token_counts_df(spark, *rows: tuple):
    return make_df(
        spark, "source string, lang string, tokenizer string, n_tokens bigint", rows
    )


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    token_rollup = TokenRollup(spark, str(tmp_path))
    initial_df = make_token_counts_df(
        spark, ("web", "en", "v1", 10), ("web", "en", "v1", 5), (None, None, "v1", 7)
    )
    assert token_rollup.totals().count() == 0 and token_rollup.commit(
        "first", build_insert_deltas(initial_df)
    )
    return token_rollup


def test_deltas_update_totals_and_batch_replay_is_idempotent(spark, rollup):
    before_df = make_token_counts_df(spark, ("web", "en", "v1", 5))
    after_df = make_token_counts_df(spark, ("web", "de", "v2", 6))
    assert rollup.commit("fix-1", build_update_deltas(before_df, after_df))
    assert rollup.commit(
        "purge", build_delete_deltas(make_token_counts_df(spark, (None, None, "v1", 7)))
    )
    assert not TokenRollup(spark, rollup.path).commit(
        "fix-1", build_update_deltas(before_df, after_df)
    )

    assert rollup.batches() == ["first", "fix-1", "purge"]
    assert collect_sorted_rows(rollup.totals()) == [
        ("web", "de", "v2", 1, 6),
        ("web", "en", "v1", 1, 10),
    ]
    assert collect_sorted_rows(rollup.totals("first")) == [
        ("web", "en", "v1", 2, 15),
        (None, None, "v1", 1, 7),
    ]


def test_handles_out_of_order_delete_and_empty_batch(spark, rollup):
    initial_totals = collect_sorted_rows(rollup.totals())
    late_df = make_token_counts_df(spark, ("news", "fr", "v1", None))
    rollup.commit("early", build_delete_deltas(late_df))
    assert ("news", "fr", "v1", -1, 0) in collect_sorted_rows(rollup.totals())
    rollup.commit("nothing", build_insert_deltas(count_tokens(documents(spark, []))))
    rollup.commit("late", build_insert_deltas(late_df))
    assert collect_sorted_rows(rollup.totals()) == initial_totals


def test_interrupted_or_invalid_commit_leaves_totals_unchanged(
    spark, rollup, monkeypatch
):
    initial_totals = collect_sorted_rows(rollup.totals())
    deltas_df = build_insert_deltas(make_token_counts_df(spark, ("web", "en", "v1", 1)))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            token_counts, "publish_text", Mock(side_effect=InterruptedError)
        )
        rollup.commit("more", deltas_df)
    with pytest.raises(Exception, match="sign of a change"):
        rollup.commit("more", deltas_df.withColumn("sign", lit(2)))
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit("../more", deltas_df)
    assert collect_sorted_rows(rollup.totals()) == initial_totals
    assert rollup.commit("more", deltas_df) and collect_sorted_rows(rollup.totals())[0][
        3:
    ] == (3, 16)


def test_edge_case_rows_are_counted_per_tokenizer_version(spark, tmp_path):
    df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    rollup = TokenRollup(spark, str(tmp_path))
    n_documents, n_tokens = Counter(), Counter()
    for name in ("word_bpe_49k", "byte_bpe_50k"):
        path = str(resolve_tokenizer_path().with_stem(name))
        rollup.commit(name, build_insert_deltas(count_tokens(df, path)))
        for _, text, lang, source in make_edge_case_rows():
            n_documents[source, lang, get_tokenizer_version(path)] += 1
            n_tokens[source, lang, get_tokenizer_version(path)] += len(
                reference_token_ids(text, path)
            )
    assert set(collect_sorted_rows(rollup.totals())) == {
        (*key, n, n_tokens[key]) for key, n in n_documents.items()
    }
