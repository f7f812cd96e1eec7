"""Test n-gram hashing, importance weights against a reference model, and resampling quality."""

from __future__ import annotations

import re
import string
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from duewatch.llm import importance, queries
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.importance import (
    ImportanceModel,
    fit_importance_model,
    hash_ngrams,
    resample,
)
from duewatch.session import override_settings
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_df,
    pairwise_auc,
    collect_dicts,
    collect_sorted_rows,
    get_sample_data_dir,
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def reference_ngrams(text: str) -> list:
    tokens = re.findall(
        rf"[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION}\s]+", text, re.ASCII
    )
    return [*tokens, *zip(tokens, tokens[1:])]


def compute_hash_buckets(texts: list[str], bits: int = 22) -> list[list[int]]:
    buckets_per_text = [[] for _ in texts]
    for row_indices, buckets in hash_ngrams(pa.array(texts, pa.string()), bits):
        for row_index, bucket in zip(row_indices, buckets):
            buckets_per_text[row_index].append(bucket)
    return list(map(sorted, buckets_per_text))


@given(st.lists(st.text("abé ,!\n", max_size=30), max_size=5))
def test_ngram_hashes_are_independent_of_batching_and_chunk_size(texts):
    unbatched = [compute_hash_buckets([text])[0] for text in texts]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(importance, "STEP_BYTES", 4)
        assert compute_hash_buckets(texts) == unbatched
    assert list(map(len, unbatched)) == [len(reference_ngrams(text)) for text in texts]


def test_weights_match_reference_log_likelihood_ratios(spark):
    texts = ["the cat sat, the cat ran", "the dog sat", "buy now!! buy now!!"]
    docs = documents(spark, enumerate(texts))
    targets = make_df(spark, "doc_id bigint", [(0,), (1,), (1,), (None,), (77,)])
    actual = collect_dicts(
        fit_importance_model(docs, targets, 16, prior=2**-16).weigh(docs).orderBy("key")
    )

    raw_counts, target_counts = (
        Counter(sum(map(reference_ngrams, corpus), [])) for corpus in (texts, texts[:2])
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**16)
        return log(
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    expected = [sum(map(log_ratio, reference_ngrams(text))) for text in texts]
    assert [row["log_weight"] for row in actual] == pytest.approx(expected, abs=1e-4)


def test_resampling_follows_weights_and_is_independent_of_partitioning(spark):
    log_ratios = np.zeros(1 << 8)
    log_ratios[compute_hash_buckets(["good"], 8)[0]] = log(3)
    model = ImportanceModel(log_ratios)
    rows = [(n, ("good", "plain")[n % 2]) for n in range(20_000)]
    sampled_ids = collect_sorted_rows(
        resample(documents(spark, rows), model, 1000).filter("kept").select("doc_id")
    )
    assert (
        len(sampled_ids) == 1000
        and 700 < sum(doc_id % 2 == 0 for (doc_id,) in sampled_ids) < 790
    )
    with override_settings(spark, NO_COALESCE_SETTINGS):
        repartitioned_sample = resample(documents(spark, rows[::-1], 7), model, 1000)
        assert (
            collect_sorted_rows(repartitioned_sample.filter("kept").select("doc_id"))
            == sampled_ids
        )


def test_handles_edge_case_rows_conflicting_columns_and_empty_target(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = collect_dicts(resample(docs, fit_importance_model(docs, docs.limit(0)), 4))
    assert sorted(row["draw"] for row in actual) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert sum(row["kept"] for row in actual) == 4
    assert {row["log_weight"] for row in actual} == {0}
    assert {row["n_grams"] for row in actual if row["doc_id"] in (3, 4, 5)} == {0}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert resample(docs, fit_importance_model(docs, docs), 5).count() == 0


def test_weights_rank_held_out_documents_by_quality(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_importance_model(docs, labels.filter("quality = 1 AND doc_id % 4 > 0"))
    held_out = collect_dicts(
        resample(docs, model, 0).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    )
    assert pairwise_auc((row["log_weight"], row["quality"]) for row in held_out) > 0.95


def test_sample_keeps_high_quality_and_drops_low_quality_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    sample = queries.importance_sample(spark, data_dir)
    labelled = sample.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    rates_df = labelled.groupBy("quality", "toxic").agg(avg(col("kept").cast("int")))
    retention_rates = {
        (quality, toxic): rate for quality, toxic, rate in collect_sorted_rows(rates_df)
    }
    assert retention_rates[1, 0] > 0.95 and retention_rates[0, 0] < 0.2
