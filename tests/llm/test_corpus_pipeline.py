"""End-to-end tests of the corpus pipeline on synthetic cases and the sample corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from duewatch.llm.documents import read_corpus_table
from duewatch.workspace import write_scratch_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_token_ids,
    add_conflicting_columns,
)
from tests.support import collect_dicts, get_sample_data_dir
from tests.test_lost_executors import simulate_executor_loss


def test_stages_chain_correctly_despite_executor_loss(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 20_000)
    rows = [
        (n, generate_text(n), "en", ("news", "web")[n % 2]) for n in range(100, 130)
    ]
    rows += [
        (200, generate_text(200).upper()),
        (201, generate_text(100)),
        (202, long_text),
        (203, f"{long_text} More."),
    ]
    rows += [(n, f"{generate_text(n)}\n{passage}", "en", "rare") for n in (204, 205)]
    docs = add_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        result = stage(spark, docs, "unused")
        simulate_executor_loss(spark)
        docs = write_scratch_table(result, name)
        outputs.append(collect_dicts(docs))

    filtered, near_deduped, span_deduped = (
        {row["doc_id"]: row for row in output} for output in outputs[:3]
    )
    assert set(filtered) == {None, 1, 2, 6, *range(100, 130), *range(201, 206)}
    assert set(filtered) - set(near_deduped) == {201, 203} and set(span_deduped) == set(
        near_deduped
    )
    assert span_deduped[204] == filtered[204] and span_deduped[100] == filtered[100]
    assert generate_text(205).startswith(span_deduped[205]["text"]) and span_deduped[
        205
    ]["n_chars"] == len(span_deduped[205]["text"])

    mixed, chunks = outputs[3:]
    assert Counter(row["doc_id"] for row in mixed)[205] == 3
    assert all(row in outputs[2] for row in mixed)
    n_tokens = sum(len(reference_token_ids(row["text"])) + 1 for row in mixed)
    assert sum(chunk["length"] for chunk in chunks) == n_tokens


@pytest.mark.parametrize(
    "stage, doc_ids",
    [
        ("quality_rules", {None, 1, 2, 6}),
        ("simhash_near_dedup", {None, -7, 1, 2, 3, 6}),
        ("suffix_array_dedup", {None, -7, 1, 2, 3, 4, 5, 6}),
        ("source_mixing", {None, -7, 1, 2, 6}),
        ("packing", {None, -7, 1, 2, 3, 4, 5, 6}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, doc_ids):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused")
    assert {row["doc_id"] for row in collect_dicts(result)} == doc_ids


def test_packs_sample_corpus_into_nearly_full_sequences(spark):
    chunks = collect_dicts(corpus_pipeline.run(spark, get_sample_data_dir("sf0.001")))
    n_sequences = len({chunk["sequence_id"] for chunk in chunks})
    assert (
        2048 * (n_sequences - 2)
        < sum(chunk["length"] for chunk in chunks)
        <= 2048 * n_sequences
    )


def test_handles_empty_corpus(spark, tmp_path):
    empty_df = read_corpus_table(
        spark, get_sample_data_dir("sf0.001"), "documents"
    ).limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
