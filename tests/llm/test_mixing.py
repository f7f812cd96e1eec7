"""Tests for source mixing against hand-computed targets and pivotal sampling invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm import queries
from duewatch.llm.mixing import (
    SamplingCandidate,
    mix_sources,
    pivotal_sampling_step,
    plan_mix,
)
from duewatch.operators.joins import MAX_ROWS_PER_KEY_SETTING
from duewatch.session import override_settings
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import NO_COALESCE_SETTINGS, collect_dicts, get_sample_data_dir

SIZE_WEIGHT_STRATEGY = st.tuples(st.integers(1, 1000), st.floats(0, 1))


def make_corpus(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(doc_specs)
    ]


def assert_near_targets(plan: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
        assert row["copies"] <= 3
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )
    for rows in by_source.values():
        sampled_words = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_words - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )


@given(SIZE_WEIGHT_STRATEGY, SIZE_WEIGHT_STRATEGY)
def test_pivotal_step_resolves_one_candidate_and_preserves_expected_size_and_probability(
    first, second
):
    a = SamplingCandidate(0, 0, 0, 1, *first)
    b = SamplingCandidate(0, 0, 0, 2, *second)
    outcomes = [pivotal_sampling_step(a, b, (n + 0.5) / 200) for n in range(200)]
    for resolved, remaining in outcomes:
        assert resolved.chance in (0, 1) and 0 <= remaining.chance <= 1
        weighted_size = (
            resolved.size * resolved.chance + remaining.size * remaining.chance
        )
        assert weighted_size == pytest.approx(
            a.size * a.chance + b.size * b.chance, abs=1e-9
        )
    probabilities = (
        candidate.chance
        for pair in outcomes
        for candidate in pair
        if candidate.row_id == 1
    )
    assert fmean(probabilities) == pytest.approx(a.chance, abs=0.005)


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # In code point order the weights are B 1, a 2, b 3, c 1, null 2. Source a hits its cap only after b does.
    sizes = {"B": [500], "a": [80], "b": [10], "c": [0], None: [400, 10]}
    plan = collect_dicts(plan_mix(documents(spark, make_corpus(sizes)), (1, 2, 3)))
    targets = {"B": 730 / 3, "a": 240, "b": 30, "c": 0, None: 1460 / 3}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert_near_targets(plan)


def test_named_weights_exclude_unlisted_sources(spark):
    df = documents(
        spark, make_corpus({"web": [10] * 8, "spam": [10] * 8, None: [10] * 4})
    )
    mixed_df = mix_sources(df, {"web": 3, None: 7, "absent": 5}, share=0.5)
    assert Counter(row["source"] for row in collect_dicts(mixed_df)) == {
        "web": 3,
        None: 7,
    }


def test_deep_reduction_tree_meets_targets_without_bias_regardless_of_partitioning(
    spark,
):
    rows = make_corpus({"hot": [3, 30] * 1500, "small": [20] * 900, "tiny": [7] * 5})
    plan = collect_dicts(
        plan_mix(documents(spark, rows), (1, 1, 1), fan_in=8).orderBy("doc_id")
    )
    assert_near_targets(plan)
    for size in (3, 30):
        mean_copies = fmean(row["copies"] for row in plan if row["size"] == size)
        assert mean_copies == pytest.approx(
            plan[0]["target"] / plan[0]["source_size"], abs=0.04
        )
    with override_settings(
        spark, {**NO_COALESCE_SETTINGS, MAX_ROWS_PER_KEY_SETTING: "200"}
    ):
        repartitioned_plan_df = plan_mix(
            documents(spark, rows[::-1], 7), (1, 1, 1), fan_in=8
        )
        assert collect_dicts(repartitioned_plan_df.orderBy("doc_id")) == plan


def test_edge_case_rows_are_mixed_as_planned_and_preserve_columns(spark):
    df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan = collect_dicts(plan_mix(df, (1, 2, 3)))
    mixed_df = mix_sources(df, (1, 2, 3))
    assert len(plan) == len(make_edge_case_rows()) and mixed_df.columns == df.columns
    assert_near_targets(plan)
    planned_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_dicts(mixed_df)) == planned_copies
    assert (planned_copies[1], planned_copies[None], planned_copies[3]) == (6, 3, 0)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), (1, 2, 3)).count() == 0


def test_sample_corpus_targets_sum_to_corpus_size(spark):
    plan = collect_dicts(queries.source_mix(spark, get_sample_data_dir("sf0.01")))
    assert_near_targets(plan)
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan))
