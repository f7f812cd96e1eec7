"""Tests for quality metrics against a pure-Python reference and filter decisions against labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import lit

from duewatch.llm import quality_rules, queries
from duewatch.llm.documents import WORD_PATTERN, read_corpus_table
from duewatch.llm.quality_rules import (
    ENUMERATED_WHITESPACE_CHARS,
    QualityThresholds,
    assess_quality,
    drop_low_quality,
    js_distance,
    fit_reference_profiles,
)
from duewatch.operators import joins
from duewatch.session import override_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, get_sample_data_dir


def reference_quality_metrics(text: str | None) -> dict:
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def get_word_frequencies(references: quality_rules.ReferenceProfiles) -> dict:
    (row,) = collect_dicts(references.languages)
    frequencies = (weight / sum(row["usual_words"]) for weight in row["usual_words"])
    return dict(zip(row["common_words"], frequencies))


def test_metrics_match_reference_for_edge_case_rows_with_conflicting_columns(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(50)]
    texts = ["".join(rng.choices("aaB😀#| \n\r\x0b\xa0\x1c", k=n)) for n in range(150)]
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:45] + unique_words[:15],
        )
    ]
    texts += [" ".join(unique_words[:44] + unique_words[:15])]
    df = add_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *enumerate(texts)])
    )
    actual = collect_dicts(
        assess_quality(df, QualityThresholds(min_reference_documents=1))
    )
    assert len(actual) == df.count()
    for row in actual:
        assert row | reference_quality_metrics(row["text"]) == row
        assert row["words"] == row["marked"] == row["a.b"] == "mine"
        assert row["kept"] in ((False,) if row["base_failed"] else (False, True))
        assert (row["character_distance"] is None) == (row["n_words"] < 50)


@pytest.mark.parametrize(
    "counts, reference, distance",
    [
        ([2, 6], [1, 3], 0),
        ([5, 0], [0, 1], 1),
        ([1, 0], [1, 1], sqrt(1.5 - 0.75 * log2(3))),
    ],
)
def test_js_distance_matches_known_values(spark, counts, reference, distance):
    actual = spark.range(1).select(js_distance(lit(counts), lit(reference))).first()[0]
    assert actual == pytest.approx(distance)


def test_word_distance_uses_provided_profiles_with_any_number_of_bins(spark):
    rows = [
        (1, generate_text(1, 300), "en"),
        (2, generate_text(2, 90), "en"),
        (3, generate_text(3), None),
    ]
    rows += [(4, "ja nein " * 30, "terse"), (5, "ja ja doch " * 20, "terse")]
    df = documents(spark, rows)
    references = fit_reference_profiles(
        df, QualityThresholds(common_words=20, min_reference_documents=1)
    )
    profiles_by_lang = {row["lang"]: row for row in collect_dicts(references.languages)}
    assert {
        lang: len(row["common_words"]) for lang, row in profiles_by_lang.items()
    } == {"en": 20, "terse": 3}
    for row in collect_dicts(assess_quality(df, references=references)):
        if row["lang"] is None:
            assert row["word_distance"] is None
            continue
        words, profile = row["text"].split(), profiles_by_lang[row["lang"]]
        word_counts = [words.count(word) for word in profile["common_words"]]
        doc_freqs = [
            n / len(words) for n in (*word_counts, len(words) - sum(word_counts))
        ]
        ref_freqs = [n / sum(profile["usual_words"]) for n in profile["usual_words"]]
        terms = (
            p * log2(2 * p / (p + q))
            for p, q in zip(doc_freqs + ref_freqs, ref_freqs + doc_freqs)
            if p
        )
        assert row["word_distance"] == pytest.approx(sqrt(sum(terms) / 2))


def test_drops_low_quality_text_and_keeps_prose_in_any_language(spark):
    clean_rows = [
        (n, generate_text(n, 55 + 9 * n, lang), lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    clean_rows += [
        (20, generate_text(20), None),
        (21, generate_text(21, 200, "de"), "rare"),
    ]
    # Synthetic texts, deliberately corrupted for this test.
    keywords = " ".join(
        word for word in generate_text("list", 400).split() if len(word) > 5
    )
    corrupted_texts = [
        generate_text("loud").upper(),
        generate_text("odd").replace(" ", "### "),
        keywords,
        generate_text(0, 300, "de"),
    ]
    rows = [
        *clean_rows,
        *((100 + n, text) for n, text in enumerate(corrupted_texts)),
        (200, corrupted_texts[0], None),
    ]
    df = add_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert sorted(row["doc_id"] for row in collect_dicts(filtered_df)) == sorted(
        row[0] for row in clean_rows
    )


def test_low_quality_near_duplicates_do_not_dominate_reference_profile(spark):
    near_duplicates = [
        (100 + n, f"{n} {generate_text('flood').upper()}") for n in range(300)
    ]
    df = documents(
        spark, [*((n, generate_text(n, 400)) for n in range(30)), *near_duplicates]
    )
    assert sorted(row["doc_id"] for row in collect_dicts(drop_low_quality(df))) == list(
        range(30)
    )


def test_prose_with_shared_word_and_footer_outweighs_one_third_distinct_low_quality_rows(
    spark,
):
    # "are" has a lower hash than nearly any other word.
    clean_rows = [
        (n, f"{generate_text(n)}\nAll rights to this text are reserved.")
        for n in range(60)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_rows = [(n, generate_text(n).upper()) for n in range(100, 130)]
    filtered_df = drop_low_quality(documents(spark, [*clean_rows, *corrupted_rows]))
    assert sorted(row["doc_id"] for row in collect_dicts(filtered_df)) == list(
        range(60)
    )


def test_near_duplicates_edited_at_any_position_do_not_dominate_reference_profile(
    spark,
):
    # Synthetic texts, deliberately corrupted for this test.
    words = generate_text("flood").upper().split()
    variants = (
        [*words[: n % 120], f"X{n}", *words[n % 120 + 1 :]] for n in range(1_000)
    )
    near_duplicates = enumerate(map(" ".join, variants), 100)
    df = documents(
        spark, [*((n, generate_text(n, 400)) for n in range(30)), *near_duplicates]
    )
    assert sorted(row["doc_id"] for row in collect_dicts(drop_low_quality(df))) == list(
        range(30)
    )


@pytest.mark.parametrize("broadcast_keys", [joins.MAX_BROADCAST_KEYS, 0])
def test_duplicates_count_once_with_either_join_strategy(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    copy_counts = {"one": 1, "two": 2, "ten": 10, "eleven": 11, "many": 70}
    rows = [
        (n, f"{word} " * 60)
        for word, count in copy_counts.items()
        for n in range(count)
    ]
    rows += [(n, "NAMELESS " * 60, None) for n in range(9)]
    with override_settings(spark, {joins.MAX_ROWS_PER_KEY_SETTING: "8"}):
        profiles = fit_reference_profiles(
            documents(spark, rows), QualityThresholds(min_reference_documents=5)
        )
    assert get_word_frequencies(profiles) == pytest.approx(
        dict.fromkeys(copy_counts, 0.2), rel=1e-4
    )
    assert profiles.usual_classes[2] == 0


def test_duplicate_group_keeps_full_weight_when_word_count_exceeds_weight_scale(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_rules, "VOTES", 1 << 12)
    df = documents(
        spark, [(0, "alone " * 64), *((n, "copied " * 512) for n in range(1, 17))]
    )
    profiles = fit_reference_profiles(df, QualityThresholds(min_reference_documents=2))
    assert get_word_frequencies(profiles) == pytest.approx(
        {"alone": 0.5, "copied": 0.5}
    )


def test_rare_words_are_aggregated_in_buckets_not_individually(spark, monkeypatch):
    captured_dfs = []
    original_votes = quality_rules._votes

    def spy_votes(*args):
        captured_dfs.append(original_votes(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(quality_rules, "_votes", spy_votes)
    rows = [
        (n, " ".join(f"the of the rare{n}x{k}" for k in range(256))) for n in range(20)
    ]
    profiles = fit_reference_profiles(
        documents(spark, rows), QualityThresholds(common_words=2)
    )
    assert get_word_frequencies(profiles) == {"the": 0.5, "of": 0.25}
    assert sum(df.count() for df in captured_dfs) < 300


@pytest.mark.parametrize("languages", [quality_rules.MAX_BROADCAST_LANGUAGES, 0])
def test_most_common_words_are_exact_regardless_of_candidate_selection(
    spark, monkeypatch, languages
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_LANGUAGES", languages)
    texts = {
        "plain": "a a a b " * 16,
        "hidden": "edge " * 32 + "x y " * 16,
        "tied": "b " * 16 + "z " * 16 + "c z " * 16,
        "flat": " ".join(f"w{n:02}" for n in range(64)),
        "terse": "only " * 64,
    }
    rows = [(1, text, lang) for lang, text in texts.items()] * 2
    rows += [
        (2, None, "plain"),
        (3, "", "flat"),
        (None, "c " * 9, "tied"),
        (4, "a " * 64, None),
    ]
    thresholds = QualityThresholds(common_words=2, min_reference_documents=1)
    actual = collect_dicts(
        fit_reference_profiles(documents(spark, rows), thresholds).languages
    )
    assert sorted(row["lang"] for row in actual) == sorted(texts)
    for row in actual:
        words, counts = zip(*Counter(sorted(texts[row["lang"]].split())).most_common(2))
        assert row["common_words"] == list(words)
        assert row["usual_words"][:-1] == [n * quality_rules.VOTES / 64 for n in counts]


def test_falls_back_to_base_rules_with_too_few_reference_documents(spark):
    df = documents(spark, [(1, generate_text(1).upper()), (2, "short")])
    assert [row["doc_id"] for row in collect_dicts(drop_low_quality(df))] == [1]
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_filter_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark):
    plan = get_physical_plan(
        drop_low_quality(
            read_corpus_table(spark, get_sample_data_dir("sf0.001"), "documents")
        )
    )
    assert not re.search("Python|Arrow|hashpartitioning", plan)
    assert plan.count(f"[{ENUMERATED_WHITESPACE_CHARS}], -1") == 1


def test_sample_corpus_decisions_agree_with_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    decisions_df = queries.quality_verdicts(spark, data_dir).filter("n_words >= 50")
    rows = collect_dicts(
        decisions_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    for label in (0, 1):
        matches = [row["kept"] == label for row in rows if row["quality"] == label]
        assert sum(matches) > 0.97 * len(matches)
