"""Filter out documents that are too short, too repetitive or outliers for their language.

Each document is profiled with two histograms: character counts by class, and counts of its
language's most common words. Both are compared with the language's reference profile by
Jensen-Shannon distance. All logic uses Spark SQL expressions. Scoring never shuffles text, and
fitting the references does so only if the set of duplicated texts is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    grouping,
    inline_outer,
    isnull,
    length,
    lit,
    log2,
    percentile,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from duewatch.llm.documents import WORD_PATTERN, text_or_empty, unwrap_rows, wrap_rows
from duewatch.operators.joins import prepare_lookup_join
from duewatch.operators.ordering import top_n_per_key
from duewatch.workspace import write_scratch_table

SYMBOL_CHARS = "#*$%&|<>"
# Character classes: lowercase or caseless letters, whitespace, uppercase, digits, punctuation, other.
LOWERCASE_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
UPPERCASE_CHARS = r"\p{Lu}\p{Lt}"
DIGIT_CHARS = r"\p{N}"
PUNCTUATION_CHARS = r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，"""
N_CHAR_CLASSES = 6
# Java regexes match enumerated characters with one table lookup, but test ranges and categories
# one by one. Patterns that scan the full text therefore enumerate their characters.
ENUMERATED_WHITESPACE_CHARS = r"\x20\x09\x0A\x0B\x0C\x0D"

# Total weight of one document in the word frequencies, as a fixed-point integer so sums are exact.
VOTES = 1 << 24
SHINGLE_WORDS = 5
# Each text gets one cluster signature per point on the 64-bit hash ring, built from the next
# HASHES_PER_SIGNATURE shingle hashes from that point. An edit rarely changes every signature, and a
# shared line is rarely enough to make one match.
HASH_RING_POINTS = [quarter << 62 for quarter in range(-2, 2)]
HASHES_PER_SIGNATURE = 5
MAX_BROADCAST_LANGUAGES = 10_000
# Number of words sampled from the middle of each text as candidates for its language's top words.
NOMINATED_WORDS_PER_DOCUMENT = 8
# Per common word: the number of candidates counted individually, and of hash buckets for all other
# words. Like the sample size above, these affect only shuffle volume, never the resulting top words.
CANDIDATES_PER_WORD = 4
HASH_BUCKETS_PER_WORD = 128


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances range from 0 to 1.

    Attributes:
        min_words: Shorter documents fail and are excluded from the reference profiles.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_character_distance: Maximum character class distance for a long document.
        max_word_distance: Maximum common-word distance for a long document.
        chance_allowance: Tolerance for sampling noise in short documents. The allowed divergence
            increases by this much per histogram bin, divided by the histogram's total count.
        common_words: Number of top words per language that get their own histogram bin.
        min_reference_documents: Minimum number of documents a language needs for a reference
            profile, counting near-duplicates once.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.33
    chance_allowance: float = 0.2
    common_words: int = 16
    min_reference_documents: int = 10


@dataclass(frozen=True)
class ReferenceProfiles:
    """Reference character and word distributions of typical documents.

    Attributes:
        languages: One row per ``lang`` with ``usual_classes``, ``common_words``, ``usual_words``.
        usual_classes: Character class distribution across all languages, or None if there is too
            little data.
        word_bins: Maximum number of common words per language.
    """

    languages: DataFrame
    usual_classes: list[float] | None
    word_bins: int


def fit_reference_profiles(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> ReferenceProfiles:
    """Fit a reference profile per ``lang`` from the documents that meet the minimum length.

    The profiles are robust to junk and heavy duplication. Character classes use medians, and every
    document starts with the same weight regardless of length. Texts in a language that share
    several min-hashes of their five-word shingles form a cluster, which captures exact and near
    duplicates. A document's weight is divided by the size of its largest cluster, so a set of
    duplicates counts as one document however large it is.
    """
    texts = documents.select("lang", text_or_empty().alias("text"))
    texts = texts.withColumn("digest", xxhash64("lang", "text"))
    has_min_words = col("n_words") >= max(thresholds.min_words, 1)

    profiles = write_scratch_table(_build_text_profiles(texts), "profiles").filter(
        has_min_words
    )
    join_cluster_sizes = prepare_lookup_join(_compute_cluster_sizes(profiles), "digest")
    cluster_size = coalesce("size", lit(1))
    weight = ceil(VOTES / cluster_size)
    sized_profiles = join_cluster_sizes(profiles, "left")
    char_references = sized_profiles.rollup("lang").agg(
        (grouping("lang") == 1).alias("overall"),
        F.sum(weight).alias("all_votes"),
        _aggregate_per_char_class(lambda share: percentile(share, 0.5, weight)).alias(
            "usual_classes"
        ),
    )
    has_min_documents = col("all_votes") >= thresholds.min_reference_documents * VOTES
    char_references = write_scratch_table(
        char_references.filter(has_min_documents), "character-references"
    )

    texts = _with_word_stats(join_cluster_sizes(texts, "left"))
    weight_divisor = when(has_min_words, col("n_words") * cluster_size)
    candidates = _select_candidate_words(
        sized_profiles,
        weight,
        char_references,
        CANDIDATES_PER_WORD * thresholds.common_words,
    )
    top_words = _compute_exact_top_words(
        texts, weight_divisor, thresholds.common_words, candidates
    )
    languages = char_references.join(top_words, "lang").select(
        "lang",
        "usual_classes",
        col("top.word").alias("common_words"),
        _append_remainder_bin(col("top.votes"), col("all_votes")).alias("usual_words"),
    )
    overall = char_references.filter("overall").first()
    languages = write_scratch_table(languages, "references")
    return ReferenceProfiles(
        languages, overall and overall.usual_classes, thresholds.common_words
    )


def assess_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: ReferenceProfiles | None = None,
) -> DataFrame:
    """Add quality metrics and flags to every row. By default, references are fitted on the input.

    The new columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words covered by trigrams that occur at
    least twice), ``base_failed`` (too short or too repetitive), ``character_distance``,
    ``word_distance`` and ``kept``.

    A null text has no words and fails. Distances are null for documents below the minimum length.
    If ``lang`` is null or has no reference, characters are compared with the overall reference and
    the word check is skipped. With no reference at all, only the base rules apply. Rows are scored
    independently, so duplicate rows get the same result.
    """
    references = references or fit_reference_profiles(documents, thresholds)
    languages = references.languages
    if languages.count() <= MAX_BROADCAST_LANGUAGES:
        languages = broadcast(languages)
    df = wrap_rows(documents, col("lang"), text_or_empty().alias("text"))
    df = _with_repeated_word_count(
        _with_char_class_counts(_with_word_stats(df.join(languages, "lang", "left")))
    )

    n_words = col("n_words")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = df.withColumns(
        {"hits": _count_common_words(references.word_bins), "lines": lines}
    )
    df = df.withColumn("hits", _append_remainder_bin(col("hits"), n_words))

    fallback = lit(references.usual_classes).cast("array<double>")
    reference_classes = coalesce("usual_classes", fallback)
    has_min_words = n_words >= max(thresholds.min_words, 1)
    metrics = {
        "n_words": n_words,
        "word_chars": col("n_chars") - col("n_spaces"),
        "n_symbols": _count_chars(SYMBOL_CHARS),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("bigint"),
        "n_repeat_words": col("n_repeat_words"),
        "character_distance": when(
            has_min_words, js_distance(col("classes"), reference_classes)
        ),
        "word_distance": when(
            has_min_words, js_distance(col("hits"), col("usual_words"))
        ),
    }
    # The generator acts as a predicate pushdown barrier. Without it, Spark would inline these
    # expressions into a downstream filter and re-split the text for every use of the word array.
    metrics_struct = struct(*(value.alias(name) for name, value in metrics.items()))
    df = df.select("row", inline_outer(array(metrics_struct)))

    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: int, count_col: str
    ) -> Column:
        tolerance = try_divide(
            lit(thresholds.chance_allowance * n_bins), col(count_col)
        )
        return coalesce(col(distance_col) ** 2 > threshold**2 + tolerance, lit(False))

    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "character_distance",
        thresholds.max_character_distance,
        N_CHAR_CLASSES,
        "word_chars",
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, references.word_bins, "n_words"
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
    }
    return unwrap_rows(df, {**{name: col(name) for name in metrics}, **flags})


def drop_low_quality(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns unchanged."""
    df = wrap_rows(documents, col("lang"), col("text"))
    return unwrap_rows(assess_quality(df, thresholds).filter("kept"), {})


def js_distance(counts: Column, reference: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between histograms with any positive totals."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    distributions = (
        transform(bins, lambda n: n / _total(bins)) for bins in (counts, reference)
    )
    terms = zip_with(*distributions, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(_total(terms)))


def _build_text_profiles(texts: DataFrame) -> DataFrame:
    """Compute each text's cluster signatures, sampled words and character class proportions.

    These are returned as ``families``, ``nominees`` and ``shares``. Proportions are rounded to
    thousandths to limit their cardinality, which keeps the exact median's aggregation state small.
    """
    shares = transform(
        "classes", lambda n: F.round(1000 * try_divide(n, col("n_chars")))
    )
    df = _with_cluster_signatures(_with_char_class_counts(_with_word_stats(texts)))
    sampled_words = F.slice(
        "words", (col("n_words") / 2).cast("int") + 1, NOMINATED_WORDS_PER_DOCUMENT
    )
    df = df.withColumns({"nominees": sampled_words, "shares": shares})
    return df.select("lang", "digest", "n_words", "families", "nominees", "shares")


def _with_cluster_signatures(df: DataFrame) -> DataFrame:
    """Add each text's cluster signatures as ``families``.

    The ring points are sorted in with the shingle hashes so they can be located without a lambda.
    """

    def shingle_hash(first_hash: Column, start: Column) -> Column:
        next_hashes = (
            get("hashes", start + offset) for offset in range(1, SHINGLE_WORDS)
        )
        return xxhash64(first_hash, *next_hashes)

    def signature(index: int, point: Column) -> Column:
        start = array_position("with_points", point) - index
        return xxhash64(
            "lang", lit(index), F.slice("ring", start, HASHES_PER_SIGNATURE)
        )

    points = [lit(point).cast("bigint") for point in HASH_RING_POINTS]
    first_hashes = F.slice(
        "hashes", 1, greatest(size("hashes") - SHINGLE_WORDS + 1, lit(1))
    )
    shingles = sort_array(array_distinct(transform(first_hashes, shingle_hash)))
    ring_columns = {
        "ring": concat("shingles", F.slice("shingles", 1, HASHES_PER_SIGNATURE)),
        "with_points": sort_array(concat("shingles", array(*points))),
    }
    signatures = array(*(signature(index, point) for index, point in enumerate(points)))
    df = df.withColumn("shingles", shingles).withColumns(ring_columns)
    return df.withColumn("families", signatures).drop("shingles", *ring_columns)


def _compute_cluster_sizes(profiles: DataFrame) -> DataFrame:
    """Return the largest cluster ``size`` for each ``digest`` that has exact or near duplicates."""
    members = profiles.select("digest", explode("families").alias("family"))
    sizes = members.groupBy("family").agg(count("*").alias("size")).filter("size > 1")
    duplicates = prepare_lookup_join(sizes, "family")(members, "inner")
    return duplicates.groupBy("digest").agg(F.max("size").alias("size"))


def _aggregate_per_char_class(aggregate: Callable[[Column], Column]) -> Column:
    return array(*(aggregate(col("shares")[index]) for index in range(N_CHAR_CLASSES)))


def _select_candidate_words(
    profiles: DataFrame, weight: Column, languages: DataFrame, n: int
) -> DataFrame:
    """Return hashes of the top ``n`` sampled words as ``candidates``, for each of ``languages``."""
    sampled_words = profiles.select(
        "lang", weight.alias("votes"), explode("nominees").alias("word")
    )
    totals = sampled_words.groupBy("lang", "word").agg(F.sum("votes").alias("votes"))
    hashes = collect_list(xxhash64("word")).alias("candidates")
    return (
        _top_n_words_per_language(totals, n)
        .groupBy("lang")
        .agg(hashes)
        .join(languages, "lang", "semi")
    )


def _compute_exact_top_words(
    texts: DataFrame, sharing: Column, n: int, candidates: DataFrame
) -> DataFrame:
    """Return each language's exact ``top`` words, weighting each occurrence by ``VOTES / sharing``.

    Candidates are counted individually and all other words are aggregated into hash buckets, so a
    task shuffles a bounded number of partial sums per language instead of its whole vocabulary. A
    bucket's total is an upper bound for every word in it, so the top ``n`` candidates are exact if
    they outrank every bucket. Languages where they do not fall back to a full per-word count.
    """
    candidates = write_scratch_table(candidates, "word-candidates")
    if candidates.count() > MAX_BROADCAST_LANGUAGES:
        word_counts = _votes(texts, sharing, "word")
    else:
        word_hash = xxhash64("word")
        candidate_word = when(
            array_contains("candidates", word_hash), col("word")
        ).alias("word")
        bucket = pmod(word_hash, HASH_BUCKETS_PER_WORD * n).alias("pool")
        bucketed_counts = _votes(
            texts.join(broadcast(candidates), "lang"), sharing, candidate_word, bucket
        )
        bucketed_counts = write_scratch_table(
            _top_n_words_per_language(bucketed_counts.drop("pool"), n), "word-tally"
        )

        fallback_langs = broadcast(
            bucketed_counts.filter(isnull("word")).select("lang").distinct()
        )
        fallback_counts = _votes(
            texts.join(fallback_langs, "lang", "semi"), sharing, "word"
        )
        word_counts = (
            bucketed_counts.drop("place")
            .join(fallback_langs, "lang", "anti")
            .unionByName(fallback_counts)
        )
    top = sort_array(collect_list(struct("place", "word", "votes")))
    return (
        _top_n_words_per_language(word_counts, n).groupBy("lang").agg(top.alias("top"))
    )


def _votes(texts: DataFrame, sharing: Column, *keys: Column | str) -> DataFrame:
    """Sum word weights into ``votes``, grouped by language and ``keys`` derived from ``word``.

    Fractional parts are summed separately, because a word in a large cluster weighs less than 1.
    """
    scaled_weight = floor(VOTES * VOTES / sharing)
    return (
        texts.withColumns(
            {"whole": floor(scaled_weight / VOTES), "parts": scaled_weight % VOTES}
        )
        .withColumn("word", explode_outer("words"))
        .groupBy("lang", *keys)
        .agg((F.sum("whole") + floor(F.sum("parts") / VOTES)).alias("votes"))
        .filter("votes > 0")
    )


def _top_n_words_per_language(word_counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows per language by ``votes``. Hash buckets (null word) win ties."""
    return top_n_per_key(
        word_counts, ["lang"], [desc("votes"), asc_nulls_first("word")], n, "place"
    )


def _count_common_words(word_bins: int) -> Column:
    """Count occurrences of each of the language's ``common_words``, matching on 64-bit hashes.

    Each bin is a separate expression so that Spark can use codegen; a lambda would be interpreted.
    """
    word_hashes = (xxhash64(get("common_words", index)) for index in range(word_bins))
    counts = (
        col("n_words") - size(array_remove("hashes", word_hash))
        for word_hash in word_hashes
    )
    return F.slice(array(*counts), 1, array_size("common_words"))


def _total(values: Column) -> Column:
    return F.aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a histogram bin holding ``total`` minus the sum of the existing bins."""
    return array_append(counts.cast("array<double>"), total - _total(counts))


def _with_word_stats(df: DataFrame) -> DataFrame:
    """Add ``words``, their ``hashes``, ``n_words``, ``n_spaces`` and ``n_chars``."""
    df = df.withColumn("fields", split("text", f"[{ENUMERATED_WHITESPACE_CHARS}]"))
    derived_columns = {
        "hashes": transform("words", lambda word: xxhash64(word)),
        "n_words": size("words").cast("bigint"),
        "n_spaces": size("fields") - 1,
        "n_chars": length("text").cast("bigint"),
    }
    df = df.withColumn("words", array_remove("fields", ""))
    return df.withColumns(derived_columns).drop("fields")


def _with_char_class_counts(df: DataFrame) -> DataFrame:
    """Add ``classes``. Only the first regex scans the full text; the others scan the remainder."""
    remainder = regexp_replace(
        "text", f"[{ascii_lowercase}{ENUMERATED_WHITESPACE_CHARS}]+", ""
    )
    df = df.withColumn("marked", regexp_replace(remainder, f"[{LOWERCASE_CHARS}]+", ""))
    n_lowercase = col("n_chars") - col("n_spaces") - length("marked")
    class_counts = array(
        n_lowercase,
        "n_spaces",
        *map(_count_chars, (UPPERCASE_CHARS, DIGIT_CHARS, PUNCTUATION_CHARS)),
    )
    df = df.withColumn("classes", class_counts)
    return df.withColumn(
        "classes", _append_remainder_bin(col("classes"), col("n_chars"))
    )


def _count_chars(characters: str) -> Column:
    return length(regexp_replace("marked", f"[^{characters}]+", "")).cast("bigint")


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting each text's word trigrams so that duplicates are adjacent.

    Trigrams are first sorted as integers, with a hash in the high bits and the start index in the
    low bits. The few with a duplicate hash are then sorted by their text, so the count is exact.
    """

    def encode_trigram(first_hash: Column, start: Column) -> Column:
        trigram_hash = xxhash64(
            first_hash, get("hashes", start + 1), get("hashes", start + 2)
        )
        return shiftleft(trigram_hash, 32).bitwiseOR(start)

    def find_duplicates(sorted_array: str, key: Callable[[Column], Column]) -> Column:
        def equals_neighbour(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_array, index + offset)) for offset in (-1, 1)
            )
            return (key(element) == prev_key) | (key(element) == next_key)

        return F.filter(sorted_array, equals_neighbour)

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        words = (get("words", start + offset) for offset in range(3))
        return struct(concat_ws(" ", *words).alias("text"), start.alias("start"))

    first_hashes = F.slice("hashes", 1, greatest(size("hashes") - 2, lit(0)))
    codes = transform(first_hashes, encode_trigram)
    candidates = transform(
        find_duplicates("numbers", lambda code: shiftright(code, 32)), decode_trigram
    )
    repeat_starts = find_duplicates("suspects", lambda trigram: trigram["text"])[
        "start"
    ]
    covered = array_distinct(
        flatten(transform(repeat_starts, lambda start: sequence(start, start + 2)))
    )
    return (
        df.withColumn("numbers", sort_array(codes))
        .withColumn("suspects", sort_array(candidates))
        .withColumn("n_repeat_words", size(covered).cast("bigint"))
        .drop("numbers", "suspects")
    )
