"""Small test corpora and reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from duewatch.llm.tokenization import resolve_tokenizer_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und zu den von".split(),
}
SYLLABLES = "ba be di do fu ga ki lo ma ne or pi ra se ti un vo wa".split()
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "key row digest spans cut words marked size copies count kept rank node _salt".split()


def generate_text(seed: object, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words mixed with the stop words of ``lang``."""
    rng = random.Random(f"{seed}")
    words = [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    return make_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and ids."""
    return [
        (1, generate_text(1), "en", "web"),
        (1, generate_text(1), "en", "web"),
        (2, generate_text(2), "en", "web"),
        (2, generate_text("other"), "en", "news"),
        (3, None, "en", "web"),
        (4, "", None, "news"),
        (5, " \t\n", "en", None),
        (6, generate_text(6, 30_000), "en", "books"),
        (-7, "Ünï çödé 漢字 <|endoftext|> é a\xa0b 😀 " + "x" * 300, "zz", "news"),
        (None, generate_text("unnamed"), "en", None),
        (None, None, None, None),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' columns, plus one with a dotted name."""
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Return the token ids of ``text``, computed directly with the tokenizers library."""
    return _load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(path: str | None) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(path)))


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its component, using union by size."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            [components.setdefault(a, {a}), components.setdefault(b, {b})], key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
