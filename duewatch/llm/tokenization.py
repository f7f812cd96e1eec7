"""Text tokenisation on executors, using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duewatch.llm.arrays import get_bytes_and_offsets
from duewatch.llm.documents import text_or_empty

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_TOKENIZER_BYTES = 64 << 20
# Texts are sent to Python and encoded in slices of about this size, which bounds task memory.
SLICE_BYTES = 4 << 20
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)
}
MAX_CACHE_BYTES = 32 << 20
CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
TEXTS_PER_CALL = 256
# Used to check that a tokenizer ignores whitespace and splits words from trailing punctuation.
PROBE_TEXT = " It's  4.5\tcafés,\r\n\n(über)\x0b-\x0cDone! Wait... dogs' "


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return the given tokenizer path, or the default tokenizer in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def get_tokenizer_version(path: str | None = None) -> str:
    """Return the file stem plus a content hash, so that editing the file changes the version."""
    file = resolve_tokenizer_path(path)
    return f"{file.stem}@{hashlib.sha256(file.read_bytes()).hexdigest()[:12]}"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(text_or_empty()).alias("text")


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer loaded once on the driver and broadcast, so executors do not need its file."""

    _state: Broadcast = field(repr=False)
    vocabulary_size: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BroadcastTokenizer:
        """Load and broadcast a tokenizer, with truncation and padding disabled."""
        file = resolve_tokenizer_path(path)
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large to send to every executor")
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordCache.if_exact(tokenizer)
        # Each Python worker keeps its own copy of a broadcast, so the cache persists across tasks.
        # Broadcast its fields as a dict, because a broadcast cannot carry this package's classes.
        state = spark.sparkContext.broadcast(
            vars(cache) if cache else {"tokenizer": tokenizer}
        )
        return cls(state, tokenizer.get_vocab_size(), cache is not None)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets, appending ``end_id`` to each text if given."""
        state = self._state.value
        if self.by_word:
            cache = _WordCache(**state)
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            data, offsets = get_bytes_and_offsets(
                cache.encode(dict_array.dictionary).take(dict_array.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            encoded = _encode_texts(state["tokenizer"], texts.to_pylist())
            data, offsets = get_bytes_and_offsets(pa.array(encoded, pa.large_binary()))
        ids, offsets = data.view(np.uint32), offsets // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class _WordCache:
    """A per-word token id cache for tokenizers that drop whitespace and use an end-of-word suffix.

    Such tokenizers encode each word independently, so only cache misses need encoding, which is
    many times faster. Frequent words are seen early, so a full cache stops growing without eviction.
    """

    tokenizer: Tokenizer
    ends_word: np.ndarray
    known: list[pa.RecordBatch] = field(default_factory=list)

    @classmethod
    def if_exact(cls, tokenizer: Tokenizer) -> _WordCache | None:
        """Return a cache for the tokenizer, or None if a word's ids might depend on its context."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        if not suffix or any(
            byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
        ):
            return None
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            token[0].isalpha() or token.split() != [token] for token in added_tokens
        ):
            return None
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        cache = cls(tokenizer, ends_word)
        per_word_ids = b"".join(cache.encode(pa.array(PROBE_TEXT.split())).to_pylist())
        return (
            cache if [per_word_ids] == _encode_texts(tokenizer, [PROBE_TEXT]) else None
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed uint32 bytes. The words must be distinct."""
        words = words.cast(pa.string())
        cached = pa.Table.from_batches(self.known, CACHE_SCHEMA)
        word_idx = pc.index_in(cached["word"], value_set=words)
        id_chunks = cached["ids"].filter(word_idx.is_valid()).chunks
        take_idx = np.full(len(words), -1)
        take_idx[word_idx.drop_null().to_numpy()] = np.arange(
            n_hits := sum(map(len, id_chunks))
        )

        if (miss_idx := np.flatnonzero(take_idx < 0)).size:
            new_words = words.take(miss_idx).to_numpy(zero_copy_only=False).tolist()
            ids = list(map(self._learn(new_words).get, new_words))
            new_entries = pa.record_batch([new_words, ids], schema=CACHE_SCHEMA)
            if cached.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES:
                self.known.append(new_entries)
            take_idx[miss_idx] = n_hits + np.arange(len(miss_idx))
            id_chunks.append(new_entries["ids"])
        return pa.concat_arrays(id_chunks).take(take_idx)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode uncached words, handling a Latin word and its trailing punctuation separately."""
        alphabetic, punctuated, others = [], {}, []
        for word in words:
            if word.isalpha():
                alphabetic.append(word)
            elif (stem := word.rstrip(string.punctuation)).isalpha() and stem[
                -1
            ] <= "ÿ":
                punctuated[word] = stem, word[len(stem) :]
            else:
                others.append(word)
        ids_by_word = dict(zip(others, _encode_texts(self.tokenizer, others)))
        for start in range(0, len(alphabetic), TEXTS_PER_CALL):
            batch = alphabetic[start : start + TEXTS_PER_CALL]
            ids_by_word.update(zip(batch, self._encode_together(batch)))
        if parts := list(
            {part for pair in punctuated.values() for part in pair} - ids_by_word.keys()
        ):
            ids_by_word.update(
                zip(parts, self.encode(pa.array(parts)).to_numpy(zero_copy_only=False))
            )
        ids_by_word.update(
            (word, ids_by_word[stem] + ids_by_word[suffix])
            for word, (stem, suffix) in punctuated.items()
        )
        return ids_by_word

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words as a single text, which halves the cost, and split at end-of-word tokens.

        Falls back to encoding them separately unless there is one end-of-word token per word.
        """
        (ids,) = _encode_texts(self.tokenizer, [" ".join(words)])
        end_offsets = 4 * (
            np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 1
        )
        if len(end_offsets) != len(words):
            return _encode_texts(self.tokenizer, words)
        return [ids[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])]


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Encode each text as packed uint32 ids, on one thread since Spark already uses every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        texts[start : start + TEXTS_PER_CALL]
        for start in range(0, len(texts), TEXTS_PER_CALL)
    )
    return [
        array("I", encoding.ids).tobytes()
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
