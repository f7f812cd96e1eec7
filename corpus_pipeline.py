"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the document schema. Each result is materialised to shared storage before the next stage
reads it, so executor loss requires recomputing at most part of one stage.

All stages process long texts without truncation, break ties by document order and return empty
output for empty input. Extra columns of any name pass through unchanged until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from duewatch.llm.documents import read_corpus_table
from duewatch.llm.mixing import mix_sources
from duewatch.llm.packing import pack_documents
from duewatch.llm.quality_rules import drop_low_quality
from duewatch.llm.queries import SOURCE_WEIGHTS
from duewatch.llm.simhash import drop_near_duplicates
from duewatch.llm.substring_dedup import remove_repeated_passages
from duewatch.workspace import write_scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical of their language.

    Null and empty texts are dropped. A null id, language or source is allowed, and duplicate rows
    get the same result.
    """
    return drop_low_quality(docs)


def drop_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates.

    Duplicate rows collapse to one, texts with no words form one cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed. Null or empty input texts are kept as empty strings, null ids sort
    last, and duplicate rows are not deduplicated against each other.
    """
    passthrough = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    updates = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    columns = (
        updates.get(name, col("others")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.filter("text != '' OR n_bytes = 0").select(*columns)


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows keep their id.

    Texts with no words are dropped, null is a separate source, and duplicate rows each count.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign every chunk to a 2048-token sequence.

    Every row is packed under its id, even a null or duplicate one. A null or empty text produces
    a single end-of-document token.
    """
    return pack_documents(docs).manifest()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_duplicate_documents),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("source_mixing", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
