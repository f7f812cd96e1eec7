"""Run the corpus operators with default settings on the full tables in a data directory.

These queries return compact rows for auditing, with checksums in place of long texts and token ids.
Call the operators directly to get the texts, files and sequences themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from duewatch.llm.documents import read_corpus_table
from duewatch.llm.embedding_dedup import cluster_embeddings
from duewatch.llm.html_extraction import extract_text
from duewatch.llm.importance import fit_importance_model, resample
from duewatch.llm.mixing import plan_mix
from duewatch.llm.packing import pack_documents
from duewatch.llm.quality_rules import assess_quality
from duewatch.llm.simhash import cluster_by_simhash
from duewatch.llm.substring_dedup import remove_repeated_passages
from duewatch.llm.token_shards import write_token_shards
from duewatch.workspace import join_path, create_scratch_dir

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when 100-byte substrings are kept only at first occurrence."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_shard_contents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents as token shards and return each document's location and checksum."""
    path = path or join_path(create_scratch_dir(spark, "token-shards"), "shards")
    shards = write_token_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine similarity of 0.98."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and ``kept`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    return assess_quality(documents).drop("lang", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The target set is the documents labelled high quality and not toxic. The sampling fraction is
    the proportion of labelled documents that are high quality, or 1 if there are no labels.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_importance_model(
        documents, labels.filter("quality = 1 AND NOT toxic <=> 1")
    )
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return resample(documents, model, round(sample_fraction * documents.count())).drop(
        "key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).manifest()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and cluster at Hamming distance 2."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id", "kept")
