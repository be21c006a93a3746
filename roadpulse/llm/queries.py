"""The training-data jobs over a folder of tables (``documents``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (contamination, filteraudit, language, lexical, licenses, mixing, neardup, quality, repeats,
                           sharding, tokenfiles, webarchive, wordmodel)
from roadpulse.session import prepare, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the word model."""
    return wordmodel.score_documents(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements inside documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of documents in a mixture that raises small sources."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of what is left of every document without passages of
    earlier ones."""
    kept = F.coalesce("kept", F.lit("").cast("binary"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", (F.length(kept) + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the files."""
    return tokenfiles.tokenized_documents(table(spark, folder, "documents"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from each source, in every order of the filters."""
    return filteraudit.audit_filters(filteraudit.failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, read back from its archive."""
    archive = run_folder(spark, "web-archive")
    webarchive.write_archive(table(spark, folder, "pages"), archive)
    page = [F.regexp_extract(c, r"-?\d+", 0).try_cast("long") for c in ("record_id", "refers_to")]
    return webarchive.read_archive(spark, archive, payloads=False).where("last").select(
        page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fit each benchmark item best by their words."""
    return lexical.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
