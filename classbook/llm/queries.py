"""Corpus jobs with production parameters over a folder of tables: documents, labels, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from classbook.llm.embedding_links import link_vectors
from classbook.llm.exact_copies import find_copies
from classbook.llm.license_scan import scan_licenses
from classbook.llm.line_dedup import line_report
from classbook.llm.mixing import mix_sources
from classbook.llm.packing import pack_documents
from classbook.llm.quality_rules import fit_quality_trees, quality_report
from classbook.llm.resampling import resample_documents, target_documents
from classbook.llm.secret_scan import secret_report
from classbook.llm.sharding import shuffle_into_shards
from classbook.llm.shingle_join import join_similar_documents
from classbook.llm.target_sampling import sample_like_target

SHARDS = 24
#: No source's documents are used more often than this, relative to the least used source.
MOST_REPEATS = 1.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's statistics and whether the quality rules keep it."""
    docs = table(spark, tables_dir, "documents")
    return quality_report(docs, fit_quality_trees(docs, table(spark, tables_dir, "labels")))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near duplicates within its label: how many, their group, and whether it stays."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(table(spark, tables_dir, "documents")).drop("ids")


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight against good labelled text, and whether it is drawn into the training set."""
    target, share = target_documents(table(spark, tables_dir, "labels"))
    return resample_documents(table(spark, tables_dir, "documents"), target, share)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shingle count and its group of near duplicates."""
    return join_similar_documents(table(spark, tables_dir, "documents")).drop("text_key")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines that repeat an earlier line of the corpus, with few edits or none."""
    return line_report(table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a random order, with the size and checksum of the text that went there."""
    record = F.col("record")
    return shuffle_into_shards(table(spark, tables_dir, "documents"), SHARDS).select(
        record["doc_id"].alias("doc_id"), (F.coalesce(F.octet_length(record["text"]), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(record["text"], F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each use of each document in the mixture of sources."""
    mixed = mix_sources(table(spark, tables_dir, "documents"), most_repeats=MOST_REPEATS)
    return mixed.select("record.doc_id", "record.source", "pass", "place")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts by kind, and all spans."""
    return secret_report(table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return find_copies(table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight against the benchmark's texts, and its rank among the tenth that is drawn."""
    return sample_like_target(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=10, seed=2024)
