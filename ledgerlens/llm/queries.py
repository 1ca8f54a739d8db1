"""Queries over the text tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds ``documents``,
``pages`` and ``labels`` as Parquet tables, and returns one row for each
document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, license_scan, main_text, packing, piece_bpe, quality_classifier,
                            quality_rules, repeated_passages, simhash, source_divergence, web_archives)
from ledgerlens.session import fresh_workspace
from ledgerlens.sources.tables import table_path

#: A document counts as good from this score on.
GOOD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    tokens = byte_bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = _read(spark, root, "documents").select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Count and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    pieces = piece_bpe.round_trip(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    both = _read(spark, root, "documents").select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.divergence(_read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, root, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.select("*", F.char_length("text").cast("long").alias("n_chars"))


def is_held_out() -> Column:
    """A fifth of the documents by a checksum of their ids; their labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, root: str) -> quality_classifier.Model:
    """The classifier fitted to labelled documents that are not held out."""
    return quality_classifier.train(_read(spark, root, "documents"), _read(spark, root, "labels").where(~is_held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    model = quality_model(spark, root)
    scored = _read(spark, root, "documents").select(
        "doc_id", is_held_out().alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _read(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return license_scan.scan(docs).withColumnRenamed("id", "doc_id")


def rule_limits(spark: SparkSession, root: str) -> quality_rules.Limits:
    """Compression limits fitted to good documents that are not held out."""
    return quality_rules.learn_limits(_read(spark, root, "documents"), _read(spark, root, "labels").where(~is_held_out()))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    verdict = quality_rules.verdict(F.col("text"), rule_limits(spark, root))
    verdicts = _read(spark, root, "documents").select("doc_id", verdict.alias("verdict"))
    return verdicts.select("doc_id", "verdict.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    docs = _read(spark, root, "documents").select(
        F.col("doc_id").alias("id"), simhash.fingerprint(F.col("text"), shingle=4).alias("fingerprint"))
    return simhash.near_duplicates(docs, distance=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and read the records back."""
    pages = _read(spark, root, "pages").select(F.col("page_id").alias("id"), "url",
                                               F.col("html").cast("binary").alias("payload"))
    archives = web_archives.write_archives(pages, fresh_workspace(spark, "archives"), date="2026-01-21T00:00:00Z")
    return web_archives.read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")).withColumnRenamed(
        "id", "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and a digest of the rest."""
    return repeated_passages.remove_repeats(_read(spark, root, "documents")).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
