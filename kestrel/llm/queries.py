"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (compression_quality, contamination, credentials, disclosure, license_rules, line_dedup,
                         packing, sampled_pieces, shingle_join, vector_codes, warc)
from kestrel.llm.spans import joined
from kestrel.llm.tables import read
from kestrel.session import run_folder


def _digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts, a hash of the base spans and all spans as text."""
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in kinds),
                        F.sha2(F.expr(joined("base_spans")), 256).alias("base_sha256"),
                        F.expr(joined("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document, with the words nearby that disclose it."""
    return _digest(disclosure.find_private_spans(read(spark, tables_dir, "documents")), disclosure.BASE_KINDS)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document, with linked parts of credentials."""
    return _digest(credentials.find_secrets(read(spark, tables_dir, "documents")), credentials.BASE_KINDS)


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences recognised in each document."""
    return license_rules.find_licences(read(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated web archives and list the records read back."""
    folder = run_folder(spark, "page-archives")
    warc.write_archives(warc.resolve_revisits(read(spark, tables_dir, "pages")), folder)
    return warc.with_original_payloads(warc.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


#: Documents scored at least this are kept.
QUALITY_THRESHOLD = 0.3


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document."""
    documents = read(spark, tables_dir, "documents")
    model = compression_quality.fit_quality(documents, read(spark, tables_dir, "labels"))
    return (documents.select("doc_id", F.coalesce(compression_quality.held_out(), F.lit(False)).alias("held_out"),
                             compression_quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with repeated lines, the places of those that go."""
    return line_dedup.repeated_lines(read(spark, tables_dir, "documents")).drop("text_key")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_codes.link_vectors(read(spark, tables_dir, "embeddings"), threshold=0.93)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return contamination.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.85 or more over four-word shingles."""
    return shingle_join.link_documents(read(spark, tables_dir, "documents"), percent=85, size=4)


def sampled_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each document."""
    return sampled_pieces.encode_documents(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document stand in sequences of 1024."""
    pieces = packing.encode_pieces(read(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces.drop("ids"))
