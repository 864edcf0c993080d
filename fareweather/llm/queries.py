"""Queries that run each text operator on a full table in a data folder, with production settings."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fareweather.llm import quality, secret_scan, toxicity, warc
from fareweather.llm.corpus import read_table
from fareweather.llm.decontamination import flag_contamination
from fareweather.llm.licenses import scan_licenses
from fareweather.llm.packing import pack_documents
from fareweather.llm.simhash import find_near_duplicate_groups
from fareweather.llm.substring_dedup import remove_duplicate_substrings
from fareweather.sources.scratch import create_scratch_folder


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document, and the most restrictive one."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labels and score each document's expected severity, from 0 (harmless) to 3."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    training = toxicity.derive_severity_grades(toxicity.training_set(docs, labels))
    return toxicity.score_severity(docs, toxicity.fit_severity_model(training))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page's record."""
    folder = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc.summarize_page_records(warc.read_archives(spark, folder)).drop(
        "payload"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the base secret kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each packed piece's document and sequence offsets, with a checksum of its ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *extra_columns,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that follow the corpus's source mixture."""
    return piece_digests(pack_documents(read_table(spark, sf_dir, "documents")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics and flags for failing a base rule or passing all rules."""
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_table(spark, sf_dir, "documents"), reported=reported
    )
    base_failed = reduce(
        operator.or_, (rule.rejects(col) for rule in quality.BASE_RULES)
    )
    return evaluated.select(
        "doc_id", *reported, base_failed.alias("base_failed"), "kept"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the best match for each."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)
