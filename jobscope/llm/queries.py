"""The operators of this package applied to whole input tables.

Each function takes the session and an input folder that holds ``documents``, ``pages``
and ``benchmark`` as Parquet tables, and returns its complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (collocations, decontaminate, license_scan, main_text, ngram_lm, packing, quality_rules, simhash,
                          suffix_dedup, url_filter, warc)
from jobscope.sources.inputs import read_input
from jobscope.sources.store import materialize

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document: where they stand, their labels and a match score."""
    found = license_scan.scan_licenses(read_input(spark, folder, "documents"))
    return found.select("doc_id", *[f"license.{c}" for c in (
        "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")])


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    pages = read_input(spark, folder, "pages")
    target = warc.archive_folder(pages)
    return warc.read_archives(warc.write_archives(pages, target), target, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of training sequences that hold all documents, with a checksum of their ids."""
    pieces = packing.pack(read_input(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text.main_text(read_input(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def measure_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes that repeat earlier ones, and a checksum of the rest."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.with_repeats_removed(docs, digest_only=True).withColumnRenamed("kept", "kept_sha256")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = ngram_lm.fold(F.col("doc_id")) == 0
    words, ranges = ngram_lm.learn_words(docs.where(~held_out))
    numbered = materialize(ngram_lm.number_words(docs, words), "numbered-texts")
    model = ngram_lm.learn_pairs(numbered.where(~held_out), words, ranges)
    return ngram_lm.score_numbered(numbered, model).select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "lm.base_score", "lm.score")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the quality rules per document."""
    return quality_rules.with_quality(read_input(spark, folder, "documents")).select("doc_id", "quality.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.with_components(read_input(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict for every page's url."""
    return url_filter.judge_urls(read_input(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontaminate.leaked_passages(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two or three words in every language."""
    return collocations.collocations(read_input(spark, folder, "documents"))
