"""Corpus jobs: each reads the tables under ``root`` and returns its operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.contamination import find_benchmark_items
from pedalytics.llm.main_text import extract_main_text
from pedalytics.llm.near_duplicates import near_duplicates
from pedalytics.llm.packing import pack
from pedalytics.llm.quality import judge_quality
from pedalytics.llm.repeated_text import remove_repeated_text
from pedalytics.llm.similar_vectors import similar_vectors
from pedalytics.llm.token_files import read_token_files, write_token_files
from pedalytics.llm.tokens import default_tokenizer
from pedalytics.llm.toxicity import score_toxicity
from pedalytics.llm.url_filter import BLOCKED_WORDS, hosts_with_words, judge_urls, url_parts
from pedalytics.llm.warc import archived_pages, read_archives, write_archives


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def find_benchmark_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand inside documents."""
    return find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's token ids in training sequences."""
    return pack(_table(spark, root, "documents"), default_tokenizer())


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read every document back."""
    return read_token_files(write_token_files(_table(spark, root, "documents"), default_tokenizer()))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, probability of good quality and verdict of every document."""
    return judge_quality(_table(spark, root, "documents"))


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url, with hosts blocked whose name carries an unwanted word."""
    pages = _table(spark, root, "pages")
    return judge_urls(pages, hosts_with_words(pages.select(url_parts(F.col("url"))[0].alias("host")), BLOCKED_WORDS))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read every capture back."""
    return archived_pages(read_archives(spark, write_archives(_table(spark, root, "pages"))))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """What was removed from every document as repeated, and a checksum of the rest."""
    return (remove_repeated_text(_table(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(_table(spark, root, "pages"))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return similar_vectors(_table(spark, root, "embeddings"))
