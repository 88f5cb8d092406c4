"""One entry point per corpus operator: reads a data folder's tables and returns the whole result.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.byte_bpe import read_ranks, round_trip_digests
from shelfwatch.llm.decontaminate import find_contamination
from shelfwatch.llm.html_blocks import extract_main_text, fit_block_labeller
from shelfwatch.llm.language_id import identify_language, learn_dictionaries
from shelfwatch.llm.license_scan import scan_licenses
from shelfwatch.llm.line_dedup import drop_repeated_lines
from shelfwatch.llm.near_dedup import group_near_duplicates
from shelfwatch.llm.ngram_model import fold
from shelfwatch.llm.quality import fit_quality_model, judge_quality
from shelfwatch.llm.ranked_search import rank_documents
from shelfwatch.llm.source_audit import audit_sources
from shelfwatch.llm.substring_dedup import remove_repeated_passages
from shelfwatch.llm.surrogates import replace_personal_data
from shelfwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfwatch.sources.raw import read_table


def decontaminate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return find_contamination(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark")).drop("spans")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), read_ranks())


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one fold of three is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    return (score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; one fold of four is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    return (identify_language(docs, learn_dictionaries(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident"))


def near_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by four-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def surrogate_key() -> str:
    """The secret key of surrogates, from the environment variable SURROGATE_KEY; without it, a new one for each run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def surrogates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), surrogate_key())


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without passages of earlier documents, as a digest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without lines of earlier documents, as a digest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
