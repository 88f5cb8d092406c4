"""From raw documents to tokens for language-model training, in five stages.

Each stage takes (spark, docs, data_dir), works on every document that the one
before kept, and returns a frame. ``run`` stores each stage's result as Parquet
under the session's checkpoint folder and hands it to the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.byte_bpe import encode_texts, read_ranks
from shelfwatch.llm.decontaminate import find_contamination
from shelfwatch.llm.jobs import surrogate_key
from shelfwatch.llm.near_dedup import group_near_duplicates
from shelfwatch.llm.quality import fit_quality_model, keep_good_texts
from shelfwatch.llm.surrogates import replace_personal_data
from shelfwatch.session import fresh_dir
from shelfwatch.sources.raw import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the classifier reject."""
    return keep_good_texts(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates, and count the characters anew."""
    return replace_personal_data(docs, surrogate_key()).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text: its token ids, and the byte at which each token ends."""
    return encode_texts(docs, read_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the tokens."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
