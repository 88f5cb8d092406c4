"""What the learned operators get right on rows that they did not learn from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.jobs import language_id_job
from shelfwatch.llm.ngram_model import fold
from shelfwatch.llm.quality import fit_quality_model, judge_quality
from shelfwatch.sources.raw import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_language(spark, tables):
    docs = read_table(spark, tables, "documents").where(F.col("lang").isNotNull() & (F.length("text") >= 40))
    judged = language_id_job(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.9


def test_quality(spark, tables):
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels").where("quality is not null")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality_model(docs, labels.where(~held_out))
    judged = judge_quality(docs, model).where(held_out).select("doc_id", "kept").join(labels, "doc_id")
    kept = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    assert kept[0] <= 0.1 and kept[1] >= 0.9
