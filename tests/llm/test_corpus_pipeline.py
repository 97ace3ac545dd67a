"""Stages of the corpus pipeline on small rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_wrong_languages_are_corrected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang is not null and n_chars > 200")
    # Labels made wrong for the test: every 40th document gets another document's language.
    other = F.when(F.col("lang") == "en", "de").otherwise("en")
    wrong = F.col("doc_id") % 40 == 0
    given = docs.withColumn("lang", F.when(wrong, other).otherwise(F.col("lang")))
    found = corpus_pipeline.identify_language(spark, given, "").select("doc_id", F.col("lang").alias("found"))
    right = docs.where(wrong).join(found, "doc_id").agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0]
    assert right > 0.9


def test_one_copy_stays_whatever_the_ids(spark):
    # Made-up texts: repeated rows, null ids, and one id with two texts.
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, a), (2, c)]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, row_key string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"], r["row_key"]) for r in kept) == [(a, 1, "own"), (b, None, "own"), (c, 2, "own")]
