"""Prepare a text corpus for training: from raw documents to token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import bpe, decontamination, langid, ngram_join, pii
from payrecon.session import cut_lineage, scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language, and write to ``lang`` the language found in the others.

    The given labels teach the network, which then corrects the wrong ones; where there
    are none at all, ``lang`` stays null.
    """
    model = langid.train_language_model(docs)
    texts = docs.where(langid.has_language(F.col("text")))
    return texts.withColumn("lang", langid.predicted_language(F.col("text"), model)["lang"]) if model else texts


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar documents, that with the smallest id.

    Rows are told apart by a key of their own, as ids may be null or repeated.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = ngram_join.jaccard_components(rows, id_col=key).join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key))[key]
    return rows.join(groups.groupBy("component_id").agg(first.alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited; rows with a null id stay."""
    leaks = decontamination.benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring ``n_chars`` up to date."""
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, text, ids, n_tokens): token ids, and the text that they decode to."""
    model = bpe.read_tokenizer(None, "byte_bpe_50k.json")
    return bpe.round_trip(docs, model).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_folder(spark, f"corpus-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
