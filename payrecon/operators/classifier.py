"""A multinomial naive-Bayes category for payment rows the catalog does not cover.

Training rows are the payments report rows that received a category; their
cleaned descriptions are split into word tokens.  Training is three
aggregations: token counts per category, token totals per category and rows per
category.  Prediction joins each row's tokens to the (token, category) counts
and sums log-probabilities per (row, category); only categories that share a
token with the row are scored, and a row with no known token gets the most
frequent category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.session import cut_lineage

TOKEN = r"[^\p{L}\p{N}]+"
COMMON_WORDS = 1000
TASK_ROWS = 1_000_000


def _tokens(rows: DataFrame, key: list[str]) -> DataFrame:
    words = F.split(F.col("Descripcion"), TOKEN)
    return rows.select(*key, F.explode(words).alias("token")).where(F.length("token") > 0)


def train_category_model(labeled: DataFrame) -> dict[str, DataFrame]:
    """Token counts, category sizes and priors from rows with Descripcion and Categoria."""
    labeled = labeled.where(F.col("Categoria").isNotNull())
    toks = _tokens(labeled, ["Categoria"])
    counts = cut_lineage(toks.groupBy("token", "Categoria").agg(F.count(F.lit(1)).alias("n_tc")), "token-counts")
    vocab = counts.select("token").distinct().count()
    sizes = counts.groupBy("Categoria").agg(F.sum("n_tc").alias("n_c"))
    priors = labeled.groupBy("Categoria").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = priors.agg(F.sum("docs")).first()[0] or 0
    cats = priors.join(sizes, "Categoria", "left").select(
        "Categoria",
        (F.log(F.col("docs")) - F.log(F.lit(total_docs))).alias("log_prior"),
        F.log(F.coalesce(F.col("n_c"), F.lit(0)) + F.lit(vocab)).alias("log_norm"),
        "docs",
    )
    return {"counts": counts, "categories": cats}


def _shared_words(toks: DataFrame, model: dict[str, DataFrame], key: list[str]) -> DataFrame:
    """Every category that knows a token, with the token's weight there: ``key``, Categoria, _hit.

    A word that nearly every row has would bring all rows into one task.  Words that
    make up a thousandth of all tokens, so a thousand words at most, are therefore
    looked up where their rows are.  The result is dealt by row into partitions of
    bounded size, whatever the number of rows and categories.
    """
    words = cut_lineage(toks.groupBy("token").agg(F.count(F.lit(1)).alias("_n")), "token-totals")
    total = words.agg(F.sum("_n")).first()[0] or 0
    common = words.where(F.col("_n") * COMMON_WORDS >= total).select("token")
    counts = model["counts"]
    known = counts.join(F.broadcast(common), "token", "left_semi")
    rare = toks.join(F.broadcast(common), "token", "left_anti").join(counts, "token")
    pairs = toks.join(F.broadcast(known), "token").unionByName(rare)
    parts = 1 + total * model["categories"].count() // TASK_ROWS
    return pairs.select(*key, "Categoria", F.log(F.col("n_tc") + 1).alias("_hit")).repartition(parts, *key)


def predict_category(model: dict[str, DataFrame], rows: DataFrame, key: list[str]) -> DataFrame:
    """Most likely category per row: ``key`` columns, CategoriaPredicha, Puntaje."""
    toks = _tokens(rows, key)
    length = toks.groupBy(*key).agg(F.count(F.lit(1)).alias("_len"))
    shared = _shared_words(toks, model, key).groupBy(*key, "Categoria").agg(F.sum("_hit").alias("_hits"))
    scored = (
        shared.join(length, key)
        .join(model["categories"], "Categoria")
        .withColumn(
            "Puntaje", F.col("log_prior") + F.col("_hits") - F.col("_len") * F.col("log_norm")
        )
    )
    best = scored.withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy(*key).orderBy(F.col("Puntaje").desc(), F.col("Categoria"))
        ),
    ).where(F.col("_r") == 1)
    top = model["categories"].orderBy(F.col("docs").desc(), F.col("Categoria")).first()
    fallback = top["Categoria"] if top else None
    out = rows.select(*key).join(best.select(*key, "Categoria", "Puntaje"), key, "left")
    return out.select(
        *key,
        F.coalesce(F.col("Categoria"), F.lit(fallback)).alias("CategoriaPredicha"),
        "Puntaje",
    )
