"""One record per real branch, from a master that lists branches more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.text import normalize_key
from payrecon.operators.branches import ACTIVE
from payrecon.operators.components import connected_components


def merge_branch_master(branches: DataFrame) -> DataFrame:
    """Columns: IdSuc, IdSucs, Nombres, Alias, Segmentos, Activa, Filas; one row per branch.

    Master rows belong together when they share an id, a name or a platform alias, and so
    do rows that a chain of such rows links, however long.  Names and aliases are compared
    without outer spaces and case; missing or blank ones link nothing.  A branch's IdSuc
    is the smallest id among its active rows, or among all of them when none is active.
    Rows without id, name and alias make one record.
    """
    texts = [F.concat(F.lit(mark), F.nullif(normalize_key(col), F.lit(""))) for mark, col in (("S", "Sucursal"), ("U", "Uber"))]
    marks = F.array_compact(F.array(F.concat(F.lit("I"), F.col("IdSuc").cast("string")), *texts))
    rows = branches.withColumn("_marks", marks).withColumn("_mark", F.coalesce(F.get("_marks", F.lit(0)), F.lit("")))
    parts = connected_components(rows.select("_mark", F.explode("_marks").alias("_other")), "_mark", "_other")
    active = F.coalesce(F.col("Estatus") == ACTIVE, F.lit(False))
    texts_of = lambda col: F.array_sort(F.collect_set(col))
    return (
        rows.join(parts, F.col("_mark") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "_mark").alias("_branch"))
        .agg(
            F.coalesce(F.min(F.when(active, F.col("IdSuc"))), F.min("IdSuc")).alias("IdSuc"),
            texts_of("IdSuc").alias("IdSucs"),
            texts_of("Sucursal").alias("Nombres"),
            texts_of("Uber").alias("Alias"),
            texts_of("Segmento").alias("Segmentos"),
            F.max(active).alias("Activa"),
            F.count("*").alias("Filas"),
        )
        .drop("_branch")
    )
