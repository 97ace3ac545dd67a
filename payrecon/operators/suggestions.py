"""Closest active branch for each raw branch name that resolved to none.

Exact nearest by Levenshtein distance, in steps that each take on what the one before left:

1. names and branch texts (master name and alias) are normalised: accents removed, case
   folded, runs of white space made one space and trimmed; equal texts are joined;
2. a text within ``NEAR`` edits of a name keeps at least one of its ``NEAR`` + 1 equal
   segments unchanged, shifted by ``NEAR`` places at most, so an equi-join on segments
   finds every such text;
3. the few names like no branch are compared with all texts whose length is close enough
   to be nearer than the best of one text per length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.text import fold_accents_case
from payrecon.operators.branches import active_branches
from payrecon.session import cut_lineage


def normalize_name(c) -> F.Column:
    return F.trim(F.regexp_replace(fold_accents_case(c), r"(?U)\s+", " "))


NEAR = 3


def _segments(texts: DataFrame) -> DataFrame:
    """The ``NEAR`` + 1 segments of each text: its length, the segment's number and letters."""
    length, parts = F.length("_b"), NEAR + 1
    cut = lambda i: F.floor(length * i / parts).cast("int")
    rows = [F.struct(F.lit(i).alias("_i"), F.substring("_b", cut(i) + 1, cut(i + 1) - cut(i)).alias("_s")) for i in range(parts)]
    return texts.select("*", length.alias("_lb"), F.inline(F.array(*rows)))


def _shifted_parts(names: DataFrame) -> DataFrame:
    """Every stretch of a name that may be a segment of a text within ``NEAR`` edits."""
    parts = NEAR + 1
    rows = names.select("*", F.explode(F.sequence(F.greatest(F.length("_a") - NEAR, F.lit(0)), F.length("_a") + NEAR)).alias("_lb"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(NEAR))).alias("_i"))
    start, end = (F.floor(F.col("_lb") * i / parts).cast("int") for i in (F.col("_i"), F.col("_i") + 1))
    rows = rows.select("*", start.alias("_start"), (end - start).alias("_size"), F.explode(F.sequence(F.greatest(start - NEAR, F.lit(0)), start + NEAR)).alias("_from"))
    return rows.select("SucursalOrigen", "_a", "_lb", "_i", F.substring("_a", F.col("_from") + 1, F.col("_size")).alias("_s")).distinct()


def near_candidates(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of names and branch texts that may be within ``NEAR`` edits."""
    return _shifted_parts(names).join(_segments(texts), ["_lb", "_i", "_s"]).select("SucursalOrigen", "_a", "_b").distinct()


def far_candidates(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of names and branch texts that may be nearer than one text of each length."""
    sized = texts.select("_b", F.length("_b").alias("_lb"))
    samples = sized.groupBy("_lb").agg(F.min("_b").alias("_b")).agg(F.collect_list("_b")).first()[0]
    bound = F.array_min(F.transform(F.array(*map(F.lit, samples)), lambda b: F.levenshtein("_a", b)))
    lengths = F.explode(F.sequence(F.greatest(F.length("_a") - bound, F.lit(0)), F.length("_a") + bound)).alias("_lb")
    return names.select("SucursalOrigen", "_a", lengths).join(sized, "_lb").select("SucursalOrigen", "_a", "_b")


def compared_texts(resolution: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unmapped names (SucursalOrigen, _a) and the active branches' texts (_b, _branch: the smallest IdSuc)."""
    names = resolution.where(F.col("FuenteMapeo") == "SIN_MAPEO").select("SucursalOrigen").distinct()
    active = active_branches(branches)
    texts = active.select("IdSuc", "Sucursal", F.explode(F.array_compact(F.array("Sucursal", "Uber"))).alias("_raw"))
    texts = texts.select("IdSuc", "Sucursal", normalize_name(F.col("_raw")).alias("_b")).groupBy("_b").agg(F.min(F.struct("IdSuc", "Sucursal")).alias("_branch"))
    return cut_lineage(names.withColumn("_a", normalize_name(F.col("SucursalOrigen"))), "unmapped-names"), cut_lineage(texts, "branch-texts")


def unmapped_name_suggestions(resolution: DataFrame, branches: DataFrame) -> DataFrame:
    """Columns: SucursalOrigen, IdSuc, Sucursal, Distancia (ties: smaller IdSuc)."""
    names, texts = compared_texts(resolution, branches)
    if texts.isEmpty():
        return names.select("SucursalOrigen", F.lit(None).cast("bigint").alias("IdSuc"), F.lit(None).cast("string").alias("Sucursal"), F.lit(None).cast("int").alias("Distancia")).limit(0)

    def nearest(pairs: DataFrame) -> DataFrame:
        scored = pairs.withColumn("_d", F.levenshtein("_a", "_b")).join(texts, "_b")
        return scored.groupBy("SucursalOrigen").agg(F.min(F.struct("_d", "_branch")).alias("_best"))

    equal = nearest(names.join(texts.select("_b"), F.col("_a") == F.col("_b")))
    equal = cut_lineage(equal, "equal-names")
    rest = names.join(equal, "SucursalOrigen", "left_anti")
    near = cut_lineage(nearest(near_candidates(rest, texts)).where(F.col("_best._d") <= NEAR), "near-names")
    far = nearest(far_candidates(rest.join(near, "SucursalOrigen", "left_anti"), texts))
    return equal.unionByName(near).unionByName(far).select(
        "SucursalOrigen", F.col("_best._branch.IdSuc").alias("IdSuc"), F.col("_best._branch.Sucursal").alias("Sucursal"), F.col("_best._d").cast("int").alias("Distancia")
    )
