"""Resolving the raw branch names that platforms report to the branch master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.text import fold_accents_case

ACTIVE = "1"


def active_branches(branches: DataFrame) -> DataFrame:
    return branches.where(F.col("Estatus") == F.lit(ACTIVE))


def _folded_lookup(df: DataFrame, col: str, out: str) -> DataFrame:
    """Fold only the distinct values of ``col`` and join the folded text back."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    folded = distinct.select(F.col(col).alias("_raw"), fold_accents_case(F.col(col)).alias(out))
    return df.join(folded, df[col] == folded["_raw"], "left").drop("_raw")


def resolve_branch(
    df: DataFrame,
    branches: DataFrame,
    raw_col: str = "SucursalOrigen",
    accent_insensitive: bool = False,
) -> DataFrame:
    """Add Sucursal, IdSuc, Segmento and FuenteMapeo to rows keyed by a raw name.

    Two left joins to the active branches, one by master name and one by the
    platform alias; every combination of matches gives a row.  The name match
    wins over the alias column by column and the raw name is the last resort for
    Sucursal.  FuenteMapeo is SIN_MAPEO when no IdSuc results, else CAT_UBER.
    """
    active = active_branches(branches).select("Sucursal", "Uber", "IdSuc", "Segmento")
    by_name = active.select(
        F.col("Sucursal").alias("_n_key"),
        F.col("Sucursal").alias("_n_suc"),
        F.col("IdSuc").alias("_n_id"),
        F.col("Segmento").alias("_n_seg"),
    )
    by_alias = active.select(
        F.col("Uber").alias("_a_key"),
        F.col("Sucursal").alias("_a_suc"),
        F.col("IdSuc").alias("_a_id"),
        F.col("Segmento").alias("_a_seg"),
    )
    probe = df
    probe_col = raw_col
    if accent_insensitive:
        by_name = _folded_lookup(by_name, "_n_key", "_n_fold").drop("_n_key").withColumnRenamed("_n_fold", "_n_key")
        by_alias = _folded_lookup(by_alias, "_a_key", "_a_fold").drop("_a_key").withColumnRenamed("_a_fold", "_a_key")
        probe = _folded_lookup(df, raw_col, "_raw_fold")
        probe_col = "_raw_fold"
    by_name = by_name
    by_alias = by_alias
    joined = probe.join(by_name, probe[probe_col] == by_name["_n_key"], "left").join(
        by_alias, probe[probe_col] == by_alias["_a_key"], "left"
    )
    id_suc = F.coalesce("_n_id", "_a_id")
    resolved = joined.withColumns(
        {
            "Sucursal": F.coalesce("_n_suc", "_a_suc", raw_col),
            "IdSuc": id_suc,
            "Segmento": F.coalesce("_n_seg", "_a_seg"),
            "FuenteMapeo": F.when(id_suc.isNull(), F.lit("SIN_MAPEO")).otherwise(
                F.lit("CAT_UBER")
            ),
        }
    )
    helper = [c for c in resolved.columns if c.startswith("_n_") or c.startswith("_a_")]
    if accent_insensitive:
        helper.append("_raw_fold")
    return resolved.drop(*helper)


def branch_resolution(
    orders: DataFrame, branches: DataFrame, accent_insensitive: bool = False
) -> DataFrame:
    """Resolution of every distinct non-null raw branch name in the orders."""
    names = (
        orders.select(F.col("Sucursal").alias("SucursalOrigen"))
        .where(F.col("SucursalOrigen").isNotNull())
        .distinct()
    )
    out = resolve_branch(names, branches, "SucursalOrigen", accent_insensitive)
    return out.select("SucursalOrigen", "Sucursal", "IdSuc", "Segmento", "FuenteMapeo")


def branch_name_conflicts(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Raw names that reach more than one active branch row by name or by alias."""
    names = (
        orders.select(F.col("Sucursal").alias("SucursalOrigen"))
        .where(F.col("SucursalOrigen").isNotNull())
        .distinct()
    )
    active = active_branches(branches)
    hits = active.select(
        F.col("Sucursal").alias("_key"), F.lit(1).alias("_by_name"), F.lit(0).alias("_by_alias"), "IdSuc"
    ).unionByName(
        active.where(F.col("Uber").isNotNull()).select(
            F.col("Uber").alias("_key"), F.lit(0).alias("_by_name"), F.lit(1).alias("_by_alias"), "IdSuc"
        )
    )
    per_key = hits.groupBy("_key").agg(
        F.sum("_by_name").cast("bigint").alias("PorNombre"),
        F.sum("_by_alias").cast("bigint").alias("PorAlias"),
        F.array_sort(F.collect_set("IdSuc")).alias("IdSucs"),
    )
    return (
        names.join(per_key, names["SucursalOrigen"] == per_key["_key"])
        .where((F.col("PorNombre") > 1) | (F.col("PorAlias") > 1))
        .select("SucursalOrigen", "PorNombre", "PorAlias", "IdSucs")
    )
