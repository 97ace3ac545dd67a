"""Loading platform order reports into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = ["Fecha", "Sucursal", "PagoSucursal", "Plataforma"]


def split_orders(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate reports by IdPedido and split them into kept and quarantined rows.

    Rows sharing an IdPedido are copies, so one is kept per id.  A row that lacks
    any column a payout needs goes to quarantine instead, with the first missing
    column named in ``ColumnaNula``.
    """
    once = reports.dropDuplicates(["IdPedido"])
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    marked = once.withColumn("ColumnaNula", missing)
    kept = marked.where(F.col("ColumnaNula").isNull()).drop("ColumnaNula")
    quarantined = marked.where(F.col("ColumnaNula").isNotNull())
    return kept, quarantined


def new_orders(kept: DataFrame, existing: DataFrame | None) -> DataFrame:
    """The kept orders whose IdPedido the orders table does not hold yet."""
    if existing is None:
        return kept
    return kept.join(existing.select("IdPedido"), "IdPedido", "left_anti")
