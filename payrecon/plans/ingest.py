"""Ingest jobs: order reports into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from payrecon.operators.ingest import new_orders, split_orders
from payrecon.sources.tables import ddl, read_table


def ingest_platform_orders(spark, data_dir) -> DataFrame:
    """Order reports deduplicated by IdPedido, without rows that cannot enter a payout."""
    kept, _ = split_orders(read_table(spark, data_dir, "platform_orders"))
    return kept


def load_order_reports(
    spark: SparkSession, reports_path: str, orders_table: str, quarantine_table: str
) -> None:
    """Append new orders from report files to the orders table.

    Reports are read with the declared schema.  Rows missing a needed column go
    to ``quarantine_table`` with the column named; kept orders whose id the
    orders table already holds are skipped, and so are quarantined ids already
    recorded, so a rerun appends nothing twice.
    """
    reports = spark.read.schema(ddl("platform_orders")).parquet(reports_path)
    kept, quarantined = split_orders(reports)
    new_orders(kept, _existing(spark, orders_table)).write.mode("append").parquet(orders_table)
    new_orders(quarantined, _existing(spark, quarantine_table)).write.mode("append").parquet(
        quarantine_table
    )


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


INGEST_PLATFORM_ORDERS_SQL = """
SELECT DISTINCT IdPedido, Fecha, Sucursal, PagoSucursal, Plataforma, Recibido
FROM platform_orders
WHERE Fecha IS NOT NULL AND Sucursal IS NOT NULL AND PagoSucursal IS NOT NULL
  AND Plataforma IS NOT NULL
"""
