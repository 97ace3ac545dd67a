"""Typed readers for the input tables.

Each reader selects and casts the columns the jobs use, so Catalyst prunes the
Parquet scan to those columns and pushes filters written later into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of every input table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "platform_orders": [
        ("IdPedido", "bigint"),
        ("Fecha", "timestamp_ntz"),
        ("Sucursal", "string"),
        ("PagoSucursal", "decimal(18,2)"),
        ("Plataforma", "string"),
        ("Recibido", "timestamp_ntz"),
    ],
    "bank_movements": [
        ("Id", "bigint"),
        ("Fecha", "date"),
        ("Total", "decimal(18,4)"),
        ("CLASIFICACION", "string"),
        ("Concepto", "string"),
    ],
    "payment_rows": [
        ("archivo", "string"),
        ("fila", "int"),
        ("Id", "bigint"),
        ("Descripcion", "string"),
        ("Monto", "string"),
    ],
    "category_catalog": [("Id", "bigint"), ("Categoria", "string")],
    "branch_catalog": [
        ("Sucursal", "string"),
        ("Uber", "string"),
        ("IdSuc", "bigint"),
        ("Segmento", "string"),
        ("Estatus", "string"),
    ],
    "treasury_calendar": [("Fecha", "date"), ("DiaHabil", "int")],
    "ledger_accounts": [
        ("Clave", "string"),
        ("CodigoCuenta", "string"),
        ("Nombre", "string"),
        ("Activo", "int"),
    ],
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
