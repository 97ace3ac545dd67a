"""Reading the category catalog from comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.cleaning import MISSING_TOKENS, missing_to_null
from payrecon.sources.sinks import CSV_QUOTING, write_table

CATALOG_SCHEMA = "Id bigint, Categoria string"


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = CATALOG_SCHEMA,
    tokens=MISSING_TOKENS,
) -> DataFrame:
    """Catalog rows from CSV files with a header row.

    With ``schema=None`` the column types are inferred.  Spark keeps tokens such
    as ``NA`` as text, so the usual missing-value tokens are mapped to null here,
    comparing exactly (``' NA'`` and ``'na'`` stay text).  Surrounding spaces of
    other values are kept.  Quoted values may hold doubled quotes and line breaks.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE", multiLine=True, **CSV_QUOTING)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(
        *[missing_to_null(F.col(c), tokens).alias(c) if c in text else F.col(c) for c in df.columns]
    )


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write catalog rows as CSV with a header, keeping values byte for byte.

    Null cells are written empty and unquoted; empty texts as a quoted empty
    string; spaces around values are kept.
    """
    write_table(df, path, "csv")
