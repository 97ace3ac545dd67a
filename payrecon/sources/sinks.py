"""Table sinks: replacing results, partition by partition where asked."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Standard quoting, for readers and writers alike.
CSV_QUOTING = {
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Replace the table at ``path`` with ``df`` (CSV gets a header, no index).

    CSV keeps spaces around texts, doubles quotes inside them and quotes every
    value, so that line breaks, empty texts and nulls read back as they were.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=header, **CSV_QUOTING)
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``partition_cols``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rerunning a date or snapshot replaces that partition and leaves the others
    as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view, replacing an earlier definition."""
    df.createOrReplaceTempView(name)
    return df
