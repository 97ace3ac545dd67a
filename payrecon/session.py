"""Session helpers: where stage results are stored to cut lineage."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
_COUNTER = itertools.count()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for stored stage results, as the cluster names it.

    That is the checkpoint folder already set on the context, or else
    ``spark.checkpoint.dir``.  Where neither is set, a folder beside the session's
    warehouse tables serves, which all executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path of this run under the checkpoint folder (not created yet)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/payrecon-{_RUN_ID}/{name}-{next(_COUNTER):05d}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the checkpoint folder and read it back.

    Later stages then scan the stored rows (with column pruning and filter
    pushdown) instead of re-running the whole plan, and a lost executor cannot
    force recomputation of earlier stages.  The table is computed exactly once,
    unlike an eager RDD checkpoint, which runs the plan a second time to write it.
    Each call writes a new folder of its own.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
