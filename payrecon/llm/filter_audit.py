"""How quality filters interact: what each removes in every order of application.

Documents are counted by the exact set of filters that they fail, so the corpus is read
once whatever the number of orders.  A walk over all subsets of filters then toggles one
filter at a time and records what survives each subset; any step of any order is the
difference of two such states.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ["docs", "good", "toxic"]
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: few words, repeated words, many capitals, markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def surviving_states(cells: dict[int, np.ndarray], filters: int) -> np.ndarray:
    """What survives each subset of filters, given counts by the set of filters failed.

    Subsets are bit masks, visited in Gray-code order.  Every cell keeps the number of
    active filters that it fails, and leaves or rejoins the survivors when that number
    moves from or to zero.
    """
    survivors = np.sum(list(cells.values()), axis=0)
    states = np.zeros((1 << filters, len(survivors)), np.int64)
    states[0] = survivors
    failing, active = dict.fromkeys(cells, 0), 0
    for step in range(1, 1 << filters):
        bit = step & -step
        active ^= bit
        for mask, counts in cells.items():
            if mask & bit and active & bit:
                survivors = survivors - counts * (failing[mask] == 0)
                failing[mask] += 1
            elif mask & bit:
                failing[mask] -= 1
                survivors = survivors + counts * (failing[mask] == 0)
        states[active] = survivors
    return states


def order_steps(states: np.ndarray, letters: str) -> Iterator[tuple]:
    """(order, step, then STEP_COLUMNS) for every order of the filters."""
    everything = len(states) - 1
    orders = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            orders.append((order, step, f, states[after], states[before] - states[after]))
            before = after
    shapley = np.zeros(len(letters), np.int64)
    for _, _, f, _, removed in orders:
        shapley[f] += removed[0]
    for order, step, f, kept, removed in orders:
        failing = states[0][0] - states[1 << f][0]
        unique = states[everything ^ 1 << f][0] - states[everything][0]
        yield ("".join(letters[i] for i in order), step, *map(int, (kept[0], removed[0], failing - removed[0], unique, removed[1], removed[2], shapley[f])))


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], id_col: str, text: Column, part_col: str) -> DataFrame:
    """(part, mask, then COUNTS): documents by part and by the set of filters that they fail.

    Bit i of the mask stands for the i-th filter; the bit after them for texts that some
    smaller id has too.  Texts are told apart by SHA-256.  Rows of one text are counted
    before they meet, so a text with any number of copies costs no more than its parts.
    """
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"), mask.alias("mask"))
    copies = rows.join(marks, "id", "left").groupBy("same", "mask", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    copies = copies.agg(F.count("*").alias("n"), F.count_if(F.col("id").isNull()).alias("no_id"), F.min("id").alias("least"))
    first = F.coalesce((F.col("least") == F.min("least").over(Window.partitionBy("same"))).cast("long"), F.lit(0)) + F.col("no_id")
    split = F.array(F.struct("mask", F.col("first").alias("docs")), F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("first")).alias("docs")))
    cells = copies.withColumn("first", first).select("part", "good", "toxic", F.inline(split)).where("docs > 0")
    return cells.groupBy("part", "mask").agg(F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang", filters=text_filters, copies: str = "E") -> DataFrame:
    """(part, filter_order, step, then STEP_COLUMNS) for every order of the filters.

    ``filters`` turns the text column into named failure conditions; ``copies`` names one
    more, failed by texts that a smaller id has as well, in any part and removed or not.
    A null text counts as empty and a null part as the empty one.  A row without an id is
    no copy and makes none; a row repeated under one id is a copy of the first.  ``labels``
    (doc_id, quality, toxic) need not cover all documents.  No documents, no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    conditions = filters(text)
    letters = "".join([*conditions, copies])

    def steps(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(cells["mask"].tolist(), cells[COUNTS].to_numpy(np.int64)))
        rows = order_steps(surviving_states(counts, len(letters)), letters)
        return pd.DataFrame([(key[0], *r) for r in rows], columns=["part", "filter_order", "step", *STEP_COLUMNS])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS)
    return failure_cells(docs, labels, conditions, id_col, text, part_col).groupBy("part").applyInPandas(steps, schema)


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the five document filters, for each language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(docs, labels)
