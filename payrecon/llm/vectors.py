"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors by random directions at the median of a bounded sample;
vectors close to a split go to both sides, so near pairs rarely part.  Vectors that
share a leaf of any tree are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators.components import connected_components
from payrecon.session import cut_lineage


@dataclass
class Tree:
    """Inner nodes in order of creation; a child below 0 is the leaf ``-child - 1``."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray  # (nodes, 2)
    spill: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each unit vector falls into."""
        found, todo = [], [(0 if len(self.cuts) else -1, np.arange(len(units)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                found.append((rows, np.full(len(rows), -node - 1)))
                continue
            side = units[rows] @ self.directions[node] - self.cuts[node]
            todo += [(self.children[node, 0], rows[side <= self.spill]), (self.children[node, 1], rows[side > -self.spill])]
        if not found:
            return np.zeros(0, int), np.zeros(0, int)
        return tuple(map(np.concatenate, zip(*found)))


def grow_tree(sample: np.ndarray, leaf_sample: int, spill: float, rng: np.random.Generator, tries: int = 4) -> Tree:
    """Split the sample at medians of random directions down to ``leaf_sample`` vectors.

    A group stays one leaf when none of ``tries`` directions leaves either side with less
    than three quarters of it: a crowd of near copies would otherwise enter every leaf
    below.
    """
    directions, cuts, children = [], [], []
    leaves = 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        node = None
        for _ in range(tries if len(rows) > leaf_sample else 0):
            way = rng.normal(size=sample.shape[1])
            way /= np.linalg.norm(way)
            side = sample[rows] @ way
            cut = np.median(side)
            halves = rows[side <= cut + spill], rows[side > cut - spill]
            if max(map(len, halves)) < 0.75 * len(rows):
                node = len(cuts)
                directions.append(way)
                cuts.append(cut)
                children.append([0, 0])
                todo += [(half, (node, i)) for i, half in enumerate(halves)]
                break
        if node is None:
            leaves += 1
            node = -leaves
        if parent is not None:
            children[parent[0]][parent[1]] = node
    return Tree(np.array(directions), np.array(cuts), np.array(children, int).reshape(-1, 2), spill)


def _compare(left: pd.DataFrame, right: pd.DataFrame | None, place: int, threshold: float) -> pd.DataFrame:
    """Links within one block of a leaf, or between two blocks of it.

    A pair that also shares an earlier leaf was counted there.  Returns each vector's
    count of links (by copies) and, for the components, one edge to a linked vector.
    """
    a = np.stack(left["unit"].to_numpy())
    b = a if right is None else np.stack(right["unit"].to_numpy())
    close = a @ b.T >= threshold
    if right is None:
        np.fill_diagonal(close, False)
    other = left if right is None else right
    rows, cols = np.nonzero(close)
    counted = np.ones(len(rows), bool)
    if len(rows):
        # Earlier leaves of the linked vectors only, one column each.
        earlier = [[p for p in x if p < place] for x in left["places"]], [[p for p in x if p < place] for x in other["places"]]
        names = {p: i for i, p in enumerate(sorted({p for side in earlier for x in side for p in x}))}
        marks = [np.zeros((len(side), len(names)), np.float32) for side in earlier]
        for mark, side in zip(marks, earlier):
            for i, x in enumerate(side):
                mark[i, [names[p] for p in x]] = 1
        counted = ~((marks[0] @ marks[1].T) > 0)[rows, cols]
    rows_c, cols_c = rows[counted], cols[counted]
    ids, other_ids = left["rep"].to_numpy(), other["rep"].to_numpy()
    links = np.bincount(rows_c, other["copies"].to_numpy()[cols_c], len(left)).astype(np.int64)
    out = [pd.DataFrame({"rep": ids, "links": links, "next": ids})]
    if right is not None:
        back = np.bincount(cols_c, left["copies"].to_numpy()[rows_c], len(right)).astype(np.int64)
        out.append(pd.DataFrame({"rep": other_ids, "links": back, "next": other_ids}))
    # A spanning forest: search outwards from each vector not reached yet.
    n = len(left)
    if right is not None:
        graph = np.zeros((n + len(right),) * 2, bool)
        graph[:n, n:], graph[n:, :n] = close, close.T
        ids = np.concatenate([ids, other_ids])
    else:
        graph = close
    free, linked, roots = graph.any(axis=1), [], []
    for root in np.flatnonzero(free):
        if not free[root]:
            continue
        free[root], front = False, np.array([root])
        while len(front):
            near = np.flatnonzero(graph[front].any(axis=0) & free)
            free[near], front = False, near
            linked.append(near)
            roots.append(np.full(len(near), root))
    if linked:
        out.append(pd.DataFrame({"rep": ids[np.concatenate(linked)], "links": 0, "next": ids[np.concatenate(roots)]}))
    return pd.concat(out)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    trees: int = 8,
    leaf_rows: int = 1000,
    block_rows: int = 2000,
    spill: float = 0.01,
    sample_rows: int = 20_000,
    seed: int = 11,
) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every vector.

    Links join vectors whose cosine, in double precision, is ``threshold`` or more and
    that share a leaf in one of the trees; a component is named by its smallest id and
    keeps that vector.  Null or zero vectors and those with null or non-finite parts link
    with nothing, and vectors of different lengths never link.  Equal vectors are compared
    once; an empty table gives no rows.  Splits are fitted on at most ``sample_rows`` vectors, while every
    vector is indexed; a leaf with more than ``block_rows`` is compared in blocks by
    separate tasks.
    """
    usable = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)
    usable &= F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    classes = cut_lineage(rows.where("vector is not null and id is not null").groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    total = classes.count()
    # Shorter vectors are filled up with zeros; each length has leaves of its own.
    wide = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = [r["vector"] for r in classes.orderBy(F.xxhash64("rep", F.lit(seed))).limit(sample_rows).select("vector").collect()]
    rng = np.random.default_rng(seed)
    units = np.array([v + [0.0] * (wide - len(v)) for v in sample], np.float64).reshape(len(sample), wide)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    forest = [grow_tree(units, max(leaf_rows * len(sample) // max(total, 1), 8), spill, rng) for _ in range(trees)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = np.diff(np.asarray(batch.column("vector").offsets))
            flat = np.zeros((batch.num_rows, wide))
            flat[np.arange(wide) < lengths[:, None]] = np.asarray(batch.column("vector").flatten(), np.float64)
            flat /= np.linalg.norm(flat, axis=1, keepdims=True)
            found = [tree.leaves(flat) for tree in forest]
            row = np.concatenate([r for r, _ in found])
            place = np.concatenate([(t << 56) + (leaf << 24) + lengths[r] for t, (r, leaf) in enumerate(found)])
            order = np.lexsort((place, row))
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(ends), pa.array(place[order]))
            unit = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32)), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("copies"), unit, places], ["rep", "copies", "unit", "places"])

    indexed = cut_lineage(classes.select("rep", "copies", "vector").mapInArrow(index, "rep long, copies long, unit array<double>, places array<long>"), "vector-places")
    placed = indexed.withColumn("place", F.explode("places"))
    blocks = placed.groupBy("place").count().select("place", F.ceil(F.col("count") / block_rows).alias("blocks"))
    # Each vector meets every block of its leaf: one row per pair of blocks it takes part in.
    mine = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(F.least("mine", o).alias("x"), F.greatest("mine", o).alias("y")))
    met = placed.join(blocks, "place").withColumn("mine", mine).withColumn("pair", F.explode(pairs)).select("place", "pair.x", "pair.y", "mine", "rep", "copies", "unit", "places")

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        place, x, y = key
        if x == y:
            return _compare(group, None, place, threshold)
        left, right = group[group["mine"] == x], group[group["mine"] == y]
        return _compare(left, right, place, threshold) if len(left) and len(right) else pd.DataFrame({"rep": [], "links": [], "next": []})

    found = cut_lineage(met.groupBy("place", "x", "y").applyInPandas(link, "rep long, links long, next long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("rep != next").select("rep", "next").distinct(), "rep", "next")
    joined = (
        classes.select("vector", "rep", "copies")
        .join(links, "rep", "left")
        .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    out = rows.join(joined, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id")
    )
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
