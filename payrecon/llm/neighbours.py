"""Nearest neighbours by inner product through cross-polytope hashing.

A hash turns a vector by a fast pseudo-random rotation (random signs and Hadamard
transforms) and takes the signed axis nearest to its direction.  Each table joins one or
more such axes into a bucket.  A query looks into every bucket that it comes close enough
to, and all that lies there is compared exactly.  How close is close enough is measured:
the exact neighbours of a sample of queries show which margin finds the wanted share.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two; keeps lengths."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        half *= 2
    return x / math.sqrt(n)


@dataclass
class CrossPolytope:
    """``tables`` hashes of ``depth`` signed axes each, for vectors of any length."""

    tables: int
    depth: int
    seed: int

    def shortfalls(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Per table and axis choice: how far each signed axis falls short of the nearest one.

        The nearest axis has 0; its place in the row is the vector's own part of the bucket.
        """
        width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        units = np.zeros((len(vectors), width))
        units[:, : vectors.shape[1]] = vectors / norms
        for table in range(self.tables):
            parts = []
            for part in range(self.depth):
                signs = np.random.default_rng([self.seed, table, part, width]).choice([-1.0, 1.0], (3, width))
                turned = units
                for s in signs:
                    turned = hadamard(turned * s)
                sides = np.concatenate([turned, -turned], axis=1)
                parts.append(sides.max(axis=1, keepdims=True) - sides)
            yield parts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: (vectors, tables)."""
        out = np.zeros((len(vectors), self.tables), np.int64)
        for table, parts in enumerate(self.shortfalls(vectors)):
            for missing in parts:
                out[:, table] = out[:, table] * missing.shape[1] + missing.argmin(axis=1)
        return out

    def distances(self, queries: np.ndarray, row: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """How far the query in each ``row`` is from the nearest of the buckets beside it, one per table."""
        best = np.full(len(row), np.inf)
        for table, parts in enumerate(self.shortfalls(queries)):
            left, total = buckets[:, table].copy(), 0.0
            for missing in reversed(parts):
                total = total + missing[row, left % missing.shape[1]]
                left //= missing.shape[1]
            best = np.minimum(best, total)
        return best

    def probes(self, queries: np.ndarray, margin: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(table, query, bucket) of every bucket within ``margin`` of a query."""
        for table, parts in enumerate(self.shortfalls(queries)):
            row, bucket, spent = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.zeros(len(queries))
            for missing in parts:
                total = spent[:, None] + missing[row]
                near, axis = np.nonzero(total <= margin)
                row, bucket, spent = row[near], bucket[near] * missing.shape[1] + axis, total[near, axis]
            yield table, row, bucket


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch, name: str) -> Iterator[pa.RecordBatch]:
    """Rows of a batch, those with vectors of one length at a time."""
    lengths = np.diff(np.asarray(batch.column(name).offsets))
    for n in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == n)))


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's ``most`` largest inner products, ties to the smaller id.

    Scores are summed pair by pair, so a pair has one score wherever it is compared.
    """
    products = queries @ vectors.T
    if len(ids) > most:
        # Anything that rounding could have moved over the edge is scored again.
        edge = -np.partition(-products, most - 1, axis=1)[:, most - 1 : most]
        rows, cols = np.nonzero(products >= edge - 1e-9 * np.maximum(np.abs(edge), 1e-30))
    else:
        rows, cols = np.repeat(np.arange(len(queries)), len(ids)), np.tile(np.arange(len(ids)), len(queries))
    scores = np.concatenate([np.einsum("ij,ij->i", queries[rows[i : i + 65536]], vectors[cols[i : i + 65536]]) for i in range(0, len(rows), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[cols], -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    first = np.searchsorted(rows, np.arange(len(queries)))
    keep = np.arange(len(rows)) - first[rows] < most
    return rows[keep], cols[keep], scores[keep]


def covering_margin(distances: list[float], share: float) -> float:
    """A margin that covers ``share`` of all distances like these, by a safe estimate from the sample.

    The estimate lies 2.33 standard errors above the share, so it holds in 99 of 100 samples;
    a sample too small to tell gives its largest distance.
    """
    n = len(distances)
    place = math.ceil(n * share + 2.33 * math.sqrt(n * share * (1 - share)))
    return sorted(distances)[min(place, n) - 1] if n else 0.0


def _measured_margin(classes: DataFrame, asked: DataFrame, hashes: CrossPolytope, most: int, recall: float, sample: int) -> float:
    """The margin within which ``recall`` of a query sample's exact neighbours have a bucket.

    At most ``sample`` queries are compared with every vector, in one pass over the table.
    """
    rows = asked.select("rep", "vector").dropDuplicates(["rep"]).orderBy(F.xxhash64("rep", F.lit(hashes.seed))).limit(sample).collect()
    by_length: dict[int, list] = {}
    for r in rows:
        by_length.setdefault(len(r["vector"]), []).append((r["rep"], r["vector"]))
    queries = {n: (np.array([i for i, _ in x]), np.array([v for _, v in x], np.float64)) for n, x in by_length.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch, "vector") if batch.num_rows else ():
                vectors, ids = _matrix(part.column("vector")), part.column("rep").to_numpy()
                if vectors.shape[1] in queries:
                    names, wanted = queries[vectors.shape[1]]
                    q, v, scores = _best(wanted, vectors, ids, most)
                    far = hashes.distances(wanted, q, hashes.buckets(vectors)[v])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[q], ids[v], scores, far)], ["query", "rep", "score", "far"])

    near = classes.select("rep", "vector").mapInArrow(compare, "query long, rep long, score double, far double").where("query != rep")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))
    exact = near.withColumn("place", place).where(F.col("place") < most)
    return covering_margin([r["far"] for r in exact.select("far").collect()], recall)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 20,
    recall: float = 0.95,
    tables: int = 4,
    bucket_rows: int = 4000,
    block_rows: int = 1000,
    sample_queries: int = 200,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the nearest other vectors of every row where ``is_query`` holds.

    Nearness is the inner product in double precision, largest first, ties to the smaller
    id.  Every vector is indexed.  About ``recall`` of the true neighbours are found, a
    share that holds at any size, since the search margin is measured on
    ``sample_queries`` queries against the whole table, with room for the sample's error.  Buckets take more axes as the
    table grows, so that they hold about ``bucket_rows`` vectors; larger ones are compared
    in blocks by separate tasks.

    Null, empty and zero vectors, those with null or non-finite parts and rows without an
    id take no part; vectors of different lengths never meet.  Equal vectors are indexed
    once.  A query whose bucket neighbours are fewer has fewer rows, and an empty table none.
    """
    usable = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()
    usable &= F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    # A class of equal vectors never needs more than its first ids: one more than a query asks for.
    most = neighbours + 1
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= most)
    classes = cut_lineage(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("rep", F.col("ids")[0]), "vector-classes")
    asked = cut_lineage(rows.where("asks").select("id", "vector").join(classes.select("vector", "rep"), "vector"), "queries")

    axes = 2 << max((classes.agg(F.max(F.size("vector"))).first()[0] or 1) - 1, 0).bit_length()
    many = classes.count()
    depth = max(1, math.ceil(math.log(max(many / bucket_rows, 1)) / math.log(axes)))
    hashes = CrossPolytope(tables, depth, seed)
    margin = _measured_margin(classes, asked, hashes, most, recall, sample_queries)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch, "vector") if batch.num_rows else ():
                found = hashes.buckets(_matrix(part.column("vector")))
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), table)), pa.array(found[:, table]), *part.columns], ["table", "bucket", "rep", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for part in _by_length(batch.slice(start, 256), "vector"):
                    for table, row, bucket in hashes.probes(_matrix(part.column("vector")), margin):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), table)), pa.array(bucket), *part.take(pa.array(row)).columns], ["table", "bucket", "rep", "vector"])

    kind = classes.schema["vector"].dataType.simpleString()
    cell = ["table", "bucket", "width"]
    schema = f"table long, bucket long, rep long, vector {kind}"
    placed = classes.select("rep", "vector").mapInArrow(place, schema).withColumn("width", F.size("vector"))
    wanted = asked.select("rep", "vector").dropDuplicates(["rep"]).mapInArrow(probe, schema).withColumn("width", F.size("vector"))
    placed, wanted = cut_lineage(placed, "placed-vectors"), cut_lineage(wanted, "query-buckets")
    # Both sides of a bucket are dealt into blocks, and every block of queries meets every block of vectors.
    blocks = [side.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).alias(name)) for side, name in ((placed, "blocks"), (wanted, "query_blocks"))]
    sizes = cut_lineage(blocks[0].join(blocks[1], cell), "bucket-blocks")
    own = lambda n: F.pmod(F.xxhash64("rep"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    there = placed.join(sizes, cell).withColumn("block", own("blocks")).withColumn("query_block", every("query_blocks"))
    asks = wanted.join(sizes, cell).withColumn("query_block", own("query_blocks")).withColumn("block", every("blocks"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names, ids = left.column("rep").to_numpy(), right.column("rep").to_numpy()
        out = [[], [], []]
        if len(names) and len(ids):
            q, v, scores = _best(_matrix(left.column("vector").combine_chunks()), _matrix(right.column("vector").combine_chunks()), ids, most)
            out = names[q], ids[v], scores
        return pa.table([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))], ["query", "rep", "score"])

    key = [*cell, "block", "query_block"]
    pairs = asks.select(*key, "rep", "vector").groupBy(*key).cogroup(there.select(*key, "rep", "vector").groupBy(*key)).applyInArrow(compare, "query long, rep long, score double")
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    # A pair met in several tables counts once.
    near = pairs.repartition("query").groupBy("query", "rep").agg(F.max("score").alias("score"))
    near = near.withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= most)
    listed = near.join(classes.select("rep", "ids"), "rep").withColumn("found", F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("id"))))
    listed = listed.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, neighbours)
    ranked = asked.select("id", F.col("rep").alias("query")).join(listed, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias(id_col), (-F.col("near.minus")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
