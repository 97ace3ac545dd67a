"""Nearest neighbours against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm.neighbours import CrossPolytope, hadamard, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def exact(vectors, ids, asks, most):
    """{query: [(id, score), ...]} by comparing everything."""
    out = {}
    for i in asks:
        scores = [(-float(np.dot(vectors[i], vectors[j])), j) for j in ids if j != i and len(vectors[j]) == len(vectors[i])]
        out[i] = [(j, -s) for s, j in sorted(scores)[:most]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        near = out.setdefault(r["query_id"], [])
        near.append((r["vec_id"], r["score"]))
        assert r["rank"] == len(near)
    return out


def test_rotations_keep_lengths_and_near_buckets_come_first():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    hashes = CrossPolytope(3, 2, 5)
    buckets = hashes.buckets(x)
    own = [(t, r, b) for t, row, bucket in hashes.probes(x, 0.0) for r, b in zip(row, bucket)]
    assert sorted(own) == sorted((t, r, buckets[r, t]) for r in range(50) for t in range(3))
    assert np.allclose(hashes.distances(x, np.arange(50), buckets), 0)


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = {i: np.round(rng.normal(size=6), 2) * (1 + i % 3) for i in range(200)}
    vectors |= {i: vectors[4] for i in range(200, 260)} | {300: np.ones(3), 301: np.arange(3.0), 302: np.ones(3)}
    rows = [(i, v.tolist(), "other") for i, v in vectors.items()]
    # Made-up vectors that take no part.
    rows += [(400, None, ""), (420, [0.0] * 6, ""), (440, [float("nan")] * 6, ""), (460, [None] * 6, ""), (480, [], ""), (500, [float("inf")] * 6, ""), (None, [1.0] * 6, "")]
    got = found(nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0, neighbours=7))
    want = exact(vectors, list(vectors), [i for i in vectors if i % 20 == 0], 7)
    assert got.keys() == want.keys()
    for query, near in want.items():
        assert [i for i, _ in got[query]] == [i for i, _ in near]
        assert np.allclose([s for _, s in got[query]], [s for _, s in near])


@pytest.mark.parametrize("bucket_rows", [4000, 100])
def test_recall_of_a_larger_table(spark, bucket_rows):
    rng = np.random.default_rng(4)
    vectors = dict(enumerate(np.concatenate([rng.normal(size=(2500, 24)), rng.normal(size=24) + rng.normal(scale=0.1, size=(500, 24))])))
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in vectors.items()], SCHEMA)
    got = found(nearest_vectors(df, F.col("vec_id") % 20 == 0, neighbours=10, bucket_rows=bucket_rows, block_rows=300))
    want = exact(vectors, list(vectors), range(0, 3000, 20), 10)
    hits = sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in near}) for q, near in want.items())
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_neighbours_do_not_depend_on_the_size_of_a_block(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(1500, 24)))]
    df = spark.createDataFrame(rows, SCHEMA)
    one, many = (found(nearest_vectors(df, F.col("vec_id") % 10 == 0, block_rows=b)) for b in (1500, 1499))
    assert one == many


def test_no_vectors_and_no_queries(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") >= 0).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0], "")], SCHEMA), F.col("vec_id") > 5).count() == 0
