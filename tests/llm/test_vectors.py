"""Near-duplicate vectors against brute force on small made-up rows."""

import numpy as np
import pytest

from payrecon.llm.vectors import near_duplicate_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres + rng.normal(scale=0.1, size=centres.shape) for _ in range(10)] + [centres[:1]] * 30)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(df, leaf_rows=60, block_rows=40).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = close.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_lengths_never_mix_and_tables_may_be_empty(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(i, [1.0, i / 1000]) for i in range(3)] + [(i, [1.0, 0.0, 0.0]) for i in range(3, 5)] + [(5, [2.0, 0.0, 0.1]), (6, [1.0]), (7, None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None)], schema)).first()["kept"]


@pytest.mark.parametrize("count", [1000, 3000, 9000])
def test_recall_of_pairs_just_above_the_threshold(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # Each of the last tenth is turned away from one of the first by an angle of cosine 0.955.
    pairs = count // 10
    away = rng.normal(size=(pairs, 64))
    away -= (away * vectors[:pairs]).sum(axis=1, keepdims=True) * vectors[:pairs]
    vectors[-pairs:] = 0.955 * vectors[:pairs] + np.sqrt(1 - 0.955**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(df, leaf_rows=40).agg({"n_links": "sum"}).first()[0]
    assert 0.9 * 2 * pairs <= found <= 2 * pairs
