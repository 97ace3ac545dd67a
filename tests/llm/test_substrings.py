import numpy as np

from payrecon.llm import substrings


def test_suffixes_come_in_order_and_equal_strings_share_a_number():
    rng = np.random.default_rng(3)
    for length in (32, 50, 61):
        shared = rng.integers(0, 2, 300, np.uint8)
        data = np.concatenate([shared, rng.integers(0, 2, 40, np.uint8), shared, np.zeros(200, np.uint8)])
        at = rng.permutation(len(data) - length)
        order, number = substrings.sort_suffixes(data, at, length)
        strings = [data[a : a + length].tobytes() for a in at[order]]
        assert strings == sorted(strings)
        assert number.tolist() == np.cumsum([i > 0 and s != strings[i - 1] for i, s in enumerate(strings)]).tolist()


def removed(docs):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in substrings.remove_repeated_strings(docs, block_bytes=200).collect()}


def test_long_runs_null_ids_and_clashing_columns(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(60))
    rows = [(3, "a" * 5000, 0), (1, "b" + "a" * 70, 0), (None, passage, 0), (7, "x" + passage + "y", 0), (8, passage[:49], 0), (9, None, 0), (9, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long")
    assert removed(docs) == {3: (5000, 5000, 1), 1: (71, 0, 0), None: (60, 60, 1), 7: (62, 0, 0), 8: (49, 0, 0), 9: (0, 0, 0)}
    assert removed(docs.limit(0)) == {}
