"""Crowded groups of near copies: how much the n-gram join compares, and what it finds."""

import random

import numpy as np

from payrecon.llm import ngram_join


def test_columns_with_the_same_texts_are_one(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:-1] + ["end"])]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    levels = spark.sparkContext.broadcast(np.zeros(1 << ngram_join.LEVEL_BITS, np.uint8))
    rows = ngram_join._rare_columns(docs, 5, 75, levels, 13, 4).collect()
    assert len(rows) == 2 and len({r["gram"] for r in rows}) == 1 and rows[0]["weight"] > 40


def test_a_crowd_of_near_copies_is_joined_by_few_comparisons(spark, monkeypatch):
    pick = random.Random(3)
    texts = []
    for i in range(60):
        words = [f"w{k}" for k in range(150)]
        for k in pick.sample(range(150), 2 + (i % 10 == 0)):
            words[k] = f"new{i}x{k}"
        texts.append(words)
    sets = [set(zip(*(t[k:] for k in range(5)))) for t in texts]
    group = list(range(60))
    pairs = [(i, j) for i in range(60) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in group:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])

    tried, linked = [], ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *rest: tried.append(pairs.count()) or linked(pairs, *rest))
    monkeypatch.setattr(ngram_join, "PRODUCTS_PER_COLUMN", 1000)
    monkeypatch.setattr(ngram_join, "FIRST_TRIES", 2)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.jaccard_components(docs).collect()}
    assert got == dict(enumerate(group)) and len(pairs) > 1400
    assert sum(tried) < 60 * 59 / 2 / 3


def test_a_text_meets_few_members_of_a_crowded_component(spark):
    # One column holds a component of 200 texts and two texts of their own.
    rows = [(7, i, 100, 0, 30, 0) for i in range(200)] + [(7, i, 100, 0, 30, i) for i in (200, 201)]
    placed = spark.createDataFrame(rows, "gram long, node long, size int, place int, weight long, part long")
    met = [(r["a"], r["b"]) for r in ngram_join._meeting_pairs(placed, 75, 5).collect()]
    assert len(met) == len(set(met)) == 2 * 5 + 1 and (200, 201) in met
    assert ngram_join._meeting_pairs(placed, 75, 200).count() == 2 * 200 + 1


def test_links_are_found_however_few_texts_a_component_shows(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FIRST_SHOWN", 1)
    words = [f"w{k}" for k in range(120)]
    # A chain: neighbours agree in enough n-grams, texts two steps apart do not.
    texts = [" ".join([f"new{k}" for k in range(12 * i)] + words[12 * i :]) for i in range(6)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "alone in this table of texts"])], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.jaccard_components(docs).collect()}
    assert got == {i: 0 for i in range(6)} | {6: 6}
