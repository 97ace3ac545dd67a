"""The filter audit against a plain simulation of every order on small made-up rows."""

import re
from itertools import permutations

from payrecon.llm.filter_audit import filter_interactions, text_filters

# Made-up texts: nulls, copies across parts, repeated words, capitals and signs.
MANY = " ".join(f"w{i}" for i in range(120))
TEXTS = [None, "", "short", MANY, MANY, MANY + " $", "SHOUT " * 150, "shout\x0b" * 150, MANY.upper(), "#", "#", MANY, "é" * 30, " \t\n "]
PARTS = ["en", None, "de"]
ROWS = [(i, t, PARTS[i % 3], "kept out") for i, t in enumerate(TEXTS)] + [(None, MANY, "en", ""), (None, "#", "de", "")]
LABELS = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)] + [(3, None, None)]


def fails(i, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": i is not None and any((t or "") == text for j, t, *_ in ROWS if j is not None and j < i),
    }


def simulated():
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    out = {}
    for part in {p or "" for _, _, p, _ in ROWS}:
        docs = [(i, fails(i, t or "")) for i, t, p, _ in ROWS if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                total[f] += len(gone)
                failing = sum(d[1][f] for d in docs)
                only = sum(d[1][f] and sum(d[1].values()) == 1 for d in docs)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), only, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_matches_a_simulation(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, mask string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_interactions(docs, labels).collect()}
    assert got == simulated()


def test_no_documents_and_rows_repeated_under_one_id(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], schema), labels).count() == 0
    again = filter_interactions(spark.createDataFrame([(1, "a", "en")] * 3, schema), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (again["kept"], again["removed"]) == (1, 2)


def test_filters_may_be_fewer(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "a", "en"), (3, "$", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_interactions(docs, labels, filters=lambda text: {"D": text_filters(text)["D"]}).collect()
    assert {(r["filter_order"], r["step"], r["kept"]) for r in rows} == {("DE", 1, 2), ("DE", 2, 1), ("ED", 1, 2), ("ED", 2, 1)}
