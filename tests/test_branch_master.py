"""Merging the branch master, and components, against plain union-find on made-up rows."""

import random
from collections import defaultdict

from payrecon.operators.branch_master import merge_branch_master
from payrecon.operators.components import connected_components
from payrecon.sources.tables import ddl, read_table
from tests.conftest import data_dir


def merged(df):
    return sorted(((r["IdSuc"], r["IdSucs"], r["Nombres"], r["Alias"], r["Segmentos"], r["Activa"], r["Filas"]) for r in merge_branch_master(df).collect()), key=repr)


def by_union_find(rows):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    marks = []
    for name, alias, i, _, _ in rows:
        texts = [(kind, t.strip(" ").upper()) for kind, t in (("name", name), ("alias", alias)) if t is not None]
        own = ([("id", i)] if i is not None else []) + [m for m in texts if m[1]]
        marks.append(own or [("none", None)])
        for m in marks[-1]:
            parent[root(m)] = root(marks[-1][0])
    groups = defaultdict(list)
    for row, own in zip(rows, marks):
        groups[root(own[0])].append(row)
    out = []
    for g in groups.values():
        ids = {r[2] for r in g if r[2] is not None}
        active = {r[2] for r in g if r[4] == "1" and r[2] is not None}
        texts = [sorted({r[c] for r in g if r[c] is not None}) for c in (0, 1, 3)]
        out.append((min(active or ids, default=None), sorted(ids), *texts, any(r[4] == "1" for r in g), len(g)))
    return sorted(out, key=repr)


def test_a_long_chain_is_one_branch(spark):
    # Made-up rows: each shares its id, its name or its alias with the next, in turn.
    rows = [(f"n{(i + 1) // 3}", f"a{i // 3}", 1000 - (i + 2) // 3, None, "0") for i in range(150)]
    assert len(by_union_find(rows)) == 1
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), ddl("branch_catalog"))
    assert merged(df) == by_union_find(rows)


def test_records_match_union_find(spark):
    rows = [
        ("Centro", "ue-centro", 7, "A", "0"),
        (" CENTRO ", None, 9, "B", "1"),
        ("Centro Viejo", "UE-CENTRO", 12, None, "1"),
        ("Céntro", "", 3, "A", "1"),
        ("Norte", "", 4, "A", "1"),
        ("Norte", "", 4, "A", "1"),
        ("ue-centro", None, 5, "A", "2"),
        ("", None, None, "A", "1"),
        (None, " ", None, "B", None),
    ]
    df = spark.createDataFrame(rows, ddl("branch_catalog"))
    assert merged(df) == by_union_find(rows)
    assert merged(df.limit(0)) == []
    draw = random.Random(8)
    text = lambda kind: draw.choice([None, ""] + [f"{kind}{i}" for i in range(60)])
    rows = [(text("n"), text("a"), draw.randint(1, 60), draw.choice("AB"), draw.choice("01")) for _ in range(60)]
    assert merged(spark.createDataFrame(rows, ddl("branch_catalog"))) == by_union_find(rows)


def test_every_master_row_is_in_one_branch(spark):
    for folder in ("sf0.1", "odd"):
        branches = read_table(spark, data_dir(folder), "branch_catalog")
        assert merged(branches) == by_union_find([tuple(r) for r in branches.collect()])


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (50, 50)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)}
