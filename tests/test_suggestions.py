"""Branch suggestions against comparing every name with every text, on made-up names."""

import random

from payrecon.operators.suggestions import unmapped_name_suggestions
from payrecon.sources.tables import ddl


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_branch_at_any_distance(spark):
    draw = random.Random(6)
    word = lambda n: "".join(draw.choices("abcd ", k=n)).strip() or "a"
    branches = [(f"{word(draw.randint(1, 14))}", draw.choice([None, word(9)]), i % 70, None, "1") for i in range(90)]
    names = {"", "a", "zzzzzzzzzzzzzzzzzzzzzzzz"}
    for name, alias, *_ in branches:
        letters = list(alias or name)
        for _ in range(draw.randint(0, 5)):
            at = draw.randint(0, len(letters))
            letters[at : at + draw.randint(0, 1)] = draw.choices("abcdx", k=draw.randint(0, 1))
        names.add("".join(letters))
    clean = lambda t: " ".join(t.split())
    want = {}
    for name in names:
        d, i, branch = min((distance(clean(name), clean(t)), i, b) for b, alias, i, _, _ in branches for t in (b, alias) if t is not None)
        want[name] = (i, branch, d)
    resolution = spark.createDataFrame([(n, "SIN_MAPEO") for n in names] + [("known", "CAT_UBER")], "SucursalOrigen string, FuenteMapeo string")
    master = spark.createDataFrame(branches, ddl("branch_catalog"))
    assert {r[0]: tuple(r)[1:] for r in unmapped_name_suggestions(resolution, master).collect()} == want
    assert unmapped_name_suggestions(resolution, master.limit(0)).count() == 0
