"""The amount search of the ranked tiers against comparing everything, on made-up amounts."""

import random
from decimal import Decimal

import pytest

from payrecon.config import DEFAULT_PARAMS
from payrecon.operators import matching as mt


@pytest.mark.parametrize("tier", ["fee", "nearest"])
def test_crowded_dates_give_few_candidates_and_the_best_ones(spark, tier):
    rng = random.Random(5)
    cents = lambda n: sorted(rng.sample(range(9000, 12000), n))
    asked, offered = [Decimal(c) / 100 for c in cents(300)], [Decimal(c) / 100 for c in cents(1500)]
    probes = spark.createDataFrame([("d", a) for a in asked], "FechaPago string, _p decimal(18,2)")
    targets = spark.createDataFrame([("d", a, str(a)) for a in offered], "FechaPago string, _t decimal(18,2), _payload string")
    search = mt._fee_band_candidates if tier == "fee" else mt._nearest_candidates
    centre = DEFAULT_PARAMS.fee if tier == "fee" else Decimal(0)
    most = DEFAULT_PARAMS.fee_tolerance if tier == "fee" else DEFAULT_PARAMS.max_diff
    found = {}
    for r in search(probes, targets, DEFAULT_PARAMS).collect():
        assert Decimal(r["_payload"]) == r["_t"] and r["_gap"] == abs(r["_t"] - r["_p"])
        found.setdefault(r["_p"], []).append((r["_dist"], r["_t"]))
    for a in asked:
        ranked = [(abs(abs(t - a) - centre), t) for t in offered]
        best = min(d for d, _ in ranked)
        assert len(found.get(a, [])) <= 4
        assert {x for x in found.get(a, []) if x[0] == best} == {x for x in ranked if x[0] == best and best <= most}
