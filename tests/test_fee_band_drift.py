"""Fee-band drift checked against a brute-force count on pairs built here."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal as D

from payrecon.config import ReconParams
from payrecon.operators.reports import fee_band_drift

PAIRS_DDL = "FechaPago date, Observacion string, ImporteBancoSuc decimal(18,2), ImporteEsperadoSuc decimal(18,2)"


def brute_force(rows, params):
    by_month = defaultdict(list)
    for day, label, bank, expected in rows:
        if label in (params.fee_label, params.nearest_label):
            by_month[day.strftime("%Y-%m")].append(expected - bank)
    out = {}
    for month, gaps in by_month.items():
        low, high = params.fee - params.fee_tolerance, params.fee + params.fee_tolerance
        ordered = sorted(gaps)
        n = len(ordered)
        out[month] = (
            n,
            sum(1 for g in gaps if low <= abs(g) <= high),
            sum(1 for g in gaps if abs(g) > high),
            sum(1 for g in gaps if abs(g) < low),
            sum(gaps),
            *[ordered[max(1, math.ceil(q * n)) - 1] for q in (0.25, 0.5, 0.75)],
        )
    return out


def test_fee_band_drift_matches_brute_force(spark):
    params = ReconParams()
    fee, exact, near = params.fee_label, params.exact_label, params.nearest_label
    jan, feb, mar = date(2026, 1, 9), date(2026, 2, 6), date(2026, 3, 6)
    rows = [
        # Both band edges are inside; a bank amount above the payout counts by |gap|.
        (jan, fee, D("986.83"), D("1000.00")),
        (jan, fee, D("985.33"), D("1000.00")),
        (jan, fee, D("514.00"), D("500.00")),
        (jan, near, D("700.00"), D("750.00")),
        (jan, near, D("100.00"), D("100.00")),
        # Exact-tier pairs are not part of the drift.
        (jan, exact, D("300.00"), D("900.00")),
        (feb, near, D("980.00"), D("1000.00")),
        (feb, near, D("985.32"), D("1000.00")),
        (feb, fee, D("986.08"), D("1000.00")),
        (feb, near, D("986.08"), D("1000.00")),
        (mar, exact, D("50.00"), D("50.00")),
    ]
    got = {
        r["Mes"]: tuple(r[1:])
        for r in fee_band_drift(spark.createDataFrame(rows, PAIRS_DDL), params).collect()
    }
    assert got == brute_force(rows, params)
    assert set(got) == {"2026-01", "2026-02"}
    assert got["2026-01"][:4] == (5, 3, 1, 1)
