"""Iterated nearest matching against a brute-force version on small rows."""

from datetime import date
from decimal import Decimal as D

from payrecon.config import ReconParams
from payrecon.operators.matching import match_nearest_iterated

P = ReconParams()
DEP = "BancoId bigint, FechaPago date, ImporteBanco decimal(18,2)"
EXP = (
    "FechaPago date, Rastreo string, ImporteEsperado decimal(18,2), IdSuc bigint, "
    "Sucursal string, Segmento string, FuenteMapeo string"
)


def brute_force(deposits, expected, max_diff=D("800.00")):
    """Rounds of mutual first choices by (|gap|, BancoId, Rastreo, amount, IdSuc)."""
    dleft, eleft, out, rnd = list(deposits), list(expected), [], 0
    while True:
        rnd += 1
        cands = [
            (d, e)
            for d in dleft
            for e in eleft
            if d[1] == e[0] and abs(d[2] - e[2]) <= max_diff
        ]
        key = lambda c: (abs(c[0][2] - c[1][2]), c[0][0], c[1][1] or "", c[1][2], c[1][3] or 0)
        best_d, best_e = {}, {}
        for c in sorted(cands, key=key):
            best_d.setdefault((c[0][1], c[0][0]), c)
            best_e.setdefault((c[1][0], c[1][1]), c)
        pairs = [c for c in best_d.values() if best_e[(c[1][0], c[1][1])] == c]
        if not pairs:
            return out
        out += [(c[0][0], c[1][1], rnd) for c in pairs]
        used_d = {(c[0][1], c[0][0]) for c in pairs}
        used_e = {(c[1][0], c[1][1]) for c in pairs}
        dleft = [d for d in dleft if (d[1], d[0]) not in used_d]
        eleft = [e for e in eleft if (e[0], e[1]) not in used_e]


def test_second_choices_pair_in_later_rounds(spark):
    day = date(2026, 1, 5)
    # Deposit 2 prefers A, which prefers deposit 1; B waits for round 2.
    deposits = [
        (1, day, D("100.00")),
        (2, day, D("102.00")),
        (3, day, D("300.00")),
        (4, day, D("5000.00")),
    ]
    expected = [
        (day, "A", D("101.00"), 1, "a", "s", "CAT_UBER"),
        (day, "B", D("110.00"), 2, "b", "s", "CAT_UBER"),
        (day, "C", D("250.00"), 3, "c", "s", "CAT_UBER"),
        (day, None, D("2000.00"), None, None, None, "SIN_MAPEO"),
    ]
    got = match_nearest_iterated(
        spark.createDataFrame(deposits, DEP), spark.createDataFrame(expected, EXP), P
    )
    rows = sorted((int(r.BancoIds), r.Rastreo, r.Ronda) for r in got.collect())
    assert rows == sorted(brute_force(deposits, expected))
    assert {r[2] for r in rows} == {1, 2}
