"""Physical plans: pushed filters, pruned columns, no Python and no nested loops."""

import contextlib
import io

from payrecon.config import ReconParams
from payrecon.operators import matching as mt
from payrecon.operators import settlements as st
from payrecon.plans.reconciliation import Reconciliation, bank_deposits, expected_settlements
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_deposit_filters_reach_the_scan(spark):
    text = plan_text(bank_deposits(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text and "GreaterThanOrEqual(Fecha" in text
    assert "EqualTo(CLASIFICACION,UBER)" in text
    assert "Concepto" not in text.split("ReadSchema")[1].split("\n")[0]


def test_order_scan_reads_only_needed_columns(spark):
    text = plan_text(expected_settlements(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line and "PagoSucursal" in line]
    assert schema and "IdPedido" not in schema[0] and "Recibido" not in schema[0]
    assert "GreaterThanOrEqual(Fecha" in text


def test_matching_and_journal_stay_in_the_jvm(spark):
    run = Reconciliation(spark, data_dir("sf0.001"), ReconParams())
    d, e = run.deposits, st.positive_expected(run.expected)
    for df in (mt.match_fee(d, e, run.params), mt.match_nearest(d, e, run.params), run.journal):
        text = plan_text(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, bad
