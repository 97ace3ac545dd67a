"""Reports over a reconciliation small enough to add up by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from payrecon.operators import branches as br
from payrecon.operators import calendar as cal
from payrecon.operators import journal as jr
from payrecon.operators import matching as mt
from payrecon.operators import reports as rp
from payrecon.operators import settlements as st
from payrecon.plans.reconciliation import Reconciliation
from payrecon.sources.tables import ddl
from tests.test_golden_reconciliation import PARAMS, frames

JAN = lambda d: date(2024, 1, d)


@pytest.fixture(scope="module")
def run(spark):
    return Reconciliation.from_frames(spark, PARAMS, **frames(spark))


def rows(df):
    """Rows as tuples, money as text, in a stable order."""
    return sorted((tuple(str(v) if isinstance(v, D) else v for v in r) for r in df.collect()), key=repr)


def same(df, *want):
    assert rows(df) == sorted(want, key=repr)


def test_line_reports(run):
    first_day = rp.status_counts_by_date(run.lines).where("FechaPago = '2024-01-03'")
    same(first_day, (JAN(3), "OK", 2, "200.00", "200.00", "0.00"), (JAN(3), "SOBRANTE_EN_BANCO", 1, "100.00", "0.00", "100.00"))
    same(rp.branch_variance_by_month(run.lines), (1, "2024-01", 4, "1285.33", "1260.00", "25.33", 1), (2, "2024-01", 2, "100.00", "80.00", "20.00", 0))
    same(
        rp.segment_settlement_summary(run.lines),
        ("A", "OK", 2, "0.00", "0.00"),
        ("A", "OK_FEE", 1, "-14.67", "14.67"),
        ("A", "CON_DIFERENCIA", 1, "40.00", "40.00"),
        ("B", "OK", 1, "0.00", "0.00"),
        ("B", "PENDIENTE", 1, "20.00", "20.00"),
        (None, "OK", 1, "-0.01", "0.01"),
        (None, "SOBRANTE_EN_BANCO", 2, "1000.00", "1000.00"),
    )
    same(rp.platform_fee_by_month(run.lines, PARAMS), ("2024-01", 1, "14.67", 0))
    top = rp.top_variance_lines(run.lines, top=2).select("Rango", "BancoIds", "VarCalc")
    same(top, (1, "7", "900.00"), (2, "3", "100.00"))
    same(rp.surplus_deposits_by_month(run.exceptions, PARAMS), ("2024-01", 2, "1000.00", 0))


def test_matching_reports(run):
    left = mt.remainders(run.cascade.deposits_left, run.cascade.expected_left)
    same(left.select("Lado", "FechaPago", "BancoId", "Sucursal", "Importe"), ("BANCO", JAN(3), 3, None, "100.00"), ("BANCO", JAN(5), 7, None, "900.00"), ("ESPERADO", JAN(3), None, "Sur", "2000.00"), ("ESPERADO", JAN(5), None, "Norte", "1100.00"))
    same(rp.unmatched_expected_aging(left, date(2024, 2, 2)), ("8-30", 2, "3100.00"))
    same(rp.unmatched_expected_aging(left, date(2024, 2, 4)), ("8-30", 1, "1100.00"), ("31-60", 1, "2000.00"))
    same(rp.branch_match_rate(run.cascade.pairs, left), (1, 4, 0, 1.0), (2, 1, 1, 0.5), (3, 0, 1, 0.0))
    daily = rp.expected_vs_bank_daily(st.positive_expected(run.expected), run.deposits)
    same(daily, (JAN(3), "2200.00", "300.00", "-1900.00"), (JAN(4), "3100.00", "3085.32", "-14.68"), (JAN(5), "2100.00", "1940.00", "-160.00"), (JAN(9), "60.00", "60.00", "0.00"))
    first = mt.match_first_tiers(run.deposits, st.positive_expected(run.expected), PARAMS)
    same(mt.count_unmatched(first.deposits_left, first.expected_left), (JAN(3), 1, 1), (JAN(4), 1, 1), (JAN(5), 2, 2))


def test_payout_reports(run):
    same(rp.payout_lag_profile(run.expected), (1, 1, 3), (2, 1, 3), (3, 1, 2), (4, 4, 1))
    same(rp.holiday_shifted_payouts(run.expected), (JAN(9), 1, "60.00"))
    same(rp.pending_payouts_by_branch(run.expected), (2, "Norte", 1, "-20.00", JAN(4)))
    same(rp.unmapped_branch_names(run.expected), ("Este", 1, "3000.00", JAN(4), JAN(4)))
    same(rp.trace_key_collisions(run.expected))


def test_journal_reports(run):
    totals = rp.journal_account_totals(run.journal)
    same(totals, ("1020", "Bank", "BANCO_CARGO", "2024-01", 8, "5385.32", "0.00"), ("1130", "Platform", "AGREGADOR_ABONO", "2024-01", 9, "0.00", "5385.32"))
    same(jr.journal_balance(run.journal, run.totals), *((JAN(d), x, x, x, True) for d, x in ((3, "300.00"), (4, "3085.32"), (5, "1940.00"), (9, "60.00"))))
    with pytest.raises(ValueError, match="2024-01-03"):
        jr.assert_balanced(jr.journal_balance(run.journal.where("BancoIds <> '3'"), run.totals))
    same(jr.select_accounts(run.tables.ledger_accounts, PARAMS), ("BANCO", "1020", "Bank"), ("AGREGADOR", "1130", "Platform"))


def test_order_reports(run):
    orders = run.tables.platform_orders
    names = {r["FechaOper"]: r["Sucursales"] for r in rp.approx_distinct_names_by_day(orders).collect()}
    assert (names[JAN(2)], names[JAN(3)], names[JAN(6)]) == (3.0, 3.0, 1.0)
    same(rp.approx_deposit_quantiles(run.deposits), ("2024-01", 8, 100.0, 2999.99, 2999.99))
    same(rp.approx_top_branches(orders, PARAMS, top=2), ("Centro", 8.0), ("Norte", 2.0))
    weekend = cal.pay_dates(orders, run.tables.treasury_calendar).where("FechaOper in ('2024-01-06', '2024-01-10')")
    same(weekend, (JAN(6), 5, JAN(5), JAN(8), JAN(9)), (JAN(10), 2, JAN(10), JAN(11), None))


def test_names_late_reports_and_shared_trace_keys(spark):
    at = lambda d: datetime(2024, 1, d, 12)
    sales = [(at(2), "Centro", D(5), "UBER"), (at(2), "ue-centro", D(7), "UBER"), (at(2), "céntro", D(1), "uber"), (at(3), "nowhere", D(2), "UBER")]
    given = frames(spark, sales=sales)
    received = [at(3), at(4), at(9), at(10)]
    given["platform_orders"] = spark.createDataFrame([(i, *s, r) for i, (s, r) in enumerate(zip(sales, received))], ddl("platform_orders"))
    orders, calendar, branches = (given[t] for t in ("platform_orders", "treasury_calendar", "branch_catalog"))
    expected = st.expected_settlements(orders, calendar, branches, PARAMS)
    same(rp.trace_key_collisions(expected), ("UBER|2024-01-03|Centro|2024-01-02", 2, ["Centro", "ue-centro"], "12.00"))
    same(rp.late_order_reports(orders, calendar, PARAMS), (JAN(3), 1, "7.00", 1), (JAN(4), 1, "2.00", 6))
    same(
        br.branch_resolution(orders, branches),
        ("Centro", "Centro", 1, "A", "CAT_UBER"),
        ("ue-centro", "Centro", 1, "A", "CAT_UBER"),
        ("céntro", "céntro", None, None, "SIN_MAPEO"),
        ("nowhere", "nowhere", None, None, "SIN_MAPEO"),
    )
    folded = st.expected_settlements(orders, calendar, branches, PARAMS.with_(accent_insensitive=True))
    same(folded.select("SucursalOrigen", "IdSuc", "ImporteEsperado"), ("Centro", 1, "5.00"), ("ue-centro", 1, "7.00"), ("céntro", 1, "1.00"), ("nowhere", None, "2.00"))
