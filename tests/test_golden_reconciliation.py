"""A small reconciliation derived by hand, covering each tier and exception."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from payrecon.config import ReconParams
from payrecon.plans.reconciliation import Reconciliation
from payrecon.sources.tables import ddl

PARAMS = ReconParams(as_of=date(2024, 3, 15))


def frames(spark, sales=None, bank=None, branches=None, accounts=None):
    business = {2, 3, 4, 5, 9, 10}
    calendar = [
        (date(2024, 1, d), 1 if d in business else 0) for d in range(1, 11)
    ]
    branches = branches or [
        ("Centro", "ue-centro", 1, "A", "1"),
        ("Norte", "ue-norte", 2, "B", "1"),
        ("Sur", "ue-sur", 3, "B", "1"),
        ("Este", "ue-este", 4, "A", "0"),
    ]
    accounts = accounts or [
        ("BANCO_bbva326", "1020", "Bank", 1),
        (" uber ", "1130", "Platform", 1),
        ("UBER", "9999", "Old", 0),
    ]
    t = lambda *a: datetime(*a)
    sales = sales or [
        (t(2024, 1, 2, 10), "Centro", D("100.00"), "UBER"),
        (t(2024, 1, 2, 11), "ue-norte", D("100.00"), "UBER"),
        (t(2024, 1, 2, 12), "Sur", D("2000.00"), "UBER"),
        (t(2024, 1, 3, 10), "Centro", D("100.00"), "UBER"),
        (t(2024, 1, 3, 11), "Norte", D("-20.00"), "UBER"),
        (t(2024, 1, 3, 12), "Este", D("3000.00"), "UBER"),
        (t(2024, 1, 4, 10), "Centro", D("1000.00"), "UBER"),
        (t(2024, 1, 4, 11), "Norte", D("1100.00"), "UBER"),
        (t(2024, 1, 5, 10), "Centro", D("10.00"), "UBER"),
        (t(2024, 1, 6, 10), "Centro", D("20.00"), "UBER"),
        (t(2024, 1, 7, 23, 59), "Centro", D("30.00"), "UBER"),
        (t(2024, 1, 2, 10), "Centro", D("999.00"), "OTHER"),
        (t(2023, 12, 1, 10), "Centro", D("-5.00"), "UBER"),
        (t(2024, 1, 10, 10), "Centro", D("-7.00"), "UBER"),
    ]
    bank = bank or [
        (1, date(2024, 1, 3), D("100.00"), "UBER"),
        (2, date(2024, 1, 3), D("100.00"), "UBER"),
        (3, date(2024, 1, 3), D("100.00"), "UBER"),
        (4, date(2024, 1, 4), D("85.33"), "UBER"),
        (5, date(2024, 1, 4), D("2999.99"), "UBER"),
        (6, date(2024, 1, 5), D("1040.00"), "UBER"),
        (7, date(2024, 1, 5), D("900.00"), "UBER"),
        (8, date(2024, 1, 9), D("60.00"), "UBER"),
        (9, date(2024, 1, 9), D("0.00"), "UBER"),
        (10, date(2024, 1, 9), D("60.00"), "OTHER"),
        (11, date(2023, 12, 29), D("50.00"), "UBER"),
    ]
    orders = spark.createDataFrame(
        [(i, f, s, p, pl, f + timedelta(hours=12)) for i, (f, s, p, pl) in enumerate(sales)],
        ddl("platform_orders"),
    )
    movements = spark.createDataFrame(
        [(i, f, tot, c, "x") for i, f, tot, c in bank], ddl("bank_movements")
    )
    return dict(
        platform_orders=orders,
        bank_movements=movements,
        treasury_calendar=spark.createDataFrame(calendar, ddl("treasury_calendar")),
        branch_catalog=spark.createDataFrame(branches, ddl("branch_catalog")),
        ledger_accounts=spark.createDataFrame(accounts, ddl("ledger_accounts")),
    )


@pytest.fixture(scope="module")
def run(spark):
    return Reconciliation.from_frames(spark, PARAMS, **frames(spark))


def test_lines(run):
    got = [
        (
            str(r.FechaPago),
            r.BancoIds,
            r.Sucursal,
            r.FuenteMapeo,
            r.ImporteBancoSuc,
            r.ImporteEsperadoSuc,
            r.VarCalc,
            r.TipoObs,
        )
        for r in run.lines.collect()
    ]
    want = [
            ("2024-01-03", "1", "Centro", "CAT_UBER", D("100.00"), D("100.00"), D("0.00"), "OK"),
            ("2024-01-03", "2", "Norte", "CAT_UBER", D("100.00"), D("100.00"), D("0.00"), "OK"),
            ("2024-01-03", "3", None, "NO_APLICA", D("100.00"), None, D("100.00"), "SOBRANTE_EN_BANCO"),
            ("2024-01-04", "4", "Centro", "CAT_UBER", D("85.33"), D("100.00"), D("-14.67"), "OK_FEE"),
            ("2024-01-04", "5", "Este", "SIN_MAPEO", D("2999.99"), D("3000.00"), D("-0.01"), "OK"),
            ("2024-01-04", None, "Norte", "CAT_UBER", D("0.00"), D("-20.00"), D("20.00"), "PENDIENTE"),
            ("2024-01-05", "6", "Centro", "CAT_UBER", D("1040.00"), D("1000.00"), D("40.00"), "CON_DIFERENCIA"),
            ("2024-01-05", "7", None, "NO_APLICA", D("900.00"), None, D("900.00"), "SOBRANTE_EN_BANCO"),
            ("2024-01-09", "8", "Centro", "CAT_UBER", D("60.00"), D("60.00"), D("0.00"), "OK"),
    ]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_tiers(run):
    obs = {r.BancoIds: r.Observacion for r in run.cascade.pairs.collect()}
    assert obs == {
        "1": "UBER exact match",
        "2": "UBER exact match",
        "8": "UBER exact match",
        "4": "UBER fee match",
        "5": "UBER remanente match",
        "6": "UBER remanente match",
    }
    left = {r.Sucursal: r.ImporteEsperado for r in run.cascade.expected_left.collect()}
    assert left == {"Sur": D("2000.00"), "Norte": D("1100.00")}


def test_totals(run):
    got = {
        str(r.FechaPago): (r.TotalBanco, r.TotalEsperado, r.VariacionGrupo)
        for r in run.totals.collect()
    }
    assert got == {
        "2024-01-03": (D("300.00"), D("200.00"), D("100.00")),
        "2024-01-04": (D("3085.32"), D("3080.00"), D("5.32")),
        "2024-01-05": (D("1940.00"), D("1000.00"), D("940.00")),
        "2024-01-09": (D("60.00"), D("60.00"), D("0.00")),
    }


def test_journal(run):
    rows = run.journal.collect()
    assert len(rows) == 17
    assert sum(1 for r in rows if r.TipoLinea == "BANCO_CARGO") == 8
    assert sum(r.Debe for r in rows) == D("5385.32")
    assert sum(r.Haber for r in rows) == D("5385.32")
    rastreos = {r.Rastreo for r in rows}
    assert "UBER|2024-01-09|Centro|2024-01-05" in rastreos
    credit_codes = {r.CodigoCuenta for r in rows if r.TipoLinea == "AGREGADOR_ABONO"}
    assert credit_codes == {"1130"}


def test_fanout_multiplies_by_business_days(spark):
    run = Reconciliation.from_frames(spark, PARAMS.with_(calendar_fanout=True), **frames(spark))
    weekend = [
        r.ImporteEsperado
        for r in run.expected.collect()
        if str(r.FechaBase) == "2024-01-05" and r.SucursalOrigen == "Centro"
    ]
    assert weekend == [D("120.00")]


def test_snapshot_date_without_deposits(spark):
    run = Reconciliation.from_frames(spark, PARAMS.with_(as_of=date(2024, 4, 15)), **frames(spark))
    lines = run.lines.collect()
    assert [(r.TipoObs, r.ImporteEsperadoSuc) for r in lines] == [("PENDIENTE", D("-20.00"))]


def test_missing_and_doubled_accounts(spark):
    none = Reconciliation.from_frames(
        spark, PARAMS, **frames(spark, accounts=[(" uber ", "1130", "Platform", 1)])
    )
    assert {r.TipoLinea for r in none.journal.collect()} == {"AGREGADOR_ABONO"}
    two = Reconciliation.from_frames(
        spark,
        PARAMS,
        **frames(
            spark,
            accounts=[
                ("BANCO_bbva326", "1020", "Bank", 1),
                ("BANCO_bbva326", "1021", "Bank 2", 1),
                (" uber ", "1130", "Platform", 1),
            ],
        ),
    )
    assert sum(1 for r in two.journal.collect() if r.TipoLinea == "BANCO_CARGO") == 16
