"""Tracing, delays, receivables, report gaps and adjustments, on hand-worked and made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.operators import followup as fu
from payrecon.operators.calendar import attach_next_business_day, count_business_days
from payrecon.operators.journal import ENTRY_COLUMNS
from payrecon.plans import followup as jobs
from payrecon.plans.followup_sql import BRANCH_REPORT_GAPS_SQL
from payrecon.plans.reconciliation import Reconciliation, expected_settlements
from payrecon.sources.tables import Tables, ddl
from tests.compare import assert_same_rows, bag
from tests.conftest import data_dir
from tests.test_golden_reconciliation import PARAMS, frames

EXPECTED = "FechaPago date, SucursalOrigen string, FechaBase date, Sucursal string, IdSuc bigint, Segmento string, FuenteMapeo string, Rastreo string, ImporteEsperado decimal(18,2)"
JAN = lambda d: date(2024, 1, d)


# ------------------------------------------------------------ business days


def test_missing_calendar_days_change_no_pay_date(spark):
    business = [JAN(d) for d in (2, 3, 5, 9)]
    whole = [(JAN(d), int(JAN(d) in business)) for d in range(1, 11)]
    days = spark.createDataFrame([(date(2023, 12, 1) + timedelta(days=i),) for i in range(60)] + [(None,)], "anchor date")
    want = {r[0]: min((b for b in business if r[0] and b >= r[0]), default=None) for r in days.collect()}
    for calendar in (whole, [r for r in whole if r[1]], [r for r in whole if r[0] not in (JAN(4), JAN(8))]):
        got = attach_next_business_day(days, "anchor", spark.createDataFrame(calendar, ddl("treasury_calendar")), how="left").collect()
        assert {r["anchor"]: r["FechaPago"] for r in got} == want


def test_business_days_between_any_two_dates(spark):
    business = [JAN(d) for d in (2, 3, 5, 9)]
    calendar = spark.createDataFrame([(b, 1) for b in business] + [(JAN(4), 0)], ddl("treasury_calendar"))
    days = [date(2023, 12, 30) + timedelta(days=i) for i in range(14)]
    pairs = spark.createDataFrame([(a, b) for a in days for b in days if a <= b] + [(JAN(1), None)], "a date, b date")
    for r in count_business_days(pairs, "a", "b", calendar, "n").collect():
        assert r["n"] == (sum(r["a"] < d <= r["b"] for d in business) if r["b"] else None)


# ------------------------------------------------------------ orders and deposits


def test_orders_lead_to_their_deposits(spark):
    run = Reconciliation.from_frames(spark, PARAMS, **frames(spark))
    rows = fu.trace_orders(run.tables.platform_orders, run.expected, run.cascade.pairs, PARAMS).collect()
    got = {r["IdPedido"]: (r["FechaPago"], r["ImporteEsperado"], r["Estado"], r["Depositos"]) for r in rows}
    assert len(rows) == 14
    assert got == {
        0: (JAN(3), D("100.00"), "PAGADO", [1]),
        1: (JAN(3), D("100.00"), "PAGADO", [2]),
        2: (JAN(3), D("2000.00"), "SIN_PAGO", []),
        3: (JAN(4), D("100.00"), "PAGADO", [4]),
        4: (JAN(4), D("-20.00"), "PENDIENTE", []),
        5: (JAN(4), D("3000.00"), "PAGADO", [5]),
        6: (JAN(5), D("1000.00"), "PAGADO", [6]),
        7: (JAN(5), D("1100.00"), "SIN_PAGO", []),
        8: (JAN(9), D("60.00"), "PAGADO", [8]),
        9: (JAN(9), D("60.00"), "PAGADO", [8]),
        10: (JAN(9), D("60.00"), "PAGADO", [8]),
        11: (None, None, "FUERA", []),  # another platform
        12: (None, None, "FUERA", []),  # before the window
        13: (None, None, "FUERA", []),  # no business day follows
    }


def test_traced_orders_without_amount_name_or_date(spark):
    sales = [(datetime(2024, 1, 2), None, D("5.00"), "UBER"), (datetime(2024, 1, 2), "Sur", None, "UBER"), (None, "Sur", D("1.00"), "UBER"), (datetime(2024, 1, 2), "Sur", D("1.00"), None)]
    given = frames(spark, bank=[(8, JAN(3), D("5.00"), "UBER"), (7, JAN(3), D("5.00"), "UBER")])
    orders = [(i, *row, datetime(2024, 1, 9)) for i, row in enumerate(sales)]
    given["platform_orders"] = spark.createDataFrame(orders * 2, ddl("platform_orders"))
    run = Reconciliation.from_frames(spark, PARAMS, **given)
    rows = fu.trace_orders(run.tables.platform_orders, run.expected, run.cascade.pairs, PARAMS).collect()
    # The nameless payout of 10.00 finds its deposits by the nearest amount; it has no trace key.
    assert Counter((r["IdPedido"], r["Estado"], tuple(r["Depositos"])) for r in rows) == {(0, "PAGADO", (7,)): 2, (1, "SIN_IMPORTE", ()): 2, (2, "FUERA", ()): 2, (3, "FUERA", ()): 2}


def test_receipts_are_spread_over_orders(spark):
    amounts = [D("10.01"), D("20.02"), None, D("-3.33"), D("33.33"), D("0.07")] * 5
    sales = [(datetime(2024, 1, 2, 8), "Centro", a, "UBER") for a in amounts] + [(datetime(2024, 1, 2, 8), "Sur", D(2000), "UBER"), (datetime(2024, 1, 3), "Norte", a1 := D(50), "UBER"), (datetime(2024, 1, 3), "Norte", -a1 - 1, "UBER")]
    given = frames(spark, sales=sales, bank=[(1, JAN(3), D("287.65"), "UBER"), (2, JAN(4), D(49), "UBER")])
    # The refund of 51.00 is delivered once and the sale of 50.00 three times, so the payout is positive.
    orders = given["platform_orders"]
    orders = orders.unionByName(orders.where("Sucursal = 'Norte' and PagoSucursal > 0")).unionByName(orders.where("Sucursal = 'Norte' and PagoSucursal > 0"))
    run = Reconciliation.from_frames(spark, PARAMS, **given | {"platform_orders": orders})
    rows = fu.order_net_receipts(orders, run.expected, run.cascade.pairs, PARAMS).collect()
    centre = {r["IdPedido"]: r["Neto"] for r in rows if "Centro" in r["Rastreo"]}
    total = sum(a or 0 for a in amounts)
    assert sorted(centre) == list(range(30)) and sum(centre.values()) == D("287.65")
    assert all(abs(centre[i] - D("287.65") * (a or 0) / total) <= D("0.01") for i, a in enumerate(amounts))
    assert [(r["IdPedido"], r["Neto"]) for r in sorted(rows) if "Norte" in r["Rastreo"]] == [(31, None), (32, None)]
    assert len(rows) == 32


def test_every_order_is_traced_once_per_payout(spark):
    path = data_dir("odd")
    params = ReconParams()
    payouts = defaultdict(set)
    for r in expected_settlements(spark, path).collect():
        payouts[r["SucursalOrigen"], r["FechaBase"]].add((r["FechaPago"], r["Rastreo"], r["ImporteEsperado"]))
    want = Counter()
    for r in Tables(spark, path).platform_orders.collect():
        day = r["Fecha"] and r["Fecha"].date()
        kept = day and day >= params.sales_cutoff and r["Plataforma"] == "UBER"
        base = kept and day - timedelta(days=max(day.weekday() - 4, 0))
        want.update((r["IdPedido"], *p) for p in (payouts.get((r["Sucursal"], base)) or [(None, None, None)]))
    got = jobs.trace_orders(spark, path).collect()
    assert Counter((r["IdPedido"], r["FechaPago"], r["Rastreo"], r["ImporteEsperado"]) for r in got) == want


def test_platform_labels_may_be_compared_without_case(spark):
    given = frames(spark, sales=[(datetime(2024, 1, 2), "Sur", D("5.00"), x) for x in ("uber", "Úber", "OTHER", "UBER")])
    params = PARAMS.with_(accent_insensitive=True)
    run = Reconciliation.from_frames(spark, params, **given)
    rows = fu.trace_orders(run.tables.platform_orders, run.expected, run.cascade.pairs, params).collect()
    assert sorted(r["Estado"] for r in rows) == ["FUERA", "PAGADO", "PAGADO", "PAGADO"]


def test_delays_match_brute_force(spark):
    draw = random.Random(3)
    business = [date(2024, 1, 1) + timedelta(days=i) for i in range(60) if i % 7 < 5 and i % 11]
    calendar = spark.createDataFrame([(b, 1) for b in business], ddl("treasury_calendar"))
    # Made-up rows: half of both sides have one very common amount.
    amount = lambda: D(draw.choice([10] * 5 + [11, 12, 13, 14, 15]))
    day = lambda: date(2024, 1, 1) + timedelta(days=draw.randint(0, 70))
    payouts = [(day(), None, None, draw.choice(["x", "X", None]), draw.choice([1, None]), None, None, None, amount()) for _ in range(300)]
    deposits = [(i, day(), amount()) for i in range(60)]
    want = defaultdict(lambda: [0, D(0)])
    for pay, _, _, name, i, _, _, _, importe in payouts:
        later = min((d for _, d, a in deposits if a == importe and d > pay), default=None)
        group = want[i, name, sum(pay < b <= later for b in business) if later else None]
        group[0] += 1
        group[1] += importe
    left = spark.createDataFrame(deposits, "BancoId bigint, FechaPago date, ImporteBanco decimal(18,2)")
    got = fu.deposit_delay_profile(left, spark.createDataFrame(payouts, EXPECTED), calendar).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == dict(want)


def test_late_deposits_settle_the_oldest_payout(spark):
    draw = random.Random(12)
    params = ReconParams(as_of=date(2024, 3, 15))
    day = lambda: date(2023, 12, 28) + timedelta(days=draw.randint(0, 25))
    # Made-up rows: few amounts and dates, so that queues form on both sides; some rows repeat.
    payouts = [(day(), None, None, "s", draw.choice([None, 1, 2]), None, None, draw.choice([None, "r1", "r2", "R3"]), D(draw.randint(1, 4))) for _ in range(120)]
    deposits = [(i, day(), D(draw.randint(1, 5))) for i in range(70)]
    waiting = sorted({(p[0], p[7], p[4] is not None, p[4] or 0, p[8]) for p in payouts if p[7] and p[0] >= params.bank_cutoff})
    want = set()
    for i, paid, amount in sorted(deposits, key=lambda d: (d[1], d[0])):
        first = next((p for p in waiting if p[4] == amount and p[0] < paid), None)
        if first:
            waiting.remove(first)
        want.add((*((first[0], first[3] or None, "s", first[1]) if first else (None,) * 4), amount, i, paid))
    want |= {(p[0], p[3] or None, "s", p[1], p[4], None, None) for p in waiting}
    left = spark.createDataFrame(deposits + deposits[:9], "BancoId bigint, FechaPago date, ImporteBanco decimal(18,2)")
    got = [tuple(r) for r in fu.settle_late_deposits(left, spark.createDataFrame(payouts + payouts[:9], EXPECTED), params).collect()]
    assert len(got) == len(want) and set(got) == want


def test_receivables_run_through_idle_months(spark):
    params = ReconParams(as_of=date(2024, 3, 15))
    rows = [(date(2023, 12, 30), 1, "a", "9"), (JAN(5), 1, "a", "100"), (JAN(9), 1, "a", "-20"), (date(2024, 3, 1), 1, "a", None), (date(2024, 2, 1), None, "b", "7"), (date(2024, 2, 1), None, "b", "7"), (date(2024, 4, 2), 2, None, "0")]
    expected = spark.createDataFrame([(d, None, None, name, i, None, None, None, a and D(a)) for d, i, name, a in rows], EXPECTED)
    pairs = spark.createDataFrame([(JAN(5), 1, "a", D("86.08")), (date(2024, 2, 1), None, "b", D("7"))], "FechaPago date, IdSuc bigint, Sucursal string, ImporteBancoSuc decimal(18,2)")
    got = {tuple(r[:3]): [str(v) for v in r[3:]] for r in fu.branch_receivables(expected, pairs, params).collect()}
    assert got == {
        (1, "a", "2024-01"): ["0.00", "80.00", "86.08", "-6.08"],
        (1, "a", "2024-02"): ["-6.08", "0.00", "0.00", "-6.08"],
        (1, "a", "2024-03"): ["-6.08", "0.00", "0.00", "-6.08"],
        (1, "a", "2024-04"): ["-6.08", "0.00", "0.00", "-6.08"],
        (None, "b", "2024-02"): ["0.00", "14.00", "7.00", "7.00"],
        (None, "b", "2024-03"): ["7.00", "0.00", "0.00", "7.00"],
        (None, "b", "2024-04"): ["7.00", "0.00", "0.00", "7.00"],
        (2, None, "2024-04"): ["0.00", "0.00", "0.00", "0.00"],
    }
    assert fu.branch_receivables(expected.limit(0), pairs.limit(0), params).count() == 0


# ------------------------------------------------------------ missing reports


def test_gaps_between_reports(spark):
    at = lambda m, d: datetime(2024, m, d, 23, 59)
    rows = [(at(1, 30), "Centro", "UBER"), (at(1, 30), "ue-centro", "OTHER"), (at(2, 2), "ue-centro", None), (at(2, 3), "Norte", "UBER"), (at(2, 6), None, "UBER"), (None, "Norte", "UBER"), (at(2, 5), "nowhere", "UBER"), (at(1, 1), "Este", "UBER")]
    orders = spark.createDataFrame([(i, f, s, D(1), p, at(3, 1)) for i, (f, s, p) in enumerate(rows)], ddl("platform_orders"))
    branches = frames(spark)["branch_catalog"]
    got = sorted(tuple(r) for r in fu.branch_report_gaps(orders, branches).collect())
    feb = lambda d: date(2024, 2, d)
    assert got == [(1, JAN(31), feb(1), 2, False), (1, feb(3), feb(6), 4, True), (2, feb(4), feb(6), 3, True)]
    assert fu.branch_report_gaps(orders.limit(0), branches).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_match_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(jobs.branch_report_gaps(spark, path), BRANCH_REPORT_GAPS_SQL, path)


# ------------------------------------------------------------ adjustments


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjustments_turn_the_posted_journal_into_the_current_one(spark, folder):
    t = Tables(spark, data_dir(folder))
    known = {name: getattr(t, name) for name in ("bank_movements", "treasury_calendar", "branch_catalog", "ledger_accounts")}
    before = F.col("FechaPago") < F.lit(date(2026, 3, 1))

    def journal(orders):
        return bag(tuple(r) for r in Reconciliation.from_frames(spark, ReconParams(), platform_orders=orders, **known).journal.where(before).select(*ENTRY_COLUMNS).collect())

    posted, current = journal(t.platform_orders.where(F.col("Recibido") < "2026-03-01")), journal(t.platform_orders)
    rows = jobs.post_close_adjustments(spark, data_dir(folder)).collect()
    changes = {kind: bag(tuple(r[1:]) for r in rows if r["Ajuste"] == kind) for kind in ("REVERSO", "ALTA")}
    assert rows and changes["REVERSO"] == posted - current and changes["ALTA"] == current - posted
