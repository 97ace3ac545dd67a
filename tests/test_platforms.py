"""All platforms in one run against one run for each platform."""

from datetime import date, datetime
from decimal import Decimal as D

from payrecon.operators.platforms import reconcile_platforms
from payrecon.plans.reconciliation import Reconciliation
from tests.compare import bag
from tests.test_golden_reconciliation import PARAMS, frames

TABLES = ["platform_orders", "bank_movements", "treasury_calendar", "branch_catalog", "ledger_accounts"]


def test_each_platform_is_reconciled_as_if_alone(spark):
    day = lambda d, h=9: datetime(2024, 1, d, h)
    # Made-up rows: three platforms with equal amounts on equal days, one known to the bank only.
    sales = [(day(2), "Centro", D(100), "UBER"), (day(2), "Centro", D(100), "OTHER"), (day(2), "Norte", D("113.92"), "OTHER"), (day(3), "Sur", D(-4), "OTHER"), (day(3), None, D(50), "uber"), (day(3), "Sur", D(70), None)]
    bank = [(1, date(2024, 1, 3), D(100), "OTHER"), (2, date(2024, 1, 3), D(100), "UBER"), (3, date(2024, 1, 3), D(100), "OTHER"), (4, date(2024, 1, 4), D(55), "uber"), (5, date(2024, 1, 4), D(9), "OTHER"), (6, date(2024, 1, 4), D(9), "TPV")]
    accounts = [("BANCO_bbva326", "1020", "Bank", 1), (" uber ", "1130", "Platform", 1), ("other", "1140", "Second", 1), ("Other ", "1141", "Third", 1), ("UBER", "9999", "Old", 0)]
    given = frames(spark, sales=sales, bank=bank, accounts=accounts)
    journal = reconcile_platforms(*(given[t] for t in TABLES), PARAMS)
    got = bag(tuple(r) for r in journal.collect())
    alone = [Reconciliation.from_frames(spark, PARAMS.with_(platform=p, platform_account_key=p.upper()), **given).journal for p in ("UBER", "OTHER", "uber")]
    assert journal.columns == alone[0].columns
    assert got == sum((bag(tuple(r) for r in j.collect()) for j in alone), bag([]))
    # By hand: the second platform's exact pair, fee pair and unused deposit, each with two credits, and its pending payout.
    second = sorted((r["Observacion"], r["BancoIds"] or "", r["CodigoCuenta"]) for r in journal.where("Agregador = 'OTHER'").collect())
    want = [("OTHER esperado negativo/0 (pendiente)", "", c) for c in ("1140", "1141")]
    for label, movement in (("exact match", "1"), ("fee match", "3"), ("sobrante banco (sin match)", "5")):
        want += [(f"OTHER {label}", movement, c) for c in ("1020", "1140", "1141")]
    assert second == sorted(want)
