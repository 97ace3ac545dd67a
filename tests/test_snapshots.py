"""Snapshots of later dates repeat only the work that their cutoffs change."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from payrecon.config import DEFAULT_PARAMS
from payrecon.plans import reconciliation as rc
from payrecon.sources.tables import ddl


def _write(spark, folder):
    """Made-up tables: a branch with orders every day, each payout paid in full."""
    days = [date.fromordinal(date(2025, 10, 1).toordinal() + i) for i in range(120)]
    orders = [(i, datetime(d.year, d.month, d.day, 12), "Norte", Decimal(100 + i), "UBER", None) for i, d in enumerate(days)]
    moves = [(i, d, Decimal(100 + i), "UBER", None) for i, d in enumerate(days)]
    tables = {
        "platform_orders": orders,
        "bank_movements": moves,
        "treasury_calendar": [(d, int(d.weekday() < 5)) for d in days],
        "branch_catalog": [("Norte", None, 1, "A", "1")],
        "ledger_accounts": [("BANCO_bbva326", "1", "Banco", 1), ("UBER", "2", "Uber", 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ddl(name)).write.parquet(f"{folder}/{name}.parquet")


def test_each_snapshot_is_the_journal_of_its_date(spark, scratch):
    _write(spark, scratch)
    dates = [date(2026, 1, 5), date(2026, 2, 2), date(2026, 2, 9), date(2026, 3, 2)]
    got = rc.reconcile_snapshots(spark, scratch, dates)
    for d in dates:
        alone = rc.reconcile(spark, scratch, DEFAULT_PARAMS.with_(as_of=d), view_name=None)
        assert Counter(map(tuple, got.where(got.AsOf == d).drop("AsOf").collect())) == Counter(map(tuple, alone.collect()))


def test_a_later_cutoff_reconciles_only_the_dates_it_changes(spark, scratch):
    _write(spark, scratch)
    first = rc.Reconciliation(spark, scratch, DEFAULT_PARAMS.with_(as_of=date(2026, 1, 5)))
    later = DEFAULT_PARAMS.with_(as_of=date(2026, 2, 2))
    changed, run = rc.later_cutoff(first, later)
    assert max(changed) < later.bank_cutoff
    assert {r[0] for r in run.lines.select("FechaPago").distinct().collect()} <= set(changed)
