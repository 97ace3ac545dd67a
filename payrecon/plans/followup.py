"""Jobs that follow a reconciliation up: audits, adjustments, statements and the branch master."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import DEFAULT_PARAMS, ReconParams
from payrecon.operators import branch_master as bm
from payrecon.operators import followup as fu
from payrecon.operators import journal as jr
from payrecon.operators import settlements as st
from payrecon.plans.reconciliation import Reconciliation
from payrecon.session import cut_lineage
from payrecon.sources.tables import Tables

MONTH_CLOSE = datetime(2026, 3, 1)


def merge_branch_master(spark, data_dir) -> DataFrame:
    """One record per real branch, with all its ids, names and aliases."""
    return bm.merge_branch_master(Tables(spark, data_dir).branch_catalog)


def branch_report_gaps(spark, data_dir) -> DataFrame:
    """Runs of days on which a branch reported no orders."""
    t = Tables(spark, data_dir)
    return fu.branch_report_gaps(t.platform_orders, t.branch_catalog)


def trace_orders(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Every platform order with its payout and the deposits that paid it."""
    run = Reconciliation(spark, data_dir, params)
    return fu.trace_orders(run.tables.platform_orders, run.expected, run.cascade.pairs, params)


def order_net_receipts(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """What the platform really paid for each order of a paid payout."""
    run = Reconciliation(spark, data_dir, params)
    return fu.order_net_receipts(run.tables.platform_orders, run.expected, run.cascade.pairs, params)


def deposit_delay_profile(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per branch, how many business days late deposits of an unpaid payout's amount came."""
    run = Reconciliation(spark, data_dir, params)
    return fu.deposit_delay_profile(run.cascade.deposits_left, run.cascade.expected_left, run.tables.treasury_calendar)


def settle_late_deposits(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Unpaid payouts cleared with later deposits of the same amount, and what stays open."""
    run = Reconciliation(spark, data_dir, params)
    return fu.settle_late_deposits(run.cascade.deposits_left, run.cascade.expected_left, params)


def branch_receivables(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly statement of what the platform owes each branch."""
    run = Reconciliation(spark, data_dir, params)
    return fu.branch_receivables(run.expected, run.cascade.pairs, params)


def post_close_adjustments(spark, data_dir, params: ReconParams = DEFAULT_PARAMS, close: datetime = MONTH_CLOSE, tables=None) -> DataFrame:
    """Reversals and new entries for a journal posted at ``close``, after late order reports.

    The posted journal knew only the orders received before the close.  Matching never
    crosses pay dates, so only the dates before the close that a later report touched are
    reconciled again, once as posted and once as they stand now.
    """
    t = tables or Tables(spark, data_dir)
    late = F.col("Recibido") >= F.lit(close).cast("timestamp_ntz")

    def payouts(orders: DataFrame) -> DataFrame:
        return st.expected_settlements(orders, t.treasury_calendar, t.branch_catalog, params)

    touched = payouts(t.platform_orders.where(late)).where(F.col("FechaPago") < F.lit(close.date())).select("FechaPago").distinct()
    touched = cut_lineage(touched, "touched-dates")
    bank = t.bank_movements.join(touched, F.col("Fecha") == F.col("FechaPago"), "left_semi")

    def journal(orders: DataFrame) -> DataFrame:
        expected = payouts(orders).join(touched, "FechaPago", "left_semi")
        return Reconciliation.from_frames(spark, params, expected=expected, bank_movements=bank, ledger_accounts=t.ledger_accounts).journal

    return jr.journal_changes(journal(t.platform_orders.where(~late)), journal(t.platform_orders))
