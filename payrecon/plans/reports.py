"""Report and data-quality jobs over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from payrecon.config import DEFAULT_PARAMS, ReconParams
from payrecon.operators import branches as br
from payrecon.operators import forecast as fc
from payrecon.operators import matching as mt
from payrecon.operators import reports as rp
from payrecon.operators import settlements as st
from payrecon.operators import suggestions as sg
from payrecon.plans.reconciliation import Reconciliation
from payrecon.session import cut_lineage
from payrecon.sources.tables import Tables


HISTORY_START = date(1900, 1, 1)


def status_counts_by_date(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date and status: lines and the money they hold."""
    return rp.status_counts_by_date(Reconciliation(spark, data_dir, params).lines)


def branch_variance_by_month(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per branch and month: bank, expected, variance and lines that differ."""
    return rp.branch_variance_by_month(Reconciliation(spark, data_dir, params).lines)


def segment_settlement_summary(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per segment and status: lines and variance."""
    return rp.segment_settlement_summary(Reconciliation(spark, data_dir, params).lines)


def platform_fee_by_month(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per month, what the platform kept on fee-difference lines."""
    return rp.platform_fee_by_month(Reconciliation(spark, data_dir, params).lines, params)


def fee_band_drift(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per month, how fee-tier and nearest-tier gaps sit around the fee band."""
    return rp.fee_band_drift(Reconciliation(spark, data_dir, params).cascade.pairs, params)


def unmatched_expected_aging(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Age buckets of expected payouts never paid."""
    c = Reconciliation(spark, data_dir, params).cascade
    return rp.unmatched_expected_aging(mt.remainders(c.deposits_left, c.expected_left), params.as_of)


def surplus_deposits_by_month(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per month, deposits that no expected payout explained."""
    return rp.surplus_deposits_by_month(Reconciliation(spark, data_dir, params).exceptions, params)


def top_variance_lines(spark, data_dir, params: ReconParams = DEFAULT_PARAMS, top: int = 100) -> DataFrame:
    """Lines with the largest absolute variance, ties at the boundary kept."""
    return rp.top_variance_lines(Reconciliation(spark, data_dir, params).lines, top)


def branch_match_rate(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per resolved branch: paired and unpaid positive expected payouts."""
    c = Reconciliation(spark, data_dir, params).cascade
    return rp.branch_match_rate(c.pairs, mt.remainders(c.deposits_left, c.expected_left))


def expected_vs_bank_daily(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date: all positive expected payouts against all platform deposits."""
    run = Reconciliation(spark, data_dir, params)
    return rp.expected_vs_bank_daily(st.positive_expected(run.expected), run.deposits)


def payout_lag_profile(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Calendar days from base date to pay date, by weekday of the base date."""
    return rp.payout_lag_profile(Reconciliation(spark, data_dir, params).expected)


def holiday_shifted_payouts(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date, expected payouts a holiday pushed later."""
    return rp.holiday_shifted_payouts(Reconciliation(spark, data_dir, params).expected)


def late_order_reports(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date, orders reported after their payout was due."""
    t = Tables(spark, data_dir)
    return rp.late_order_reports(t.platform_orders, t.treasury_calendar, params)


def daily_branch_sales(spark, data_dir) -> DataFrame:
    """Daily orders and amounts per platform and raw branch name."""
    return rp.daily_branch_sales(Tables(spark, data_dir).platform_orders)


def bank_classification_summary(spark, data_dir) -> DataFrame:
    """Per bank classification and month: counts, totals and odd amounts."""
    return rp.bank_classification_summary(Tables(spark, data_dir).bank_movements)


def pending_payouts_by_branch(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per branch, expected payouts that came out zero or negative."""
    return rp.pending_payouts_by_branch(Reconciliation(spark, data_dir, params).expected)


def unmapped_branch_names(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Raw branch names whose payouts found no active branch."""
    return rp.unmapped_branch_names(Reconciliation(spark, data_dir, params).expected)


def trace_key_collisions(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Expected payouts sharing a trace key."""
    return rp.trace_key_collisions(Reconciliation(spark, data_dir, params).expected)


def branch_name_conflicts(spark, data_dir) -> DataFrame:
    """Raw names reaching more than one active branch row."""
    t = Tables(spark, data_dir)
    return br.branch_name_conflicts(t.platform_orders, t.branch_catalog)


def bank_duplicate_movements(spark, data_dir) -> DataFrame:
    """Bank movement ids delivered more than once."""
    return rp.bank_duplicate_movements(Tables(spark, data_dir).bank_movements)


def repeated_orders(spark, data_dir) -> DataFrame:
    """Platform orders delivered more than once."""
    return rp.repeated_orders(Tables(spark, data_dir).platform_orders)


def journal_account_totals(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly debit and credit totals per ledger account."""
    return rp.journal_account_totals(Reconciliation(spark, data_dir, params).journal)


def approx_distinct_names_by_day(spark, data_dir) -> DataFrame:
    """Approximate distinct raw branch names per operation date."""
    return rp.approx_distinct_names_by_day(Tables(spark, data_dir).platform_orders)


def approx_deposit_quantiles(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposits per month."""
    return rp.approx_deposit_quantiles(Reconciliation(spark, data_dir, params).deposits)


def approx_top_branches(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Raw branch names with the most platform orders."""
    return rp.approx_top_branches(Tables(spark, data_dir).platform_orders, params)


def payout_forecast(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Each branch's expected payouts for the coming weeks from all payouts it ever had."""
    t = Tables(spark, data_dir)
    history = st.expected_settlements(t.platform_orders, t.treasury_calendar, t.branch_catalog, params.with_(sales_from=HISTORY_START))
    return fc.payout_forecast(cut_lineage(history, "payout-history"), t.treasury_calendar)


def unmapped_name_suggestions(spark, data_dir) -> DataFrame:
    """Closest active branch for each raw branch name that resolved to none."""
    t = Tables(spark, data_dir)
    resolution = br.branch_resolution(t.platform_orders, t.branch_catalog)
    return sg.unmapped_name_suggestions(resolution, t.branch_catalog)
