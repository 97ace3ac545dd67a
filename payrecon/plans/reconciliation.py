"""The settlement reconciliation as jobs over a data folder."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import DEFAULT_PARAMS, ReconParams
from payrecon.functions.dates import base_date
from payrecon.operators import branches as br
from payrecon.operators import calendar as cal
from payrecon.operators import journal as jr
from payrecon.operators import matching as mt
from payrecon.operators import platforms as pf
from payrecon.operators import settlements as st
from payrecon.session import cut_lineage
from payrecon.sources.sinks import replace_partitions, write_partitioned
from payrecon.sources.tables import Tables

JOURNAL_VIEW = "conciliacion_agregador"


class Reconciliation:
    """One reconciliation run: inputs, parameters and every stage, each built once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        params: ReconParams = DEFAULT_PARAMS,
        tables=None,
        expected: DataFrame | None = None,
    ):
        self.spark = spark
        self.params = params
        self.tables = tables if tables is not None else Tables(spark, data_dir)
        if expected is not None:
            self.__dict__["expected"] = cut_lineage(expected, "expected")

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        params: ReconParams = DEFAULT_PARAMS,
        expected: DataFrame | None = None,
        **frames,
    ):
        """A run over DataFrames given by table name instead of a data folder.

        ``expected`` supplies ready expected payouts instead of orders.
        """
        return cls(spark, None, params, tables=SimpleNamespace(**frames), expected=expected)

    @cached_property
    def deposits(self) -> DataFrame:
        return cut_lineage(
            st.bank_deposits(self.tables.bank_movements, self.params), "deposits"
        )

    @cached_property
    def expected(self) -> DataFrame:
        t = self.tables
        return cut_lineage(
            st.expected_settlements(
                t.platform_orders, t.treasury_calendar, t.branch_catalog, self.params
            ),
            "expected",
        )

    @cached_property
    def cascade(self) -> mt.CascadeResult:
        return mt.match_cascade(self.deposits, st.positive_expected(self.expected), self.params)

    @cached_property
    def exceptions(self) -> DataFrame:
        return jr.settlement_exceptions(
            st.pending_expected(self.expected), self.cascade.deposits_left, self.params
        )

    @cached_property
    def lines(self) -> DataFrame:
        outcomes = self.cascade.pairs.select(*mt.PAIR_COLUMNS).unionByName(self.exceptions)
        return cut_lineage(jr.reconciliation_lines(outcomes, self.params), "lines")

    @cached_property
    def totals(self) -> DataFrame:
        return jr.settlement_totals(self.lines)

    @cached_property
    def journal(self) -> DataFrame:
        return jr.journal_lines(
            self.lines, self.tables.ledger_accounts, self.params, self.totals
        )


# ------------------------------------------------------------------ inputs


def bank_deposits(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """The platform's deposits within the rolling window, rounded to cents."""
    return st.bank_deposits(Tables(spark, data_dir).bank_movements, params)


def expected_settlements(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """One expected payout per raw branch name and base date."""
    t = Tables(spark, data_dir)
    return st.expected_settlements(
        t.platform_orders, t.treasury_calendar, t.branch_catalog, params
    )


def expected_settlements_fanout(
    spark, data_dir, params: ReconParams = DEFAULT_PARAMS
) -> DataFrame:
    """Expected payouts with each order counted once per later business day."""
    return expected_settlements(spark, data_dir, params.with_(calendar_fanout=True))


def expected_settlements_ci_ai(
    spark, data_dir, params: ReconParams = DEFAULT_PARAMS
) -> DataFrame:
    """Expected payouts comparing platform and branch names without case or accents."""
    return expected_settlements(spark, data_dir, params.with_(accent_insensitive=True))


def branch_resolution(spark, data_dir) -> DataFrame:
    """Active branch reached by every raw branch name of the orders."""
    t = Tables(spark, data_dir)
    return br.branch_resolution(t.platform_orders, t.branch_catalog)


def pay_dates(spark, data_dir) -> DataFrame:
    """Weekday, base date, anchor and pay date of every operation date."""
    t = Tables(spark, data_dir)
    return cal.pay_dates(t.platform_orders, t.treasury_calendar)


def select_accounts(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """The ledger accounts the journal's debit and credit legs post to."""
    return jr.select_accounts(Tables(spark, data_dir).ledger_accounts, params)


# ------------------------------------------------------------------ matching


def _standalone_inputs(spark, data_dir, params):
    run = Reconciliation(spark, data_dir, params)
    return run.deposits, st.positive_expected(run.expected)


def _public_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(*mt.PAIR_COLUMNS)


def match_exact(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Tier 1 alone on all deposits and positive expected payouts."""
    d, e = _standalone_inputs(spark, data_dir, params)
    return _public_pairs(mt.match_exact(d, e, params))


def match_fee(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Tier 2 alone on all deposits and positive expected payouts."""
    d, e = _standalone_inputs(spark, data_dir, params)
    return _public_pairs(mt.match_fee(d, e, params))


def match_nearest(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Tier 3 alone on all deposits and positive expected payouts."""
    d, e = _standalone_inputs(spark, data_dir, params)
    return _public_pairs(mt.match_nearest(d, e, params))


def match_nearest_iterated(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Nearest-amount matching in rounds until no new mutual pair forms."""
    d, e = _standalone_inputs(spark, data_dir, params)
    return mt.match_nearest_iterated(d, e, params).select(*mt.PAIR_COLUMNS, "Ronda")


def match_cascade(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Every pair of the three tiers, each tier run on what the earlier ones left."""
    return _public_pairs(Reconciliation(spark, data_dir, params).cascade.pairs)


def cascade_remainders(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Positive expected payouts never paired and deposits never used."""
    c = Reconciliation(spark, data_dir, params).cascade
    return mt.remainders(c.deposits_left, c.expected_left)


def count_unmatched(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date, deposits and expected payouts left after the exact and fee tiers."""
    run = Reconciliation(spark, data_dir, params)
    first = mt.match_first_tiers(run.deposits, st.positive_expected(run.expected), params)
    return mt.count_unmatched(first.deposits_left, first.expected_left)


# ------------------------------------------------------------------ lines and journal


def settlement_exceptions(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Pending rows for non-positive payouts and surplus rows for unused deposits."""
    return Reconciliation(spark, data_dir, params).exceptions


def reconciliation_lines(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Consolidated and classified reconciliation lines."""
    return Reconciliation(spark, data_dir, params).lines


def settlement_totals(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """Per pay date and platform: bank total, expected total and variance."""
    return Reconciliation(spark, data_dir, params).totals


def reconcile(
    spark, data_dir, params: ReconParams = DEFAULT_PARAMS, view_name: str | None = JOURNAL_VIEW
) -> DataFrame:
    """The reconciliation journal; also published as a temporary view."""
    journal = Reconciliation(spark, data_dir, params).journal
    if view_name:
        journal.createOrReplaceTempView(view_name)
    return journal


def reconcile_by_platform(spark, data_dir, params: ReconParams = DEFAULT_PARAMS) -> DataFrame:
    """One journal for every platform found in the orders, each against its own deposits."""
    t = Tables(spark, data_dir)
    return pf.reconcile_platforms(
        t.platform_orders, t.bank_movements, t.treasury_calendar, t.branch_catalog, t.ledger_accounts, params
    )


def journal_balance(
    spark, data_dir, params: ReconParams = DEFAULT_PARAMS, fail: bool = True
) -> DataFrame:
    """Per pay date, whether debits and credits each equal the bank total.

    With ``fail`` the job raises when any date does not balance.
    """
    run = Reconciliation(spark, data_dir, params)
    balance = cut_lineage(jr.journal_balance(run.journal, run.totals), "balance")
    return jr.assert_balanced(balance) if fail else balance


def mondays(first: date, last: date) -> list[date]:
    start = first + timedelta(days=(7 - first.weekday()) % 7)
    return [start + timedelta(days=7 * i) for i in range((last - start).days // 7 + 1)]


DEFAULT_SNAPSHOT_DATES = tuple(mondays(date(2026, 1, 5), date(2026, 3, 16)))


def later_cutoff(first: Reconciliation, params: ReconParams) -> tuple[list[date], Reconciliation]:
    """The pay dates whose inputs differ under the later cutoffs of ``params``, and a run over those.

    Later cutoffs take away old deposits and old orders.  A payout keeps all its orders
    when its base date is not before the sales cutoff; of the others only orders of the
    weekend that the cutoff falls into are left, which are summed anew.
    """
    t, sales = first.tables, F.lit(params.sales_cutoff)
    old = first.expected.where(F.col("FechaBase") < sales).select("FechaPago")
    dropped = first.deposits.where(F.col("FechaPago") < F.lit(params.bank_cutoff)).select("FechaPago")
    changed = [r[0] for r in old.unionByName(dropped).distinct().collect()]
    weekend = t.platform_orders.where(base_date(F.to_date("Fecha")) < sales)
    cut = st.expected_settlements(weekend, t.treasury_calendar, t.branch_catalog, params)
    expected = first.expected.where(F.col("FechaBase") >= sales).unionByName(cut)
    run = Reconciliation.from_frames(
        first.spark,
        params,
        expected=expected.where(F.col("FechaPago").isin(changed)),
        bank_movements=t.bank_movements.where(F.col("Fecha").isin(changed)),
        ledger_accounts=t.ledger_accounts,
    )
    return changed, run


def reconcile_snapshots(
    spark,
    data_dir,
    as_of_dates=DEFAULT_SNAPSHOT_DATES,
    params: ReconParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The journal as it stood on each ``as_of`` date, tagged with AsOf.

    A run depends on its as_of only through the two cutoffs, which move by
    month, so dates sharing a month share one run.  Matching never crosses pay
    dates: the earliest cutoffs are reconciled in full, later ones only on the pay
    dates whose inputs they change (:func:`later_cutoff`), and share the rest.  A date
    with no rows contributes none.
    """
    by_cutoff: dict[date, list[date]] = {}
    for d in as_of_dates:
        by_cutoff.setdefault(params.with_(as_of=d).bank_cutoff, []).append(d)
    if not by_cutoff:
        schema = "AsOf date, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}"
            for f in Reconciliation(spark, data_dir, params).journal.schema.fields
        )
        return spark.createDataFrame([], schema)

    def days(dates: list[date]) -> Column:
        return F.array(*[F.lit(d) for d in dates]).cast("array<date>")

    (_, earliest), *later = sorted(by_cutoff.items())
    first = Reconciliation(spark, data_dir, params.with_(as_of=earliest[0]))
    shared, parts = [days(earliest)], []
    for _, dates in later:
        changed, run = later_cutoff(first, params.with_(as_of=dates[0]))
        shared.append(F.when(F.col("FechaPago").isin(changed), days([])).otherwise(days(dates)))
        parts.append(run.journal.select(F.explode(days(dates)).alias("AsOf"), *jr.JOURNAL_COLUMNS))
    out = first.journal.select(F.explode(F.concat(*shared)).alias("AsOf"), *jr.JOURNAL_COLUMNS)
    for p in parts:
        out = out.unionByName(p)
    return out


def run_reconciliation(
    spark: SparkSession,
    data_dir: str,
    journal_path: str,
    params: ReconParams = DEFAULT_PARAMS,
    view_name: str = JOURNAL_VIEW,
) -> DataFrame:
    """The reconciliation job: journal written, published and checked.

    Parameters are bound once for the run.  The journal replaces the earlier
    result at ``journal_path`` (partitioned by FechaPago), is published as the
    temporary view ``view_name`` over the written table, and the run fails when
    any pay date does not balance.
    """
    run = Reconciliation(spark, data_dir, params)
    write_partitioned(run.journal, journal_path, "FechaPago")
    stored = spark.read.parquet(journal_path).select(*jr.JOURNAL_COLUMNS)
    stored.createOrReplaceTempView(view_name)
    jr.assert_balanced(jr.journal_balance(stored, run.totals))
    return stored


def write_snapshots(spark: SparkSession, data_dir: str, path: str, as_of_dates=DEFAULT_SNAPSHOT_DATES,
                    params: ReconParams = DEFAULT_PARAMS) -> None:
    """Write each as_of's journal as its own AsOf partition, replacing it on rerun."""
    replace_partitions(reconcile_snapshots(spark, data_dir, as_of_dates, params), path, "AsOf")
