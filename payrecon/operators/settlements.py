"""Preparing the two sides of the reconciliation: bank deposits and expected payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.functions.dates import base_date, payment_anchor
from payrecon.functions.text import fold_accents_case, trace_key
from payrecon.operators.branches import resolve_branch
from payrecon.operators.calendar import attach_next_business_day

MONEY = "decimal(18,2)"

EXPECTED_COLUMNS = [
    "FechaPago",
    "SucursalOrigen",
    "FechaBase",
    "Sucursal",
    "IdSuc",
    "Segmento",
    "FuenteMapeo",
    "Rastreo",
    "ImporteEsperado",
]
EXPECTED_DDL = (
    "FechaPago date, SucursalOrigen string, FechaBase date, Sucursal string, IdSuc bigint, "
    "Segmento string, FuenteMapeo string, Rastreo string, ImporteEsperado decimal(18,2)"
)


def money(c) -> F.Column:
    """Round half away from zero to cents and keep the two-place type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(MONEY)


def bank_deposits(bank: DataFrame, params: ReconParams) -> DataFrame:
    """The platform's deposits from the bank feed, rounded to cents.

    Keeps rows dated on or after the bank cutoff (no upper bound) with a non-null,
    non-zero Total (tested before rounding; negative reversals stay) and the
    platform's classification, compared exactly.  Repeated rows stay repeated.
    """
    kept = bank.where(
        (F.col("Fecha") >= F.lit(params.bank_cutoff))
        & (F.col("Total") != 0)
        & (F.col("CLASIFICACION") == F.lit(params.platform))
    )
    return kept.select(
        F.col("Id").alias("BancoId"),
        F.col("Fecha").alias("FechaPago"),
        money("Total").alias("ImporteBanco"),
    )


def _platform_filter(orders: DataFrame, params: ReconParams) -> DataFrame:
    if not params.accent_insensitive:
        return orders.where(F.col("Plataforma") == F.lit(params.platform))
    # Fold only the distinct labels, then keep the orders whose label folds to
    # the platform's: a semi join against a table of a handful of rows.
    target = fold_accents_case(F.lit(params.platform))
    labels = (
        orders.select("Plataforma")
        .where(F.col("Plataforma").isNotNull())
        .distinct()
        .where(fold_accents_case(F.col("Plataforma")) == target)
        .select(F.col("Plataforma").alias("_label"))
    )
    return orders.join(
        labels, orders["Plataforma"] == F.col("_label"), "left_semi"
    )


def kept_orders(orders: DataFrame, params: ReconParams) -> DataFrame:
    """Orders that enter a payout: from the sales cutoff on, on the platform's label."""
    return _platform_filter(
        orders.where(F.col("Fecha") >= F.lit(params.sales_cutoff).cast("timestamp_ntz")),
        params,
    )


def mark_kept_orders(orders: DataFrame, params: ReconParams) -> DataFrame:
    """All orders, with ``_kept`` true for those that :func:`kept_orders` returns."""
    dated = F.col("Fecha") >= F.lit(params.sales_cutoff).cast("timestamp_ntz")
    if not params.accent_insensitive:
        return orders.withColumn("_kept", F.coalesce(dated & (F.col("Plataforma") == F.lit(params.platform)), F.lit(False)))
    labels = _platform_filter(orders.select("Plataforma").distinct(), params).select(F.col("Plataforma").alias("_label"))
    joined = orders.join(labels, orders["Plataforma"] == labels["_label"], "left")
    return joined.withColumn("_kept", F.coalesce(dated & F.col("_label").isNotNull(), F.lit(False))).drop("_label")


def order_group_sums(orders: DataFrame, params: ReconParams) -> DataFrame:
    """Sum of PagoSucursal per (raw Sucursal, FechaBase) of the kept orders.

    Columns: SucursalOrigen, FechaBase, _sum (null when every amount is null).
    The aggregation runs with map-side partial sums, so a hot branch costs no
    more than its partial aggregates.
    """
    return (
        kept_orders(orders, params)
        .select(
            F.col("Sucursal").alias("SucursalOrigen"),
            base_date(F.to_date("Fecha")).alias("FechaBase"),
            "PagoSucursal",
        )
        .groupBy("SucursalOrigen", "FechaBase")
        .agg(F.sum("PagoSucursal").alias("_sum"))
    )


def payouts_from_sums(
    sums: DataFrame, calendar: DataFrame, branches: DataFrame, params: ReconParams, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Expected payouts from the per-group sums: pay date, amount, branch and trace key.

    Saturday and Sunday fold into Friday and pay on Friday's anchor, so the
    anchor, the pay date and (with ``calendar_fanout``) the business-day
    multiplier follow from the base date alone; groups no business day follows
    are dropped.  ``keep`` names further columns of ``sums`` to pass on.
    """
    with_anchor = sums.withColumn("_anchor", payment_anchor("FechaBase"))
    paid = attach_next_business_day(
        with_anchor,
        "_anchor",
        calendar,
        how="inner",
        count_col="_n" if params.calendar_fanout else None,
    )
    amount = F.col("_sum") * F.col("_n") if params.calendar_fanout else F.col("_sum")
    paid = paid.withColumn("ImporteEsperado", money(amount))
    resolved = resolve_branch(
        paid, branches, "SucursalOrigen", accent_insensitive=params.accent_insensitive
    )
    resolved = resolved.withColumn(
        "Rastreo", trace_key(params.platform, "FechaPago", "Sucursal", "FechaBase")
    )
    return resolved.select(*EXPECTED_COLUMNS, *keep)


def expected_settlements(
    orders: DataFrame,
    calendar: DataFrame,
    branches: DataFrame,
    params: ReconParams,
) -> DataFrame:
    """One expected payout per raw branch name and base date.

    Orders from the sales cutoff on are summed per (raw Sucursal, FechaBase)
    first; the pay date, branch and trace key are then attached to the groups.
    """
    return payouts_from_sums(order_group_sums(orders, params), calendar, branches, params)


def positive_expected(expected: DataFrame) -> DataFrame:
    """Expected payouts that can be matched: amount above zero."""
    return expected.where(F.col("ImporteEsperado") > 0)


def pending_expected(expected: DataFrame) -> DataFrame:
    """Expected payouts that wait as pending lines: zero or negative amount."""
    return expected.where(F.col("ImporteEsperado") <= 0)
