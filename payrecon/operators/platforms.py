"""Reconciling every delivery platform in one run.

The matching tiers work within a pay date.  Here a pay date is a pair of date and
platform, so each platform's payouts meet its own deposits only, and all platforms share
the same few jobs however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.functions.dates import base_date
from payrecon.operators import journal as jr
from payrecon.operators import matching as mt
from payrecon.operators.settlements import money, payouts_from_sums, pending_expected, positive_expected
from payrecon.session import cut_lineage

# Labels and trace keys begin with the platform's text, which is put before them at the end.
UNNAMED = ""


def _platform_day(day: str, platform: str):
    return F.struct(F.col(day).alias("day"), F.col(platform).alias("platform")).alias("FechaPago")


def platform_payouts(orders: DataFrame, calendar: DataFrame, branches: DataFrame, params: ReconParams) -> DataFrame:
    """Expected payouts of every platform, one per platform, raw branch name and base date."""
    kept = orders.where((F.col("Fecha") >= F.lit(params.sales_cutoff).cast("timestamp_ntz")) & F.col("Plataforma").isNotNull())
    sums = kept.groupBy("Plataforma", F.col("Sucursal").alias("SucursalOrigen"), base_date(F.to_date("Fecha")).alias("FechaBase")).agg(F.sum("PagoSucursal").alias("_sum"))
    payouts = payouts_from_sums(sums, calendar, branches, params.with_(platform=UNNAMED), keep=("Plataforma",))
    return payouts.withColumn("Rastreo", F.concat("Plataforma", "Rastreo")).withColumn("FechaPago", _platform_day("FechaPago", "Plataforma")).drop("Plataforma")


def platform_deposits(bank: DataFrame, orders: DataFrame, params: ReconParams) -> DataFrame:
    """Deposits that the bank ascribes to any platform of the orders."""
    platforms = orders.select(F.col("Plataforma").alias("CLASIFICACION")).where(F.col("CLASIFICACION").isNotNull()).distinct()
    kept = bank.where((F.col("Fecha") >= F.lit(params.bank_cutoff)) & (F.col("Total") != 0)).join(platforms, "CLASIFICACION", "left_semi")
    return kept.select(F.col("Id").alias("BancoId"), _platform_day("Fecha", "CLASIFICACION"), money("Total").alias("ImporteBanco"))


def reconcile_platforms(orders: DataFrame, bank: DataFrame, calendar: DataFrame, branches: DataFrame, accounts: DataFrame, params: ReconParams) -> DataFrame:
    """The journal of all platforms: each one's rows are what a run for it alone gives.

    Every distinct platform text is a platform of its own, compared exactly.  Credits go
    to the accounts whose key is the platform's text, apart from case and outer spaces.
    """
    unnamed = params.with_(platform=UNNAMED)
    expected = cut_lineage(platform_payouts(orders, calendar, branches, params), "platform-payouts")
    deposits = cut_lineage(platform_deposits(bank, orders, params), "platform-deposits")
    cascade = mt.match_cascade(deposits, positive_expected(expected), unnamed)
    exceptions = jr.settlement_exceptions(pending_expected(expected), cascade.deposits_left, unnamed)
    lines = jr.reconciliation_lines(cascade.pairs.select(*mt.PAIR_COLUMNS).unionByName(exceptions), unnamed)
    lines = lines.withColumns({"Agregador": F.col("FechaPago.platform"), "Observacion": F.concat("FechaPago.platform", "Observacion")})
    lines = cut_lineage(lines.withColumn("FechaPago", F.col("FechaPago.day")), "platform-lines")
    return jr.journal_lines(lines, accounts, params, by_platform=True)
