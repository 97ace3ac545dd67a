"""Summaries over the reconciliation stages: all are aggregations with map-side combine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.functions.dates import month_text, payment_anchor, weekday_index
from payrecon.operators.calendar import attach_next_business_day
from payrecon.operators.settlements import money


def _count():
    return F.count(F.lit(1))


def _n(name: str):
    return _count().cast("bigint").alias(name)


def _count_if(cond, name: str):
    return F.count(F.when(cond, 1)).cast("bigint").alias(name)


def _exp0():
    return F.coalesce(F.col("ImporteEsperadoSuc"), F.lit(0))


def status_counts_by_date(lines: DataFrame) -> DataFrame:
    return lines.groupBy("FechaPago", "TipoObs").agg(
        _n("Lineas"),
        money(F.sum("ImporteBancoSuc")).alias("Banco"),
        money(F.sum(_exp0())).alias("Esperado"),
        money(F.sum("VarCalc")).alias("Variacion"),
    )


def branch_variance_by_month(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("IdSuc").isNotNull())
        .groupBy("IdSuc", month_text("FechaPago").alias("Mes"))
        .agg(
            _n("Lineas"),
            money(F.sum("ImporteBancoSuc")).alias("Banco"),
            money(F.sum(_exp0())).alias("Esperado"),
            money(F.sum("VarCalc")).alias("Variacion"),
            _count_if(F.col("TipoObs") == "CON_DIFERENCIA", "ConDiferencia"),
        )
    )


def segment_settlement_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Segmento", "TipoObs").agg(
        _n("Lineas"),
        money(F.sum("VarCalc")).alias("Variacion"),
        money(F.sum(F.abs("VarCalc"))).alias("VariacionAbs"),
    )


def platform_fee_by_month(lines: DataFrame, params: ReconParams) -> DataFrame:
    return (
        lines.where(F.col("TipoObs") == "OK_FEE")
        .groupBy(month_text("FechaPago").alias("Mes"))
        .agg(
            _n("Lineas"),
            money(F.sum(F.col("ImporteEsperadoSuc") - F.col("ImporteBancoSuc"))).alias("Comision"),
            _count_if(F.col("Observacion") == params.nearest_label, "DesdeNearest"),
        )
    )


def fee_band_drift(pairs: DataFrame, params: ReconParams, accuracy: int = 10000) -> DataFrame:
    """Per month, where the gaps of fee-tier and nearest-tier pairs sit around the fee band.

    The gap of a pair is ImporteEsperadoSuc - ImporteBancoSuc, what the platform
    kept.  Pairs are counted inside the band (|gap| within ``fee`` ± tolerance,
    the rule of the fee tier), above it and below it, with the total gap and
    its quartiles.  A fee change shows up as quartiles and counts moving out of
    the band month after month.  Quartiles come from ``percentile_approx``, a
    mergeable sketch built with map-side partial aggregation; a month with fewer
    pairs than ``accuracy`` gets the exact k-th smallest gap, k = ceil(q * n).
    """
    fee, tol = F.lit(params.fee), F.lit(params.fee_tolerance)
    gap = F.col("ImporteEsperadoSuc") - F.col("ImporteBancoSuc")
    quartiles = F.percentile_approx(gap, [0.25, 0.5, 0.75], accuracy)
    return (
        pairs.where(F.col("Observacion").isin(params.fee_label, params.nearest_label))
        .groupBy(month_text("FechaPago").alias("Mes"))
        .agg(
            _n("Pares"),
            _count_if(F.abs(F.abs(gap) - fee) <= tol, "EnBanda"),
            _count_if(F.abs(gap) > fee + tol, "SobreBanda"),
            _count_if(F.abs(gap) < fee - tol, "BajoBanda"),
            money(F.sum(gap)).alias("GapTotal"),
            quartiles.alias("_q"),
        )
        .select(
            "Mes", "Pares", "EnBanda", "SobreBanda", "BajoBanda", "GapTotal",
            *[money(F.col("_q")[i]).alias(n) for i, n in enumerate(["GapP25", "GapP50", "GapP75"])],
        )
    )


def unmatched_expected_aging(remainders: DataFrame, as_of: date) -> DataFrame:
    dias = F.datediff(F.lit(as_of), F.col("FechaPago"))
    bucket = (
        F.when(dias < 0, "FUTURO")
        .when(dias <= 7, "0-7")
        .when(dias <= 30, "8-30")
        .when(dias <= 60, "31-60")
        .otherwise(">60")
    )
    return (
        remainders.where(F.col("Lado") == "ESPERADO")
        .groupBy(bucket.alias("Antiguedad"))
        .agg(_n("Filas"), money(F.sum("Importe")).alias("Importe"))
    )


def surplus_deposits_by_month(exceptions: DataFrame, params: ReconParams) -> DataFrame:
    return (
        exceptions.where(F.col("Observacion") == params.surplus_label)
        .groupBy(month_text("FechaPago").alias("Mes"))
        .agg(
            _n("Depositos"),
            money(F.sum("ImporteBancoSuc")).alias("Importe"),
            _count_if(F.col("ImporteBancoSuc") < 0, "Negativos"),
        )
    )


def top_variance_lines(lines: DataFrame, top: int = 100) -> DataFrame:
    """Lines whose rank by absolute variance (1 + lines strictly larger) is at most ``top``.

    The ``top``-th largest absolute variance comes from a distributed top-k;
    every line at or above it qualifies, ties included.  Ranks come from the
    counts of the (at most ``top``) distinct values above the threshold, so no
    global sort of the lines is needed.
    """
    size = F.abs(F.col("VarCalc"))
    head = [r[0] for r in lines.select(size.alias("v")).orderBy(F.col("v").desc()).limit(top).collect()]
    if not head:
        return lines.withColumn("Rango", F.lit(1))
    chosen = lines if len(head) < top else lines.where(size >= F.lit(head[-1]))
    chosen = chosen.withColumn("_v", size)
    per_value = chosen.groupBy("_v").agg(_count().alias("_n"))
    ranked = per_value.withColumn(
        "Rango",
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy(F.col("_v").desc()).rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
                F.lit(0),
            )
            + 1
        ).cast("int"),
    ).drop("_n")
    # At most ``top`` distinct values reach this table, so broadcasting it is bounded.
    return chosen.join(F.broadcast(ranked), "_v").drop("_v")


def branch_match_rate(pairs: DataFrame, remainders: DataFrame) -> DataFrame:
    p = pairs.where(F.col("IdSuc").isNotNull()).groupBy("IdSuc").agg(_n("Pareados"))
    r = (
        remainders.where((F.col("Lado") == "ESPERADO") & F.col("IdSuc").isNotNull())
        .groupBy("IdSuc")
        .agg(_n("Pendientes"))
    )
    out = p.join(r, "IdSuc", "full").select(
        "IdSuc",
        F.coalesce("Pareados", F.lit(0)).cast("bigint").alias("Pareados"),
        F.coalesce("Pendientes", F.lit(0)).cast("bigint").alias("Pendientes"),
    )
    return out.withColumn(
        "Tasa", F.col("Pareados").cast("double") / (F.col("Pareados") + F.col("Pendientes"))
    )


def expected_vs_bank_daily(expected_positive: DataFrame, deposits: DataFrame) -> DataFrame:
    e = expected_positive.groupBy("FechaPago").agg(F.sum("ImporteEsperado").alias("_e"))
    b = deposits.groupBy("FechaPago").agg(F.sum("ImporteBanco").alias("_b"))
    out = e.join(b, "FechaPago", "full")
    esp = money(F.coalesce("_e", F.lit(0)))
    ban = money(F.coalesce("_b", F.lit(0)))
    return out.select(
        "FechaPago",
        esp.alias("Esperado"),
        ban.alias("Banco"),
        money(ban - esp).alias("Diferencia"),
    )


def payout_lag_profile(expected: DataFrame) -> DataFrame:
    return expected.groupBy(
        weekday_index("FechaBase").alias("DiaSemanaBase"),
        F.datediff("FechaPago", "FechaBase").alias("Dias"),
    ).agg(_n("Grupos"))


def holiday_shifted_payouts(expected: DataFrame) -> DataFrame:
    """Payouts whose pay date is later than the first weekday on or after the anchor."""
    anchor = F.date_add(
        F.col("FechaBase"), F.when(F.weekday("FechaBase") == 4, 3).otherwise(1)
    )
    wd = F.weekday(anchor)
    first_weekday = F.date_add(anchor, F.when(wd == 5, 2).when(wd == 6, 1).otherwise(0))
    return (
        expected.where(F.col("FechaPago") > first_weekday)
        .groupBy("FechaPago")
        .agg(_n("Grupos"), money(F.sum("ImporteEsperado")).alias("Importe"))
    )


def late_order_reports(orders: DataFrame, calendar: DataFrame, params: ReconParams) -> DataFrame:
    """Orders whose report arrived after the day their payout was due, per pay date."""
    kept = orders.where(
        (F.col("Fecha") >= F.lit(params.sales_cutoff).cast("timestamp_ntz"))
        & (F.col("Plataforma") == F.lit(params.platform))
    ).select(
        payment_anchor(F.to_date("Fecha")).alias("_anchor"),
        F.to_date("Recibido").alias("_recv"),
        "PagoSucursal",
    )
    paid = attach_next_business_day(kept, "_anchor", calendar, how="inner")
    late = paid.where(F.col("_recv") > F.col("FechaPago"))
    return late.groupBy("FechaPago").agg(
        _n("Pedidos"),
        money(F.sum("PagoSucursal")).alias("Importe"),
        F.max(F.datediff("_recv", "FechaPago")).cast("int").alias("MaxDiasTarde"),
    )


def daily_branch_sales(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("Fecha").isNotNull())
        .groupBy("Plataforma", "Sucursal", F.to_date("Fecha").alias("FechaOper"))
        .agg(
            _n("Pedidos"),
            money(F.sum("PagoSucursal")).alias("Importe"),
            _count_if(F.col("PagoSucursal") < 0, "Devoluciones"),
        )
    )


def bank_classification_summary(bank: DataFrame) -> DataFrame:
    return bank.groupBy("CLASIFICACION", month_text("Fecha").alias("Mes")).agg(
        _n("Movimientos"),
        F.sum("Total").cast("decimal(18,4)").alias("Total"),
        _count_if(F.col("Total") == 0, "Ceros"),
        _count_if(F.col("Total").isNull(), "Nulos"),
        _count_if(F.col("Total") < 0, "Negativos"),
    )


def pending_payouts_by_branch(expected: DataFrame) -> DataFrame:
    return (
        expected.where(F.col("ImporteEsperado") <= 0)
        .groupBy("IdSuc", "Sucursal")
        .agg(
            _n("Grupos"),
            money(F.sum("ImporteEsperado")).alias("Importe"),
            F.max("FechaPago").alias("UltimoPago"),
        )
    )


def unmapped_branch_names(expected: DataFrame) -> DataFrame:
    return (
        expected.where(F.col("FuenteMapeo") == "SIN_MAPEO")
        .groupBy("SucursalOrigen")
        .agg(
            _n("Grupos"),
            money(F.sum("ImporteEsperado")).alias("Importe"),
            F.min("FechaPago").alias("PrimerPago"),
            F.max("FechaPago").alias("UltimoPago"),
        )
    )


def trace_key_collisions(expected: DataFrame) -> DataFrame:
    return (
        expected.where(F.col("Rastreo").isNotNull())
        .groupBy("Rastreo")
        .agg(
            _n("Filas"),
            F.array_sort(F.collect_set("SucursalOrigen")).alias("Origenes"),
            money(F.sum("ImporteEsperado")).alias("Importe"),
        )
        .where(F.col("Filas") > 1)
    )


def bank_duplicate_movements(bank: DataFrame) -> DataFrame:
    return (
        bank.groupBy("Id")
        .agg(_n("Filas"), F.max("Total").alias("Total"))
        .where(F.col("Filas") > 1)
    )


def repeated_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("IdPedido")
        .agg(
            _n("Filas"),
            F.max("Sucursal").alias("Sucursal"),
            F.max("Fecha").alias("Fecha"),
            F.max("PagoSucursal").alias("PagoSucursal"),
        )
        .where(F.col("Filas") > 1)
    )


def journal_account_totals(journal: DataFrame) -> DataFrame:
    return journal.groupBy(
        "CodigoCuenta", "NombreCuenta", "TipoLinea", month_text("FechaPago").alias("Mes")
    ).agg(
        _n("Lineas"),
        money(F.sum("Debe")).alias("Debe"),
        money(F.sum("Haber")).alias("Haber"),
    )


def approx_distinct_names_by_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        orders.where(F.col("Fecha").isNotNull())
        .groupBy(F.to_date("Fecha").alias("FechaOper"))
        .agg(F.approx_count_distinct("Sucursal", rsd).cast("double").alias("Sucursales"))
    )


def approx_deposit_quantiles(deposits: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(
        F.col("ImporteBanco").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        deposits.groupBy(month_text("FechaPago").alias("Mes"))
        .agg(_n("Depositos"), q.alias("_q"))
        .select(
            "Mes",
            "Depositos",
            F.col("_q")[0].alias("P50"),
            F.col("_q")[1].alias("P90"),
            F.col("_q")[2].alias("P99"),
        )
    )


def approx_top_branches(orders: DataFrame, params: ReconParams, top: int = 20) -> DataFrame:
    """The ``top`` raw branch names with the most platform orders.

    Counts are exact (a partial-aggregated count per name); only the ranked
    names, at most ``top`` rows, leave the aggregation.
    """
    return (
        orders.where(
            (F.col("Plataforma") == F.lit(params.platform)) & F.col("Sucursal").isNotNull()
        )
        .groupBy("Sucursal")
        .agg(_count().cast("double").alias("Pedidos"))
        .orderBy(F.col("Pedidos").desc(), F.col("Sucursal"))
        .limit(top)
    )
