"""What became of orders, payouts and deposits once the matching is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.functions.dates import base_date
from payrecon.operators.branches import branch_resolution
from payrecon.operators.calendar import count_business_days
from payrecon.operators.matching import number_by_id
from payrecon.operators.settlements import kept_orders, mark_kept_orders, money
from payrecon.session import cut_lineage


def trace_orders(orders: DataFrame, expected: DataFrame, pairs: DataFrame, params: ReconParams) -> DataFrame:
    """Columns: IdPedido, FechaPago, Rastreo, ImporteEsperado, Estado, Depositos.

    Every order row appears, once for each trace key that its payout has.  Depositos are
    the bank movements matched to that pay date and trace key, ascending.  Estado is
    FUERA for an order that enters no payout, SIN_IMPORTE for a payout without amount,
    PENDIENTE for one of zero or less, and PAGADO or SIN_PAGO for the others.
    """
    payouts = expected.select("SucursalOrigen", "FechaBase", "FechaPago", "Rastreo", "ImporteEsperado").distinct()
    paid = pairs.groupBy(F.col("FechaPago").alias("_pay_date"), F.col("Rastreo").alias("_trace")).agg(F.array_sort(F.collect_set("BancoId")).alias("_deposits"))
    payouts = payouts.join(paid, (F.col("FechaPago") == F.col("_pay_date")) & F.col("Rastreo").eqNullSafe(F.col("_trace")), "left")
    rows = mark_kept_orders(orders, params).select("IdPedido", "Sucursal", base_date(F.to_date("Fecha")).alias("_base"), "_kept")
    # The shuffle goes by name and day for all orders, those outside any payout included.
    joined = rows.join(payouts, F.col("Sucursal").eqNullSafe(F.col("SucursalOrigen")) & (F.col("_base") == F.col("FechaBase")) & F.col("_kept"), "left")
    amount = F.col("ImporteEsperado")
    deposits = F.when(amount > 0, F.col("_deposits"))
    state = (
        F.when(F.col("FechaPago").isNull(), "FUERA")
        .when(amount.isNull(), "SIN_IMPORTE")
        .when(amount <= 0, "PENDIENTE")
        .when(deposits.isNotNull(), "PAGADO")
        .otherwise("SIN_PAGO")
    )
    return joined.select("IdPedido", "FechaPago", "Rastreo", "ImporteEsperado", state.alias("Estado"), F.coalesce(deposits, F.array().cast("array<bigint>")).alias("Depositos"))


def order_net_receipts(orders: DataFrame, expected: DataFrame, pairs: DataFrame, params: ReconParams) -> DataFrame:
    """Columns: Rastreo, IdPedido, FechaPago, PagoSucursal, Neto.

    What the platform really paid for each order: the deposits matched to a payout, spread
    over its orders in proportion to their amounts.  An order takes the difference of two
    rounded running shares, so it is at most a cent off and a payout's orders add up to its
    receipt exactly.  Orders count once however often they were delivered, and a missing
    amount counts as 0; where the amounts add up to 0 or less, Neto is null.
    """
    receipts = pairs.where(F.col("Rastreo").isNotNull()).groupBy(F.col("Rastreo").alias("_trace")).agg(F.sum("ImporteBancoSuc").alias("_receipt"))
    payouts = expected.where(F.col("ImporteEsperado") > 0).select("SucursalOrigen", "FechaBase", "FechaPago", "Rastreo").distinct()
    payouts = payouts.join(receipts, F.col("Rastreo") == F.col("_trace"))
    rows = kept_orders(orders, params).select("IdPedido", "Sucursal", base_date(F.to_date("Fecha")).alias("_base"), "PagoSucursal")
    rows = rows.join(payouts, F.col("Sucursal").eqNullSafe(F.col("SucursalOrigen")) & (F.col("_base") == F.col("FechaBase"))).dropDuplicates(["Rastreo", "IdPedido"])
    one = Window.partitionBy("Rastreo")
    amount = F.coalesce("PagoSucursal", F.lit(0))
    up_to = F.sum(amount).over(one.orderBy("IdPedido").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_total", F.sum(amount).over(one)).withColumn("_up_to", up_to)
    share = lambda c: money(F.col("_receipt").cast("double") * c.cast("double") / F.when(F.col("_total") > 0, F.col("_total")).cast("double"))
    net = share(F.col("_up_to")) - share(F.col("_up_to") - amount)
    return rows.select("Rastreo", "IdPedido", "FechaPago", "PagoSucursal", net.cast("decimal(18,2)").alias("Neto"))


def deposit_delay_profile(deposits_left: DataFrame, expected_left: DataFrame, calendar: DataFrame) -> DataFrame:
    """Columns: IdSuc, Sucursal, DiasHabiles, Pagos, Importe.

    For payouts left unpaid, how many business days later the first unexplained deposit of
    exactly their amount arrived; null when none did.  Each payout is looked up on its own.
    Both sides are first reduced to one row per amount and date, so an amount that occurs
    any number of times is searched through its distinct dates only.
    """
    payouts = expected_left.groupBy("IdSuc", "Sucursal", "FechaPago", F.col("ImporteEsperado").alias("Importe")).agg(F.count("*").alias("_rows"))
    days = payouts.select("Importe", "FechaPago", F.lit(None).cast("date").alias("_deposit")).unionByName(
        deposits_left.select(F.col("ImporteBanco").alias("Importe"), "FechaPago", F.col("FechaPago").alias("_deposit"))
    )
    days = days.groupBy("Importe", "FechaPago").agg(F.max("_deposit").alias("_deposit"))
    later = Window.partitionBy("Importe").orderBy(F.desc("FechaPago")).rowsBetween(Window.unboundedPreceding, -1)
    arrived = days.select("Importe", "FechaPago", F.min("_deposit").over(later).alias("_arrived"))
    delayed = count_business_days(payouts.join(arrived, ["Importe", "FechaPago"]), "FechaPago", "_arrived", calendar, "DiasHabiles")
    return delayed.groupBy("IdSuc", "Sucursal", "DiasHabiles").agg(F.sum("_rows").alias("Pagos"), money(F.sum(F.col("Importe") * F.col("_rows"))).alias("Importe"))


def settle_late_deposits(deposits_left: DataFrame, expected_left: DataFrame, params: ReconParams) -> DataFrame:
    """Columns: FechaPago, IdSuc, Sucursal, Rastreo, Importe, BancoId, FechaDeposito.

    Each unexplained deposit, by date and id, settles the oldest payout still open that has
    exactly its amount and an earlier pay date.  Payouts that stay open have no deposit, and
    deposits that find none have no payout.  Payouts need a trace key and a pay date in the
    window of deposits; rows repeated on either side count once.

    Oldest first means that the n-th deposit to settle anything settles the n-th payout of
    its amount.  How many have settled by each date follows from running counts per amount
    and date, so no task goes through the rows of an amount one by one.
    """
    key = ["Importe", "FechaPago"]
    amount = F.col("ImporteEsperado").alias("Importe")
    open_ = expected_left.where(F.col("Rastreo").isNotNull() & (F.col("FechaPago") >= F.lit(params.bank_cutoff)))
    payouts = cut_lineage(open_.select("FechaPago", "IdSuc", "Sucursal", "Rastreo", amount).distinct(), "open-payouts")
    deposits = deposits_left.select("BancoId", "FechaPago", F.col("ImporteBanco").alias("Importe")).dropDuplicates(["BancoId"])
    deposits = cut_lineage(number_by_id(deposits, key, "BancoId"), "late-deposits")

    days = payouts.select(*key, F.lit(1).alias("_owed"), F.lit(0).alias("_paid")).unionByName(deposits.select(*key, F.lit(0).alias("_owed"), F.lit(1).alias("_paid")))
    days = days.groupBy(*key).agg(F.sum("_owed").alias("_owed"), F.sum("_paid").alias("_paid"))
    by_date = Window.partitionBy("Importe").orderBy("FechaPago")
    so_far, earlier = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow), by_date.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_owed_before", F.coalesce(F.sum("_owed").over(earlier), F.lit(0))).withColumn("_arrived", F.sum("_paid").over(so_far))
    # Deposits beyond the payouts owed before them can never settle one.
    days = days.withColumn("_settled", F.col("_arrived") - F.greatest(F.lit(0), F.max(F.col("_arrived") - F.col("_owed_before")).over(so_far)))
    days = days.withColumn("_settled_before", F.coalesce(F.lag("_settled").over(by_date), F.lit(0))).select(*key, "_owed_before", "_settled", "_settled_before")

    place = F.row_number().over(Window.partitionBy(*key).orderBy("Rastreo", F.col("IdSuc").asc_nulls_first(), F.col("Sucursal").asc_nulls_first()))
    payouts = payouts.join(days, key).withColumn("_n", F.col("_owed_before") + place)
    number = F.col("_settled_before") + F.col("_rn")
    deposits = deposits.join(days, key).select("BancoId", F.col("FechaPago").alias("FechaDeposito"), "Importe", F.when(number <= F.col("_settled"), number).alias("_n"))
    columns = ["FechaPago", "IdSuc", "Sucursal", "Rastreo", "Importe", "BancoId", "FechaDeposito"]
    settled = payouts.join(deposits.where(F.col("_n").isNotNull()), ["Importe", "_n"], "left").select(*columns)
    return settled.unionByName(deposits.where(F.col("_n").isNull()).select("BancoId", "FechaDeposito", "Importe"), allowMissingColumns=True).select(*columns)


def branch_receivables(expected: DataFrame, pairs: DataFrame, params: ReconParams) -> DataFrame:
    """Columns: IdSuc, Sucursal, Mes, SaldoInicial, Esperado, Cobrado, SaldoFinal.

    What the platform owes each branch, month by month from the branch's first payout to
    the latest payout of any branch, months without movement included.  Payouts before
    the window of deposits are left out, as their deposits are not known.
    """
    keys = ["IdSuc", "Sucursal", "_month"]
    month, zero = F.trunc("FechaPago", "MM").alias("_month"), F.lit(0).cast("decimal(18,2)")
    payouts = expected.where(F.col("FechaPago") >= F.lit(params.bank_cutoff)).select("IdSuc", "Sucursal", month, F.col("ImporteEsperado").alias("Esperado"), zero.alias("Cobrado"))
    receipts = pairs.select("IdSuc", "Sucursal", month, zero.alias("Esperado"), F.col("ImporteBancoSuc").alias("Cobrado"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("Esperado", "Cobrado")]
    moved = cut_lineage(payouts.unionByName(receipts).groupBy(*keys).agg(*sums), "branch-months")
    last = moved.agg(F.max("_month")).first()[0]
    every = F.explode(F.sequence("_first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("_month")
    idle = moved.groupBy("IdSuc", "Sucursal").agg(F.min("_month").alias("_first")).select("IdSuc", "Sucursal", every, zero.alias("Esperado"), zero.alias("Cobrado"))
    months = moved.unionByName(idle).groupBy(*keys).agg(*sums)
    so_far = Window.partitionBy("IdSuc", "Sucursal").orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("Esperado") - F.col("Cobrado")).over(so_far)
    return months.withColumn("SaldoFinal", closing).select(
        "IdSuc",
        "Sucursal",
        F.date_format("_month", "yyyy-MM").alias("Mes"),
        money(F.col("SaldoFinal") - F.col("Esperado") + F.col("Cobrado")).alias("SaldoInicial"),
        money("Esperado").alias("Esperado"),
        money("Cobrado").alias("Cobrado"),
        money("SaldoFinal").alias("SaldoFinal"),
    )


def branch_report_gaps(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Columns: IdSuc, Desde, Hasta, Dias, Abierta; runs of days without any order of a branch.

    A run lies between two reported days that follow each other, or after the last one up
    to the last day of the whole table, when it is still open.  Days are never listed one
    by one, so a branch costs as much as the days on which it reported.
    """
    seen = cut_lineage(orders.where(F.col("Fecha").isNotNull()).select("Sucursal", F.to_date("Fecha").alias("_day")).distinct(), "reported-days")
    last = seen.agg(F.max("_day")).first()[0]
    known = branch_resolution(seen, branches).where(F.col("IdSuc").isNotNull()).select("SucursalOrigen", "IdSuc").distinct()
    days = seen.join(known, F.col("Sucursal") == F.col("SucursalOrigen")).select("IdSuc", "_day").distinct()
    following = F.lead("_day").over(Window.partitionBy("IdSuc").orderBy("_day"))
    gaps = days.withColumn("_next", F.coalesce(following, F.date_add(F.lit(last).cast("date"), 1))).where(F.datediff("_next", "_day") > 1)
    return gaps.select(
        "IdSuc",
        F.date_add("_day", 1).alias("Desde"),
        F.date_sub("_next", 1).alias("Hasta"),
        (F.datediff("_next", "_day") - 1).alias("Dias"),
        (F.col("_next") > F.lit(last).cast("date")).alias("Abierta"),
    )
