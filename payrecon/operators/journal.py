"""Reconciliation lines, settlement totals and the double-entry journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.functions.text import normalize_key
from payrecon.operators.matching import PAIR_COLUMNS
from payrecon.operators.settlements import money

LINE_KEYS = [
    "FechaPago",
    "Agregador",
    "Sucursal",
    "IdSuc",
    "Segmento",
    "FuenteMapeo",
    "Rastreo",
    "BancoIds",
    "Observacion",
]
LINE_COLUMNS = LINE_KEYS + ["ImporteBancoSuc", "ImporteEsperadoSuc", "VarCalc", "TipoObs"]

JOURNAL_COLUMNS = [
    "BancoIds",
    "Agregador",
    "FechaPago",
    "IdSuc",
    "Segmento",
    "Sucursal",
    "CodigoCuenta",
    "NombreCuenta",
    "Debe",
    "Haber",
    "FuenteMapeo",
    "TipoLinea",
    "Observacion",
    "TipoObservacion",
    "ImporteBancoSuc",
    "ImporteEsperadoSuc",
    "VariacionSucursalReal",
    "VariacionAplicada",
    "TotalBanco",
    "TotalEsperado",
    "VariacionGrupo",
    "Rastreo",
]

DEBIT = "BANCO_CARGO"
CREDIT = "AGREGADOR_ABONO"


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def settlement_exceptions(
    pending: DataFrame, deposits_left: DataFrame, params: ReconParams
) -> DataFrame:
    """Pending rows for non-positive expected payouts, surplus rows for unused deposits."""
    pend = pending.select(
        "FechaPago",
        F.lit(params.platform).alias("Agregador"),
        "Sucursal",
        "IdSuc",
        "Segmento",
        "FuenteMapeo",
        "Rastreo",
        F.lit(None).cast("string").alias("BancoIds"),
        F.lit(params.pending_label).alias("Observacion"),
        F.lit(None).cast("decimal(18,2)").alias("ImporteBancoSuc"),
        F.col("ImporteEsperado").alias("ImporteEsperadoSuc"),
    )
    surplus = deposits_left.select(
        "FechaPago",
        F.lit(params.platform).alias("Agregador"),
        F.lit(None).cast("string").alias("Sucursal"),
        F.lit(None).cast("bigint").alias("IdSuc"),
        F.lit(None).cast("string").alias("Segmento"),
        F.lit("NO_APLICA").alias("FuenteMapeo"),
        F.lit(None).cast("string").alias("Rastreo"),
        F.col("BancoId").cast("string").alias("BancoIds"),
        F.lit(params.surplus_label).alias("Observacion"),
        F.col("ImporteBanco").alias("ImporteBancoSuc"),
        F.lit(None).cast("decimal(18,2)").alias("ImporteEsperadoSuc"),
    )
    return pend.unionByName(surplus)


def reconciliation_lines(outcomes: DataFrame, params: ReconParams) -> DataFrame:
    """Consolidate outcomes into lines and classify each line's variance.

    Grouping keys group nulls together.  The bank sum defaults to 0.00; the
    expected sum stays null when all are null, which marks a surplus deposit.
    """
    grouped = outcomes.select(*PAIR_COLUMNS).groupBy(*LINE_KEYS).agg(
        money(F.coalesce(F.sum("ImporteBancoSuc"), F.lit(0))).alias("ImporteBancoSuc"),
        money(F.sum("ImporteEsperadoSuc")).alias("ImporteEsperadoSuc"),
    )
    bank, exp = F.col("ImporteBancoSuc"), F.col("ImporteEsperadoSuc")
    var = money(bank - F.coalesce(exp, F.lit(0)))
    status = (
        F.when(F.col("Observacion").startswith(params.pending_prefix), F.lit("PENDIENTE"))
        .when(exp.isNull(), F.lit("SOBRANTE_EN_BANCO"))
        .when(
            F.abs(F.abs(money(bank - exp)) - F.lit(params.fee)) <= F.lit(params.fee_tolerance),
            F.lit("OK_FEE"),
        )
        .when(F.abs(bank - exp) < F.lit(params.ok_tolerance), F.lit("OK"))
        .otherwise(F.lit("CON_DIFERENCIA"))
    )
    return grouped.withColumn("VarCalc", var).withColumn("TipoObs", status).select(*LINE_COLUMNS)


def settlement_totals(lines: DataFrame) -> DataFrame:
    """Per (FechaPago, Agregador): bank total, expected total and group variance."""
    return lines.groupBy("FechaPago", "Agregador").agg(
        money(F.sum("ImporteBancoSuc")).alias("TotalBanco"),
        money(F.sum(F.coalesce("ImporteEsperadoSuc", F.lit(0)))).alias("TotalEsperado"),
        money(F.sum("VarCalc")).alias("VariacionGrupo"),
    )


def select_accounts(accounts: DataFrame, params: ReconParams) -> DataFrame:
    """Active ledger accounts of the two legs: Lado BANCO and Lado AGREGADOR.

    The bank account's key is compared exactly; the platform account's key after
    trimming spaces and upper-casing.  None or several per side are kept as is.
    """
    active = accounts.where(F.col("Activo") == 1)
    bank = active.where(F.col("Clave") == F.lit(params.bank_account_key)).select(
        F.lit("BANCO").alias("Lado"), "CodigoCuenta", "Nombre"
    )
    platform = active.where(
        normalize_key("Clave") == F.lit(params.platform_account_key)
    ).select(F.lit("AGREGADOR").alias("Lado"), "CodigoCuenta", "Nombre")
    return bank.unionByName(platform)


def platform_accounts(accounts: DataFrame, params: ReconParams) -> DataFrame:
    """Active accounts by side and platform: the bank's for every platform, others by their own key.

    Columns: Lado, Cuenta, CodigoCuenta, Nombre; Cuenta is the normalised platform text
    of the credit side and empty on the bank's.
    """
    active = accounts.where(F.col("Activo") == 1)
    bank = active.where(F.col("Clave") == F.lit(params.bank_account_key)).select(F.lit("BANCO").alias("Lado"), F.lit("").alias("Cuenta"), "CodigoCuenta", "Nombre")
    return bank.unionByName(active.select(F.lit("AGREGADOR").alias("Lado"), normalize_key("Clave").alias("Cuenta"), "CodigoCuenta", "Nombre"))


def journal_lines(
    lines: DataFrame, accounts: DataFrame, params: ReconParams, totals: DataFrame | None = None, by_platform: bool = False
) -> DataFrame:
    """Expand each line into a debit leg and a credit leg, one per selected account.

    Both legs come from one pass over the lines (an explode of the two sides),
    joined on the side label to the selected accounts: no account drops the leg,
    two double it.  A pending line with no bank amount gets no debit leg.  The
    per-date totals are an aggregate with one row per date, joined back.  With
    ``by_platform`` each line's credit goes to the accounts of its own platform.
    """
    if totals is None:
        totals = settlement_totals(lines)
    legs = lines.withColumn("Lado", F.explode(F.array(F.lit("BANCO"), F.lit("AGREGADOR"))))
    legs = legs.where(
        (F.col("Lado") == "AGREGADOR")
        | (F.col("TipoObs") != "PENDIENTE")
        | (F.col("ImporteBancoSuc") != 0)
    )
    if by_platform:
        legs = legs.withColumn("Cuenta", F.when(F.col("Lado") == "BANCO", F.lit("")).otherwise(normalize_key("Agregador")))
        legs = legs.join(platform_accounts(accounts, params), ["Lado", "Cuenta"])
    else:
        legs = legs.join(select_accounts(accounts, params), "Lado")
    legs = legs.join(
        totals, ["FechaPago", "Agregador"]
    )
    debit = F.col("Lado") == "BANCO"
    var = F.col("VarCalc")
    out = legs.select(
        "BancoIds",
        "Agregador",
        "FechaPago",
        "IdSuc",
        "Segmento",
        "Sucursal",
        "CodigoCuenta",
        F.col("Nombre").alias("NombreCuenta"),
        F.when(debit, F.col("ImporteBancoSuc")).otherwise(_zero()).alias("Debe"),
        F.when(debit, _zero()).otherwise(F.col("ImporteBancoSuc")).alias("Haber"),
        "FuenteMapeo",
        F.when(debit, F.lit(DEBIT)).otherwise(F.lit(CREDIT)).alias("TipoLinea"),
        "Observacion",
        F.col("TipoObs").alias("TipoObservacion"),
        F.when(debit, F.col("ImporteBancoSuc")).alias("ImporteBancoSuc"),
        F.when(~debit, F.col("ImporteEsperadoSuc")).alias("ImporteEsperadoSuc"),
        F.when(debit, F.when(var < 0, var).otherwise(_zero()))
        .otherwise(F.when(var > 0, var).otherwise(_zero()))
        .alias("VariacionSucursalReal"),
        F.when(debit, F.when(var < 0, F.abs(var)).otherwise(_zero()))
        .otherwise(F.when(var > 0, var).otherwise(_zero()))
        .alias("VariacionAplicada"),
        "TotalBanco",
        "TotalEsperado",
        "VariacionGrupo",
        "Rastreo",
    )
    return out.select(*[F.col(c).cast(_journal_type(c)).alias(c) if _journal_type(c) else F.col(c) for c in JOURNAL_COLUMNS])


ENTRY_COLUMNS = [c for c in JOURNAL_COLUMNS if c not in ("TotalBanco", "TotalEsperado", "VariacionGrupo")]


def journal_changes(posted: DataFrame, current: DataFrame) -> DataFrame:
    """Entries that turn the posted journal into the current one: Ajuste, then the entry.

    An entry that the posted journal holds n times more often appears n times as REVERSO,
    one that the current journal holds more often as ALTA.  Nulls are equal to each other;
    the day's totals, which every entry of a date repeats, are not compared.
    """
    both = posted.select(*ENTRY_COLUMNS, F.lit(-1).alias("_n")).unionByName(current.select(*ENTRY_COLUMNS, F.lit(1).alias("_n")))
    changed = both.groupBy(*ENTRY_COLUMNS).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    kind = F.when(F.col("_n") < 0, F.lit("REVERSO")).otherwise(F.lit("ALTA"))
    times = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n")))
    return changed.select(kind.alias("Ajuste"), *ENTRY_COLUMNS, times.alias("_time")).drop("_time")


_MONEY_COLS = {
    "Debe",
    "Haber",
    "ImporteBancoSuc",
    "ImporteEsperadoSuc",
    "VariacionSucursalReal",
    "VariacionAplicada",
    "TotalBanco",
    "TotalEsperado",
    "VariacionGrupo",
}


def _journal_type(c: str) -> str | None:
    return "decimal(18,2)" if c in _MONEY_COLS else None


def journal_balance(journal: DataFrame, totals: DataFrame) -> DataFrame:
    """Per pay date: sums of Debe and Haber against the bank total."""
    sums = journal.groupBy("FechaPago").agg(
        money(F.sum("Debe")).alias("SumaDebe"), money(F.sum("Haber")).alias("SumaHaber")
    )
    bank = totals.groupBy("FechaPago").agg(money(F.sum("TotalBanco")).alias("TotalBanco"))
    out = sums.join(bank, "FechaPago", "full")
    return out.select(
        "FechaPago",
        "SumaDebe",
        "SumaHaber",
        "TotalBanco",
        F.coalesce(
            (F.col("SumaDebe") == F.col("TotalBanco")) & (F.col("SumaHaber") == F.col("TotalBanco")),
            F.lit(False),
        ).alias("Cuadra"),
    )


def assert_balanced(balance: DataFrame) -> DataFrame:
    """Fail when any pay date does not balance; return the balance otherwise."""
    bad = balance.where(~F.col("Cuadra")).limit(5).collect()
    if bad:
        dates = ", ".join(str(r["FechaPago"]) for r in bad)
        raise ValueError(f"journal does not balance on: {dates}")
    return balance
