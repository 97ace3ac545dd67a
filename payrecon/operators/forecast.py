"""Forecast of each branch's expected platform payouts for the coming weeks.

The model is a per-branch weekday profile: the mean expected payout of each
base-date weekday over the branch's whole history, where a payout counts half as
much for every ``half_life_weeks`` weeks of its age.  It is projected
onto every weekday base date of the next ``horizon_weeks`` weeks after the last
base date in the history, and each projected payout gets its pay date from the
treasury calendar.  All steps are aggregations over the expected payouts and one
generated row per branch and future date.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.operators.calendar import attach_next_business_day
from payrecon.operators.settlements import money


def payout_forecast(
    expected: DataFrame,
    calendar: DataFrame,
    half_life_weeks: float = 4.0,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Columns: IdSuc, Sucursal, FechaBase, FechaPago, Pronostico, Observaciones."""
    last = expected.agg(F.max("FechaBase")).first()[0]
    if last is None:
        return expected.sparkSession.createDataFrame(
            [],
            "IdSuc bigint, Sucursal string, FechaBase date, FechaPago date, "
            "Pronostico decimal(18,2), Observaciones bigint",
        )
    # One series per resolved branch; unmapped names keep their own series.
    known = expected.where(F.col("FechaBase").isNotNull() & F.col("ImporteEsperado").isNotNull())
    per_day = known.withColumn("_wd", F.weekday("FechaBase")).groupBy("IdSuc", "Sucursal", "FechaBase", "_wd").agg(
        F.sum("ImporteEsperado").alias("_day")
    )
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "FechaBase") / (7 * half_life_weeks))
    profile = per_day.groupBy("IdSuc", "Sucursal", "_wd").agg(
        (F.sum(F.col("_day") * weight) / F.sum(weight)).alias("_mean"), F.count(F.lit(1)).cast("bigint").alias("Observaciones")
    )
    future = F.explode(
        F.sequence(
            F.lit(last + timedelta(days=1)), F.lit(last + timedelta(weeks=horizon_weeks))
        )
    )
    days = (
        profile.select("IdSuc", "Sucursal").distinct()
        .select("IdSuc", "Sucursal", future.alias("FechaBase"))
        .where(F.weekday("FechaBase") <= 4)
        .withColumn("_wd", F.weekday("FechaBase"))
    )
    # Null ids and names match each other, so unmapped branches are projected too.
    keys = ["IdSuc", "Sucursal", "_wd"]
    means = profile.withColumnsRenamed({k: f"_p_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys))
    projected = days.join(means, same)
    anchored = projected.withColumn(
        "_anchor", F.date_add("FechaBase", F.when(F.col("_wd") == 4, 3).otherwise(1))
    )
    paid = attach_next_business_day(anchored, "_anchor", calendar, how="left")
    return paid.select(
        "IdSuc",
        "Sucursal",
        "FechaBase",
        "FechaPago",
        money(F.col("_mean")).alias("Pronostico"),
        "Observaciones",
    )
