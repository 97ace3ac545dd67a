"""Business-day lookups on the treasury calendar.

Business days are a small dimension.  Instead of an inequality join (which Spark can
only plan as a nested loop), every day up to the last business day is given its next
business day; any date then finds its pay date with an equi-join.  Days that the calendar
lacks count as no business days and lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.dates import base_date, payment_anchor, weekday_index


def business_day_lookup(calendar: DataFrame) -> DataFrame:
    """Per day from the first business day to the last: its next business day and how many follow.

    Columns: Fecha, NextHabil (the first business day on or after Fecha) and HabilesDesde
    (the number of business days on or after it).  Each business day also answers for the
    days since the one before it, whether or not the calendar lists them.  The windows run
    over business days only, a few hundred rows a year.
    """
    business = calendar.where(F.col("DiaHabil") == 1).groupBy("Fecha").agg(F.count("*").alias("_n"))
    before = F.lag("Fecha").over(Window.orderBy("Fecha"))
    later = Window.orderBy(F.col("Fecha").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return business.select(
        F.col("Fecha").alias("NextHabil"),
        F.coalesce(F.date_add(before, 1), "Fecha").alias("_since"),
        F.sum("_n").over(later).alias("HabilesDesde"),
    ).select(F.explode(F.sequence("_since", "NextHabil")).alias("Fecha"), "NextHabil", "HabilesDesde")


def first_business_day(calendar: DataFrame):
    """The calendar's first business day, or None."""
    return calendar.where(F.col("DiaHabil") == 1).agg(F.min("Fecha")).first()[0]


def attach_next_business_day(
    df: DataFrame,
    anchor_col: str,
    calendar: DataFrame,
    how: str = "inner",
    pay_col: str = "FechaPago",
    count_col: str | None = None,
) -> DataFrame:
    """Add the first business day on or after ``anchor_col`` as ``pay_col``.

    Anchors before the first business day take that day; a null anchor has none.  With
    ``how="inner"`` rows that no business day follows are dropped, with
    ``how="left"`` they get a null pay date.  With ``count_col`` the number of
    business days on or after the anchor is added as well.
    """
    first_day = first_business_day(calendar)
    # One row per day: the planner broadcasts it, so the rows being dated are not
    # shuffled for this join.
    lookup = business_day_lookup(calendar).select(
        F.col("Fecha").alias("_cal_day"),
        F.col("NextHabil").alias("_next_business"),
        F.col("HabilesDesde").alias("_business_after"),
    )
    probe = F.col(anchor_col)
    if first_day is not None:
        probe = F.when(probe.isNotNull(), F.greatest(probe, F.lit(first_day)))
    keyed = df.withColumn("_probe", probe)
    joined = keyed.join(lookup, keyed["_probe"] == lookup["_cal_day"], how)
    joined = joined.withColumnRenamed("_next_business", pay_col)
    if count_col:
        joined = joined.withColumn(
            count_col, F.coalesce(F.col("_business_after"), F.lit(0))
        )
    return joined.drop("_probe", "_cal_day", "_business_after")


def count_business_days(df: DataFrame, after_col: str, until_col: str, calendar: DataFrame, out_col: str) -> DataFrame:
    """Add the number of business days after ``after_col``, up to and including ``until_col``.

    Null when either date is null.  Two lookups of how many business days are still to
    come, so any distance costs the same.
    """
    first_day = first_business_day(calendar)
    to_come = business_day_lookup(calendar).select(F.col("Fecha").alias("_day"), F.col("HabilesDesde").alias("_left"))
    for col, left in ((after_col, "_left_after"), (until_col, "_left_until")):
        next_day = F.date_add(col, 1)
        keyed = df.withColumn("_probe", F.greatest(next_day, F.lit(first_day)) if first_day else next_day)
        df = keyed.join(to_come, F.col("_probe") == F.col("_day"), "left").withColumn(left, F.coalesce("_left", F.lit(0))).drop("_probe", "_day", "_left")
    days = (F.col("_left_after") - F.col("_left_until")).cast("int")
    return df.withColumn(out_col, F.when(F.col(after_col).isNotNull() & F.col(until_col).isNotNull(), days)).drop("_left_after", "_left_until")


def pay_dates(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekday, base date, anchor and pay date of every operation date of the orders."""
    days = (
        orders.where(F.col("Fecha").isNotNull())
        .select(F.to_date("Fecha").alias("FechaOper"))
        .distinct()
        .select(
            "FechaOper",
            weekday_index("FechaOper").alias("DiaSemana"),
            base_date("FechaOper").alias("FechaBase"),
            payment_anchor("FechaOper").alias("PagoAnchor"),
        )
    )
    out = attach_next_business_day(days, "PagoAnchor", calendar, how="left")
    return out.select("FechaOper", "DiaSemana", "FechaBase", "PagoAnchor", "FechaPago")
