"""Payment workbooks and the report file, with texts and ids that are easily damaged."""

import os
from payrecon.plans.reports import payout_forecast
from payrecon.sources.tables import ddl

BIG = 9007199254740993  # one more than a double can hold


def test_forecasts_rest_on_the_whole_history(spark, scratch):
    # Made-up orders: 100 pesos on five Mondays of 2025, long before the reconciliation's window, and on one in 2026.
    days = ["2025-09-01", "2025-09-08", "2025-10-06", "2025-11-03", "2025-11-10", "2026-03-02"]
    orders = spark.sql(" union all ".join(f"select {i} IdPedido, timestamp_ntz'{d} 10:00:00' Fecha, 'Centro' Sucursal, 100.00 PagoSucursal, 'UBER' Plataforma, timestamp_ntz'{d} 20:00:00' Recibido" for i, d in enumerate(days)))
    orders.write.parquet(f"{scratch}/platform_orders.parquet")
    spark.createDataFrame([("Centro", None, 1, "A", "1")], ddl("branch_catalog")).write.parquet(f"{scratch}/branch_catalog.parquet")
    spark.sql("select explode(sequence(date'2025-09-01', date'2026-12-31')) Fecha, 1 DiaHabil").write.parquet(f"{scratch}/treasury_calendar.parquet")
    rows = payout_forecast(spark, scratch).collect()
    mondays = [r for r in rows if r["FechaBase"].weekday() == 0]
    assert len(mondays) == 4 and {(r["Observaciones"], str(r["Pronostico"])) for r in mondays} == {(6, "100.00")}
