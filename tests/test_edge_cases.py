"""Edge cases of cleaning, matching bounds, collation and the table sinks."""

import os
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.operators import matching as mt
from payrecon.operators.branches import resolve_branch
from payrecon.operators.ingest import split_orders
from payrecon.plans.ingest import load_order_reports
from payrecon.plans.reconciliation import Reconciliation, reconcile_snapshots
from payrecon.sources.sinks import publish_view, replace_partitions
from payrecon.sources.tables import ddl
from tests.conftest import data_dir

P = ReconParams()
DEP = "BancoId bigint, FechaPago date, ImporteBanco decimal(18,2)"
EXP = (
    "FechaPago date, Rastreo string, ImporteEsperado decimal(18,2), IdSuc bigint, "
    "Sucursal string, Segmento string, FuenteMapeo string"
)
DAY = date(2026, 1, 6)


def _pairs(spark, tier, deposits, expected):
    d = spark.createDataFrame(deposits, DEP)
    e = spark.createDataFrame(expected, EXP)
    return sorted((int(r.BancoIds), r.Rastreo) for r in tier(d, e, P).collect())


def exp_row(key, amount, id_suc=1):
    return (DAY, key, D(amount), id_suc, key, "S", "CAT_UBER")


def test_fee_band_edges(spark):
    deposits = [(1, DAY, D("100.00")), (2, DAY, D("200.00")), (3, DAY, D("300.00")), (4, DAY, D("400.00"))]
    expected = [exp_row("a", "113.16"), exp_row("b", "186.83"), exp_row("c", "314.67"), exp_row("d", "385.32")]
    # Gaps 13.16 and 14.68 fall outside the band; 13.17 and 14.67 inside.
    assert _pairs(spark, mt.match_fee, deposits, expected) == [(2, "b"), (3, "c")]


def test_nearest_bound_and_ties(spark):
    deposits = [(1, DAY, D("90.00")), (2, DAY, D("110.00")), (3, DAY, D("1800.00")), (4, DAY, D("2800.00"))]
    expected = [exp_row("a", "100.00"), exp_row("b", "1000.00"), exp_row("c", "3600.01")]
    # 90 and 110 tie for 100; the smaller BancoId wins.  A gap of 800.00 is
    # inside the bound, 800.01 outside.
    assert _pairs(spark, mt.match_nearest, deposits, expected) == [(1, "a"), (3, "b")]


def test_null_trace_key_matches_in_two_tiers(spark):
    deposits = [(1, DAY, D("100.00")), (2, DAY, D("86.08"))]
    expected = [(DAY, None, D("100.00"), None, None, None, "SIN_MAPEO")]
    c = mt.match_cascade(spark.createDataFrame(deposits, DEP), spark.createDataFrame(expected, EXP), P)
    obs = sorted((r.BancoIds, r.Observacion) for r in c.pairs.collect())
    assert obs == [("1", "UBER exact match"), ("2", "UBER fee match")]


def test_accent_insensitive_branch_names(spark):
    branches = spark.createDataFrame(
        [("Mérida", "ue-merida", 7, "A", "1")], ddl("branch_catalog")
    )
    names = spark.createDataFrame([("merida",), ("MÉRIDA",), ("mérida ",)], "SucursalOrigen string")
    exact = {r.SucursalOrigen: r.FuenteMapeo for r in resolve_branch(names, branches).collect()}
    folded = {
        r.SucursalOrigen: r.FuenteMapeo
        for r in resolve_branch(names, branches, accent_insensitive=True).collect()
    }
    assert set(exact.values()) == {"SIN_MAPEO"}
    assert folded == {"merida": "CAT_UBER", "MÉRIDA": "CAT_UBER", "mérida ": "SIN_MAPEO"}


def test_journal_written_by_pay_date_and_published(spark, scratch):
    run = Reconciliation(spark, data_dir("sf0.001"))
    journal = publish_view(run.journal, "journal_test_view")
    out = os.path.join(scratch, "journal")
    replace_partitions(journal, out, "FechaPago")
    replace_partitions(journal.where(F.col("FechaPago") == journal.agg(F.max("FechaPago")).first()[0]), out, "FechaPago")
    assert spark.read.parquet(out).count() == journal.count()
    assert spark.table("journal_test_view").count() == journal.count()


def test_snapshots_share_runs_by_month(spark):
    dates = [date(2026, 3, 2), date(2026, 3, 9)]
    snaps = reconcile_snapshots(spark, data_dir("sf0.001"), dates)
    single = Reconciliation(spark, data_dir("sf0.001"), ReconParams(as_of=date(2026, 3, 9))).journal
    assert snaps.where(F.col("AsOf") == date(2026, 3, 9)).count() == single.count()
    assert snaps.count() == 2 * single.count()


def test_order_ingest_is_idempotent(spark, scratch):
    reports = spark.createDataFrame(
        [
            (1, datetime(2026, 1, 2, 10), "Centro", D("10.00"), "UBER", datetime(2026, 1, 3)),
            (1, datetime(2026, 1, 2, 10), "Centro", D("10.00"), "UBER", datetime(2026, 1, 3)),
            (2, None, "Centro", D("5.00"), "UBER", datetime(2026, 1, 3)),
            (3, datetime(2026, 1, 2, 11), None, D("5.00"), "UBER", datetime(2026, 1, 3)),
        ],
        ddl("platform_orders"),
    )
    kept, quarantined = split_orders(reports)
    assert [r.IdPedido for r in kept.collect()] == [1]
    assert sorted((r.IdPedido, r.ColumnaNula) for r in quarantined.collect()) == [(2, "Fecha"), (3, "Sucursal")]
    src = os.path.join(scratch, "reports")
    reports.write.parquet(src)
    orders, quarantine = os.path.join(scratch, "orders"), os.path.join(scratch, "quarantine")
    load_order_reports(spark, src, orders, quarantine)
    load_order_reports(spark, src, orders, quarantine)
    assert spark.read.parquet(orders).count() == 1
    assert spark.read.parquet(quarantine).count() == 2


def test_accent_insensitive_platform_labels(spark):
    from payrecon.operators.settlements import kept_orders

    labels = ["UBER", "uber", "Uber", "UBER ", "ÜBER", None, "RAPIDO"]
    orders = spark.createDataFrame(
        [(i, datetime(2026, 1, 5), "x", D("1.00"), lab, datetime(2026, 1, 6)) for i, lab in enumerate(labels)],
        ddl("platform_orders"),
    )
    exact = {r.Plataforma for r in kept_orders(orders, P).collect()}
    folded = {r.Plataforma for r in kept_orders(orders, P.with_(accent_insensitive=True)).collect()}
    assert exact == {"UBER"}
    assert folded == {"UBER", "uber", "Uber", "ÜBER"}


def test_reconciliation_job_writes_publishes_and_balances(spark, scratch):
    from payrecon.plans.reconciliation import run_reconciliation, write_snapshots

    out = os.path.join(scratch, "journal")
    first = run_reconciliation(spark, data_dir("sf0.001"), out, view_name="journal_job_view").count()
    # A rerun replaces the earlier result instead of adding to it.
    again = run_reconciliation(spark, data_dir("sf0.001"), out, view_name="journal_job_view")
    assert again.count() == first == spark.table("journal_job_view").count()
    snaps = os.path.join(scratch, "snapshots")
    write_snapshots(spark, data_dir("sf0.001"), snaps, [date(2026, 2, 2), date(2026, 3, 2)])
    write_snapshots(spark, data_dir("sf0.001"), snaps, [date(2026, 3, 2)])
    stored = spark.read.parquet(snaps)
    assert sorted(r[0] for r in stored.select("AsOf").distinct().collect()) == [date(2026, 2, 2), date(2026, 3, 2)]
