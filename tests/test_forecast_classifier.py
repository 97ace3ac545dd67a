"""Forecast and classifier checked on rows built here, with held-out evaluation."""

from datetime import date, timedelta
from decimal import Decimal as D

from payrecon.operators.classifier import predict_category, train_category_model
from payrecon.operators.forecast import payout_forecast
from payrecon.operators.settlements import EXPECTED_DDL
from payrecon.sources.tables import ddl


def calendar(spark, first, days):
    rows = [
        (first + timedelta(days=i), 1 if (first + timedelta(days=i)).weekday() < 5 else 0)
        for i in range(days)
    ]
    return spark.createDataFrame(rows, ddl("treasury_calendar"))


def test_forecast_repeats_a_stable_weekday_profile(spark):
    start = date(2026, 1, 5)  # a Monday
    rows = []
    for i in range(56):
        d = start + timedelta(days=i)
        if d.weekday() < 5:
            amount = D("100.00") + d.weekday() * 10
            rows.append((d, "Centro", d, "Centro", 1, "A", "CAT_UBER", f"k{i}", amount))
    # A payout with no amount is ignored by the profile.
    rows.append((start, "Centro", start, "Centro", 1, "A", "CAT_UBER", "nul", None))
    expected = spark.createDataFrame(rows, EXPECTED_DDL)
    got = payout_forecast(expected, calendar(spark, start, 120), horizon_weeks=2)
    out = {r.FechaBase: r.Pronostico for r in got.collect()}
    assert len(out) == 10
    for d, v in out.items():
        assert v == D("100.00") + d.weekday() * 10


def test_forecast_covers_unmapped_branches_and_old_payouts(spark):
    monday = date(2026, 1, 5)
    old, recent = monday - timedelta(weeks=12), monday
    rows = [
        (old, "Vieja", old, "Vieja", 7, "A", "CAT_UBER", "a", D("70.00")),
        (recent, "Sin mapa", recent, None, None, None, None, "b", D("30.00")),
        (recent - timedelta(weeks=4), "Sin mapa", old, None, None, None, None, "c", D("60.00")),
    ]
    expected = spark.createDataFrame(rows, EXPECTED_DDL)
    got = payout_forecast(expected, calendar(spark, monday, 60), half_life_weeks=4, horizon_weeks=1).collect()
    assert {(r.IdSuc, r.Pronostico, r.Observaciones) for r in got} >= {(7, D("70.00"), 1)}
    assert any(r.IdSuc is None for r in got)


def test_classifier_held_out_accuracy(spark):
    # Made-up payment descriptions with category-specific words.
    words = {"renta": ["renta local", "pago renta mensual"], "luz": ["recibo luz", "luz cfe"]}
    rows = []
    for cat, texts in words.items():
        for i in range(40):
            rows.append((f"r{cat}{i}", texts[i % 2] + f" ref{i}", cat))
    df = spark.createDataFrame(rows, "k string, Descripcion string, Categoria string")
    train = df.where(~df.k.endswith("7"))
    test = df.where(df.k.endswith("7"))
    model = train_category_model(train)
    pred = predict_category(model, test.select("k", "Descripcion"), ["k"])
    joined = pred.join(test, "k").collect()
    accuracy = sum(r.CategoriaPredicha == r.Categoria for r in joined) / len(joined)
    assert len(joined) == test.count() and accuracy == 1.0
