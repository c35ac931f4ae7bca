"""Worked examples: a two-symbol portfolio over one week and a sparse growth series."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from examples import D, fx_df, quotes_df, trades_df
from holdfast.operators import forecast as fc
from holdfast.operators import measures as ms
from holdfast.operators import timeseries as ts
from holdfast.operators import valuation as val
from holdfast.operators.calendars import dim_date

AS_OF = D("2024-01-09")


@pytest.fixture(scope="module")
def week(spark):
    quotes = quotes_df(
        spark,
        [
            ("AAA", "2024-01-04", 100, 1000),
            ("AAA", "2024-01-05", 102, 1100),
            ("AAA", "2024-01-08", 105, 900),
            ("BBB", "2024-01-05", 50, 300),
            ("BBB", "2024-01-06", 51, 40),
            ("BBB", "2024-01-09", 49, 200),
        ],
    )
    fx = fx_df(spark, [("2024-01-04", 0.90), ("2024-01-05", 0.92), ("2024-01-08", 0.95)])
    trades = trades_df(
        spark,
        [
            ("AAA", "2024-01-04", 110, 10, 2, "USD", 0.90, "b1"),
            ("AAA", "2024-01-08", 112, 5, 2, "USD", 0.94, "b1"),
            ("BBB", "2024-01-04", 48, 4, 1, "EUR", 1, "b2"),
        ],
    )
    prices = ts.densify_quotes(quotes, AS_OF)
    rates = ts.densify_fx(fx, AS_OF)
    facts = val.daily_result(trades, prices, rates, AS_OF)
    return prices, facts


EXPECTED = {
    # (symbol, date): (date_id, rate, total_investment, local, value, units, avg, close, product, currency, total)
    ("AAA", "2024-01-04"): (20240401, "0.9", "990", "1100", "1000", "10", "99", "100", "10", "0", "10"),
    ("AAA", "2024-01-05"): (20240501, "0.92", "990", "1100", "1020", "10", "99", "102", "8", "22", "30"),
    ("AAA", "2024-01-07"): (20240701, "0.92", "990", "1100", "1020", "10", "99", "102", "8", "22", "30"),
    ("AAA", "2024-01-08"): (20240801, "0.95", "1516.4", "1660", "1575", "15", "101.0933333333", "105", "-2", "60.6", "58.6"),
    ("AAA", "2024-01-09"): (20240901, "0.95", "1516.4", "1660", "1575", "15", "101.0933333333", "105", "-2", "60.6", "58.6"),
    ("BBB", "2024-01-04"): (20240401, "1", "192", "192", None, "4", "48", None, None, "0", None),
    ("BBB", "2024-01-06"): (20240601, "1", "192", "192", "204", "4", "48", "51", "12", "0", "12"),
    ("BBB", "2024-01-09"): (20240901, "1", "192", "192", "196", "4", "48", "49", "4", "0", "4"),
}


def test_daily_result_week(week):
    _, facts = week
    rows = {(r.symbol, r.date.isoformat()): r for r in facts.collect()}
    assert len(rows) == 12
    cols = [
        "date_id", "currency_exchange_rate", "total_investment", "local_total_investment",
        "total_value", "number_owned", "avg_buy_price", "value_single_io", "product_profit",
        "currency_profit", "unrealized_total_profit",
    ]
    for key, want in EXPECTED.items():
        row = rows[key]
        for col, value in zip(cols, want):
            got = row[col]
            if value is None or col == "date_id":
                assert got == value, (key, col, got)
            else:
                assert got == Decimal(value), (key, col, got)
    assert rows[("AAA", "2024-01-05")].currency == "USD"


def test_weekend_bar_keeps_close_but_not_volume(week):
    prices, _ = week
    sat = prices.where((F.col("symbol") == "BBB") & (F.col("date") == D("2024-01-06"))).first()
    assert sat.close == Decimal("51") and sat.volume == 0
    filled = prices.where((F.col("symbol") == "AAA") & (F.col("date") == D("2024-01-07"))).first()
    assert filled.close == Decimal("102") and filled.volume == 0


def test_current_totals_and_forecasts(spark, week):
    _, facts = week
    totals = ms.current_totals(facts).first()
    assert totals.date == AS_OF
    assert totals.total_value == Decimal("1771")
    assert totals.product_profit == Decimal("2")
    assert totals.currency_profit == Decimal("60.6")
    assert totals.unrealized_total_profit == Decimal("62.6")
    horizon = {r.rate: r.forecast for r in fc.forecast_horizon(facts).collect()}
    assert round(horizon[0.05], 2) == 4698.99
    assert round(horizon[0.07], 2) == 6853.21
    curve = fc.forecast_curve(facts, dim_date(spark, AS_OF))
    one_year = curve.where((F.col("date") == D("2025-01-09")) & (F.col("rate") == 0.05)).first()
    assert round(one_year.forecast, 2) == 1859.80
    assert curve.where(F.col("date") <= AS_OF).count() == 0


@pytest.fixture(scope="module")
def sparse_growth(spark):
    return quotes_df(
        spark,
        [
            ("G", "2018-01-31", 50, 1),
            ("G", "2019-01-04", 60, 1),
            ("G", "2022-12-30", 90, 1),
            ("G", "2024-01-09", 105, 1),
        ],
    ).drop("ingest_date")


def test_growth_rates_sparse_series(sparse_growth):
    all_time = ms.cagr_all_time(sparse_growth).first()
    assert all_time.months == 72
    assert all_time.cagr == pytest.approx(0.131627, abs=1e-6)
    trailing = ms.cagr_trailing(sparse_growth).first()
    assert trailing.cagr_5y == pytest.approx(0.118427, abs=1e-6)
    assert trailing.cagr_1y == pytest.approx(0.152914, abs=1e-6)
    labels = ms.options_overview(sparse_growth).first()
    assert (labels.label_all_time, labels.label_5y, labels.label_1y) == ("13.16%", "11.84%", "15.29%")
    rounded = ms.percent_labels(ms.cagr_trailing(sparse_growth), "cagr_5y").first()
    assert rounded.rate_rounded == pytest.approx(0.1184, abs=1e-12)
