"""Edge cases of the operators on small inputs built here (invented values)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from examples import D, fx_df, quotes_df, trades_df
from holdfast.functions.keys import split_ticker
from holdfast.operators import instruments as ins
from holdfast.operators import measures as ms
from holdfast.operators import positions as pos
from holdfast.operators import responses as rs
from holdfast.operators import timeseries as ts
from holdfast.operators import valuation as val
from holdfast.operators.merge import RepeatedKeyError, upsert


def test_split_ticker(spark):
    df = spark.createDataFrame([("AAA.X1",), ("AAA",), ("AAA.B.X1",), (None,)], "t string")
    inst, exch = split_ticker("t")
    got = [tuple(r) for r in df.select(inst, exch).collect()]
    assert got == [("AAA", "X1"), ("AAA", None), ("AAA", "X1"), (None, None)]


def test_densify_drops_rows_before_first_close_and_closeless_series(spark):
    q = quotes_df(spark, [("A", "2024-01-01", None, 5), ("A", "2024-01-02", 10, 5), ("N", "2024-01-01", None, 1)])
    q = q.withColumn("open", F.when(F.col("date") == D("2024-01-01"), F.lit(Decimal(7))).otherwise(F.lit(None)).cast("decimal(20,10)"))
    dense = ts.densify_quotes(q, D("2024-01-03")).orderBy("date").collect()
    assert [r.symbol for r in dense] == ["A", "A"]
    assert dense[0].date == D("2024-01-02") and dense[0].open is None  # no seed from before the first close
    assert dense[1].close == Decimal(10) and dense[1].volume == 0


def test_null_high_is_carried_alone(spark):
    q = quotes_df(spark, [("A", "2024-01-01", 10, 1), ("A", "2024-01-02", 11, 1)])
    q = q.withColumn("high", F.when(F.col("date") == D("2024-01-02"), None).otherwise(F.col("high")))
    day2 = ts.densify_quotes(q, D("2024-01-02")).where(F.col("date") == D("2024-01-02")).first()
    assert day2.high == Decimal(10) and day2.close == Decimal(11)


def test_big_weekday_volume_kept(spark):
    q = quotes_df(spark, [("A", "2024-01-02", 10, 3_000_000_000)])
    assert ts.densify_quotes(q, D("2024-01-02")).first().volume == 3_000_000_000


def test_latest_delivery_wins_and_keeps_its_nulls(spark):
    q = quotes_df(spark, [("A", "2024-01-02", 10, 1), ("A", "2024-01-02", None, 2)])
    q = q.withColumn("ingest_date", F.when(F.col("volume") == 2, D("2024-02-01")).otherwise(D("2024-01-03")))
    row = ts.latest_quote_per_day(q).first()
    assert row.close is None and row.volume == 2


def test_positions_ignore_future_lots_and_keep_first_currency(spark):
    trades = trades_df(
        spark,
        [
            ("A", "2024-01-01", 10, 1, 1, "USD", 0.9, "b"),
            ("A", "2024-01-02", 10, 1, 1, "EUR", 1, "b"),
            ("A", "2024-02-01", 10, 1, 1, "EUR", 1, "b"),
        ],
    )
    p = pos.daily_positions(trades, D("2024-01-03")).orderBy("date").collect()
    assert [r.date.day for r in p] == [1, 2, 3]
    assert {r.currency for r in p} == {"USD"}
    assert p[-1].units == Decimal(2)


def test_zero_units_give_null_average(spark):
    trades = trades_df(spark, [("A", "2024-01-01", 10, 5, 1, "EUR", 1, "b"), ("A", "2024-01-02", 10, -5, 1, "EUR", 1, "b")])
    avg = pos.average_costs(pos.daily_positions(trades, D("2024-01-02"))).orderBy("date").collect()
    assert avg[0].avg_buy_price == Decimal(10) and avg[1].avg_buy_price is None


def test_attach_fx_defaults_to_one_and_ignores_other_targets(spark):
    trades = trades_df(spark, [("A", "2024-01-01", 10, 1, 1, "USD", 0.9, "b")])
    fx = fx_df(spark, [("2024-01-02", 0.9)]).unionByName(fx_df(spark, [("2024-01-01", 0.8)], pair=("USD", "GBP")))
    positions = pos.daily_positions(trades, D("2024-01-02"))
    rates = val.attach_fx(positions, ts.densify_fx(fx, D("2024-01-02"))).orderBy("date").collect()
    assert [r.currency_exchange_rate for r in rates] == [Decimal(1), Decimal("0.9")]


def test_pooled_total_leaves_out_symbol_ending_early(spark):
    facts = spark.createDataFrame(
        [("A", D("2024-01-02"), Decimal(5), Decimal(1), Decimal(1), Decimal(2)),
         ("B", D("2024-01-01"), Decimal(7), Decimal(1), Decimal(1), Decimal(2))],
        "symbol string, date date, total_value decimal(20,10), product_profit decimal(20,10), "
        "currency_profit decimal(20,10), unrealized_total_profit decimal(20,10)",
    )
    assert ms.current_totals(facts).first().total_value == Decimal(5)


def test_short_history_lookback_is_null_but_trailing_falls_back(spark):
    q = quotes_df(spark, [("A", "2022-01-03", 10, 1), ("A", "2024-01-03", 20, 1)]).drop("ingest_date")
    dense = ts.densify(q, D("2024-01-03"), ["symbol"], volume_column="volume")
    assert ms.lookback_values(dense).first().value_5_years_ago is None
    trailing = ms.cagr_trailing(dense).first()
    assert trailing.cagr_5y == pytest.approx(2 ** (12 / 24) - 1)


def test_growth_null_for_one_month_or_zero_start(spark):
    one_month = quotes_df(spark, [("A", "2024-01-01", 10, 1), ("A", "2024-01-31", 20, 1)]).drop("ingest_date")
    assert ms.cagr_all_time(one_month).first().cagr is None
    zero = quotes_df(spark, [("A", "2024-01-31", 0, 1), ("A", "2024-02-01", 20, 1)]).drop("ingest_date")
    assert ms.cagr_all_time(zero).first().cagr is None
    boundary = quotes_df(spark, [("A", "2024-01-31", 10, 1), ("A", "2024-02-01", 20, 1)]).drop("ingest_date")
    assert ms.cagr_all_time(boundary).first().months == 1


def test_upsert_twice_and_repeated_keys(spark):
    existing = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    batch = spark.createDataFrame([("B", 3), ("C", 4)], "k string, v int")
    once = upsert(existing, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("A", 1), ("B", 3), ("C", 4)]
    with pytest.raises(RepeatedKeyError):
        upsert(existing, batch.unionByName(batch), ["k"])
    nulls = spark.createDataFrame([(None, 1)], "k string, v int")
    assert upsert(nulls, spark.createDataFrame([(None, 9)], "k string, v int"), ["k"]).collect()[0].v == 9


def test_refresh_mode_gap_rule(spark):
    listings = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "X")], "io_symbol string, exchange_symbol string")
    bars = spark.createDataFrame([("B", D("2024-01-01")), ("C", D("2023-12-31"))], "symbol string, date date")
    modes = {r.symbol: r.output_size for r in ins.refresh_mode(listings, bars, D("2024-03-31")).collect()}
    assert modes == {"A": "full", "B": "compact", "C": "full"}


def test_classification_order(spark):
    # Made-up provider bodies.
    rows = [
        (1, 200, '{"Information": "Thank you, our standard API rate limit is 25 requests per day."}'),
        (2, 200, '{"Information": "A note"}'),
        (3, 429, ""),
        (4, 200, '{"Error Message": "bad call"}'),
        (5, 200, '{"Meta Data": {'),
        (6, 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "response_id long, http_status int, body string")
    got = {r.response_id: r.status for r in rs.classify_responses(df).collect()}
    assert got == {1: "rate_limited", 2: "ok", 3: "http_error", 4: "error_message", 5: "unparsable", 6: "unparsable"}


def test_empty_series_map_gives_no_bars(spark):
    body_empty = '{"Meta Data": {"2. Symbol": "AAA.X1"}, "Time Series (Daily)": {}}'
    body_none = '{"Meta Data": {"2. Symbol": "AAA.X1"}}'
    df = spark.createDataFrame([(1, body_empty), (2, body_none)], "response_id long, body string")
    assert rs.flatten_quotes(rs.parse_price_payloads(df)).count() == 0


def test_trailing_window_bounds(spark):
    df = spark.createDataFrame([(D("2019-01-09"),), (D("2019-01-10"),), (D("2024-01-09"),)], "date date")
    kept = [r.date for r in ts.trailing_window(df, D("2024-01-09")).collect()]
    assert kept == [D("2019-01-10"), D("2024-01-09")]


def test_lots_of_one_file_are_expanded_by_many_tasks(spark):
    lots = trades_df(spark, [("A", "2024-01-01", 10 + i, 1, 1, "EUR", 1, "b") for i in range(40)]).coalesce(1)
    days = pos.expand_lot_days(lots, D("2024-01-03"))
    assert days.count() == 120
    per_task = days.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= spark.sparkContext.defaultParallelism
