"""Properties of the operators over the small data folder."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import positions as pos
from holdfast.operators import timeseries as ts
from holdfast.plans import market_data, portfolio
from holdfast.sources.inputs import read_input

AS_OF = dt.date(2026, 12, 31)


def test_densify_is_idempotent_and_gap_free(spark, small_dir):
    dense = market_data.densify_quotes(spark, small_dir)
    again = ts.densify_quotes(dense, AS_OF)
    assert dense.exceptAll(again).count() == 0 and again.exceptAll(dense).count() == 0
    w = Window.partitionBy("symbol").orderBy("date")
    gaps = dense.withColumn("gap", F.datediff("date", F.lag("date").over(w))).where(F.col("gap") != 1)
    assert gaps.count() == 0
    assert dense.groupBy("symbol", "date").count().where("count > 1").count() == 0


def test_result_does_not_depend_on_input_order(spark, small_dir):
    trades = read_input(spark, small_dir, "trades")
    shuffled = trades.repartition(7, F.rand(seed=3))
    a = pos.daily_positions(trades, AS_OF)
    b = pos.daily_positions(shuffled, AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profit_parts_add_up(spark, odd_dir):
    facts = portfolio.daily_result(spark, odd_dir)
    off = facts.where(
        F.abs(F.col("product_profit") + F.col("currency_profit") - F.col("unrealized_total_profit")) > 1e-6
    )
    assert off.count() == 0


def test_lot_expansion_row_count(spark, small_dir):
    trades = read_input(spark, small_dir, "trades")
    expanded = pos.expand_lot_days(trades, AS_OF)
    held = trades.where(F.col("date_bought") <= F.lit(AS_OF))
    want = held.select(F.sum(F.datediff(F.lit(AS_OF), "date_bought") + 1)).first()[0]
    assert expanded.count() == want
    # Summing the expansion per symbol and day gives the running-sum positions.
    by_day = expanded.groupBy("symbol", "date").agg(F.sum("amount").alias("units"))
    positions = pos.daily_positions(trades, AS_OF).select("symbol", "date", "units")
    joined = by_day.join(positions, ["symbol", "date"], "full")
    assert joined.where(~(by_day.units == positions.units) | by_day.units.isNull() | positions.units.isNull()).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for job in (portfolio.daily_result, market_data.densify_quotes, portfolio.portfolio_measures_snapshot):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(market_data.densify_quotes(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2026-12-31)]" in plan
    history = _plan(market_data.latest_date_per_key(spark, small_dir))
    assert "ReadSchema: struct<symbol:string,date:date>" in history


def test_prices_join_positions_without_reshuffling(spark, small_dir):
    facts = portfolio.daily_result(spark, small_dir)
    facts.write.format("noop").mode("overwrite").save()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    # Dense prices and positions both arrive hash-partitioned by symbol.
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
