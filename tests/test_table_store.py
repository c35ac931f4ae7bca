"""Stored tables across stopped and repeated merges, and numbers at their limits (invented data)."""

import datetime as dt
from decimal import Decimal

import pytest
from datasets import trades_frame
from pyspark.sql import functions as F
from holdfast.operators.merge import RepeatedKeyError
from holdfast.schemas import DAILY_RESULT, TRADES
from holdfast.sources import tables
from holdfast.sources.storage import run_folder
from holdfast.sources.tables import TableStore


def lot(symbol, amount=1, rate=1):
    return (symbol, "2024-01-05", 10, amount, 1, "USD", rate, "b")


def amounts(store):
    return {r.symbol: int(r.amount) for r in store.read(TRADES).collect()}


def test_stopped_merge_loses_no_row(spark, monkeypatch):
    root = run_folder(spark, "test-store")
    store = TableStore(spark, root)
    store.merge(trades_frame(spark, [lot("A"), lot("B")]), TRADES)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_text", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(trades_frame(spark, [lot("A", 5), lot("C")]), TRADES)
    assert amounts(TableStore(spark, root)) == {"A": 1, "B": 1}
    for _ in range(3):
        store.merge(trades_frame(spark, [lot("A", 5), lot("C")]), TRADES)
        assert amounts(TableStore(spark, root)) == {"A": 5, "B": 1, "C": 1}
    with pytest.raises(RepeatedKeyError):
        store.merge(trades_frame(spark, [lot("A", 7), lot("A", 8)]), TRADES)
    assert amounts(store) == {"A": 5, "B": 1, "C": 1}


def test_the_latest_batch_wins_whatever_the_order_of_merges(spark):
    store = TableStore(spark, run_folder(spark, "test-store"))

    def merge(*rows):
        rows = [(symbol, dt.date(2024, 1, day), units, batch) for symbol, day, units, batch in rows]
        facts = spark.createDataFrame(rows, "symbol string, date date, number_owned int, batch int")
        store.merge(facts, DAILY_RESULT, batch=F.col("batch"))
        return {(r.symbol, r.date.day): r.number_owned and int(r.number_owned) for r in store.read(DAILY_RESULT).collect()}

    assert store.last_batch(DAILY_RESULT) is None
    assert merge(("A", 1, 1, 10), ("A", 1, 2, 20), ("B", 1, 3, 10)) == {("A", 1): 2, ("B", 1): 3}
    both = {("A", 1): 2, ("B", 1): None, (None, 2): 5}
    assert merge(("B", 1, None, 30), (None, 2, 5, 15)) == both
    assert merge(("A", 1, 1, 10), ("B", 1, 3, 10)) == both
    assert store.last_batch(DAILY_RESULT) == 30
    assert merge() == both
    with pytest.raises(RepeatedKeyError):
        merge(("A", 1, 1, 40), ("A", 1, 2, 40))
    assert store.last_batch(DAILY_RESULT) == 30
