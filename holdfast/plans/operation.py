"""Stored tables kept up over many landing days.

Both jobs go on from the tables in ``folder``: they apply the landing days that
came since, all by one job per table, and the stored rows record their day. A run
that stops anywhere is repeated by the next one with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_date_id
from holdfast.operators import responses as rs
from holdfast.operators import timeseries as ts
from holdfast.operators import valuation as val
from holdfast.plans import BASE_CURRENCY
from holdfast.plans.refresh import days_together, dense_fx_batch, dense_price_batch
from holdfast.schemas import DAILY_RESULT, DAILY_RUNS, FX_RATES, PRICES
from holdfast.sources import landing, payloads
from holdfast.sources.inputs import read_input
from holdfast.sources.storage import path_exists, run_folder
from holdfast.sources.tables import TableStore


def run_pending_days(store: TableStore, responses: DataFrame, trades: DataFrame) -> None:
    """Run every landing day that ``store`` has not finished.

    A day's ok bodies are landed and the outcome of its requests is recorded. If
    one of them failed, the day ends there, and its bodies are never read again.
    The other days' prices and rates are filled up to their own day and upserted,
    and the fact is valued as of the last of them. Facts of the days before are
    part of that one, so they are not computed one by one.
    """
    number = calendar_date_id("ingest_date")
    root = f"{store.root}/bronze/landing"
    seen = store.last_batch(DAILY_RUNS) or 0
    classified = rs.classify_responses(responses.where(number > seen))
    landing.land_payloads(rs.landed_bodies(classified), root)
    store.merge(rs.ingest_run_summary(classified), DAILY_RUNS, unique_keys=True, batch=number)

    finished = store.last_batch(DAILY_RESULT) or 0
    good = store.read(DAILY_RUNS).where(~F.col("run_failed") & (number > finished)).select("ingest_date")
    days = [row.ingest_date for row in good.collect()]
    if not days:
        return
    last = max(days)
    landed = landing.read_landing(store.spark, root).where(F.col("ingest_date").isin(days))
    day = F.col("ingest_date")
    store.merge(dense_price_batch(landed, day, by_day=True), PRICES, unique_keys=True, batch=number)
    store.merge(dense_fx_batch(landed, day, by_day=True), FX_RATES, unique_keys=True, batch=number)
    facts = val.daily_result(trades, store.read(PRICES), store.read(FX_RATES), last, BASE_CURRENCY)
    store.merge(facts, DAILY_RESULT, unique_keys=True, batch=calendar_date_id(F.lit(last)))


def run_daily_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the whole daily job for every landing day that is still to do, and
    return the fact table after the last one."""
    store = TableStore(spark, folder or run_folder(spark, "run_daily_history"))
    run_pending_days(store, read_input(spark, data_dir, "provider_responses"), read_input(spark, data_dir, "trades"))
    return store.read(DAILY_RESULT).drop("id")


def merge_payload_files(store: TableStore, root: str) -> None:
    """Upsert the JSON documents under ``root`` into the stored prices and rates.

    Every landing day is filled up to that day from its own documents. Documents
    of days that a table has already are not opened. A day without a document of
    a series changes nothing of it, nor does a document without bars. If two
    listings of one instrument land on the same day, the greater file name counts.
    """
    for category, scan, flatten, keys, spec in (
        (rs.PRICE_CATEGORY, payloads.scan_quote_payload_files, rs.flatten_quotes, ["symbol"], PRICES),
        (rs.FX_CATEGORY, payloads.scan_fx_payload_files, rs.flatten_fx, list(ts.FX_KEYS), FX_RATES),
    ):
        if not path_exists(store.spark, f"{root}/{category}"):
            continue
        done = store.last_batch(spec)
        since = dt.datetime.strptime(str(done), "%Y%m%d").date() + dt.timedelta(days=1) if done else None
        documents = scan(store.spark, f"{root}/{category}", since).where(F.size("series") > 0)
        documents = documents.withColumn("ingest_date", payloads.payload_day(F.col("source_file")))
        keys = ["ingest_date", *keys]
        # Filling needs a series' day in one task anyway, so one shuffle serves both steps.
        bars = flatten(documents, ("ingest_date", "source_file")).repartition(*keys)
        bars = ts.latest_per_key(bars, [*keys, "date"], "source_file")
        volume = "volume" if "volume" in spec.columns else None
        dense = ts.densify(bars, F.col("ingest_date"), keys, ts.PRICE_COLUMNS, volume_column=volume)
        store.merge(days_together(dense), spec, unique_keys=True, batch=calendar_date_id("ingest_date"))


def silver_from_landing_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land every ok body as a JSON file, build the stored prices and rates from
    the files and return both tables as rows of category, series and date."""
    store = TableStore(spark, folder or run_folder(spark, "silver_from_landing_files"))
    root = f"{store.root}/bronze/files"
    responses = read_input(spark, data_dir, "provider_responses")
    payloads.write_payload_files(rs.landed_bodies(rs.classify_responses(responses)), root)
    merge_payload_files(store, root)

    def rows(table: DataFrame, category: str, series, volume) -> DataFrame:
        values = [F.col(name).cast("decimal(38,19)").alias(name) for name in ts.PRICE_COLUMNS]
        return table.select(F.lit(category).alias("category"), series.alias("series"), "date", *values, volume)

    prices = rows(store.read(PRICES, with_id=False), rs.PRICE_CATEGORY, F.col("symbol"), F.col("volume"))
    pair = F.concat_ws("_", *ts.FX_KEYS)
    rates = rows(store.read(FX_RATES, with_id=False), rs.FX_CATEGORY, pair, F.lit(None).cast("long").alias("volume"))
    return prices.unionByName(rates)
