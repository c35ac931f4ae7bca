"""holdfast: portfolio holdings analytics on Spark.

Raw provider market data (daily bars and FX rates) and a purchase ledger go in;
gap-free daily price and rate series, one valuation and profit row per held
symbol per day, report measures (current totals, look-backs, compound growth)
and growth forecasts come out. Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and nothing passes through the
driver.

Packages:

* ``functions`` - column expressions (keys, date keys, labels, decimal rounding).
* ``operators`` - DataFrame operators (time series, positions, valuation,
  measures, forecasts, ledger checks, ingest planning, upserts).
* ``sources`` - readers and writers: provider payloads, landing folders and the
  keyed table store.
* ``plans`` - runnable jobs of the form ``job(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
