"""Runnable jobs: each takes a Spark session and a data folder and returns the
job's result as a DataFrame (see the README for the list)."""

import datetime as dt

# Valuation date of the report jobs: the last day of the delivered history.
REPORT_AS_OF = dt.date(2026, 12, 31)

# Base currency of every valuation.
BASE_CURRENCY = "EUR"
