"""Price bodies survive a round trip through JSON document files."""

import os
import tempfile

from pyspark.sql import functions as F

from holdfast.operators import responses as rs
from holdfast.sources.inputs import read_input
from holdfast.sources.payloads import landing_day_glob, scan_quote_payload_files


def test_quotes_round_trip_through_json_files(spark, small_dir):
    classified = rs.classify_responses(read_input(spark, small_dir, "provider_responses"))
    ok = classified.where((F.col("category") == rs.PRICE_CATEGORY) & (F.col("status") == rs.OK))
    rows = ok.select("response_id", "name", "ingest_date", "body").collect()
    root = tempfile.mkdtemp(prefix="holdfast-json-")
    for r in rows:
        d = r.ingest_date
        folder = os.path.join(root, rs.PRICE_CATEGORY, r.name, f"year={d.year}", f"month={d.month}", f"day={d.day}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{r.response_id}.json"), "w", encoding="utf-8") as out:
            out.write(r.body)
    from_files = scan_quote_payload_files(spark, f"{root}/{rs.PRICE_CATEGORY}/*/*/*/*/*.json")
    from_files = from_files.withColumn(
        "response_id", F.regexp_extract("source_file", r"/([0-9]+)\.json$", 1).cast("bigint")
    ).drop("source_file")
    bars_files = rs.flatten_quotes(from_files)
    bars_column = rs.flatten_quotes(rs.scan_quote_payloads(classified))
    assert bars_files.count() == bars_column.count() > 0
    assert bars_files.exceptAll(bars_column).count() == 0
    day = rows[0].ingest_date
    assert landing_day_glob(root, rs.PRICE_CATEGORY, day).endswith(f"day={day.day}/*.json")
