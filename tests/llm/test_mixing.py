from collections import Counter

import pytest
from corpus import documents
from pyspark.sql import functions as F

from holdfast.llm.mixing import Temperature, mix_sources


def test_exponent_meets_its_target(spark):
    sources = spark.createDataFrame([("a", 8000), ("b", 1000), ("c", 1000), (None, 0)], "source string, tokens long")
    mild = Temperature(sources, max_epochs=2)
    assert mild.exponent == pytest.approx(2 / 3, abs=1e-5)
    assert mild.epochs(8000, mild.exponent) == 1 and mild.epochs(1000, mild.exponent) == pytest.approx(2)
    even = Temperature(sources, target_entropy=1.2, max_epochs=8)
    assert even.entropy == pytest.approx(1.2, abs=1e-4)
    small = Temperature(sources, max_epochs=1, budget=5000)
    weights = [small.epochs(t, small.exponent) * t for t in (8000, 1000, 1000)]
    assert sum(weights) == pytest.approx(5000) and weights[1] == pytest.approx(1000, abs=1)


def test_sources_are_read_as_often_as_planned(spark):
    rows = ["ka lo mi tu sen"] * 3000 + [None, ""]
    docs = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") % 10 == 0, None).when(F.col("doc_id") % 10 == 1, "b").otherwise("a")
    )
    found = mix_sources(docs, blocks=64, max_epochs=1.5).select("doc.*", "drawn.*").collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) == set(range(len(rows)))
    sizes = Counter(r.source for r in found)
    assert sizes["a"] == 2400
    assert sizes["b"] == pytest.approx(450, abs=10) and sizes[None] == pytest.approx(450, abs=10)
    assert max(times.values()) == 2 and all(0 <= r.place < 1 for r in found)
    again = mix_sources(docs, blocks=64, max_epochs=1.5).select("doc.*", "drawn.*").collect()
    assert Counter((r.doc_id, r.epoch, r.place) for r in again) == Counter((r.doc_id, r.epoch, r.place) for r in found)
    assert mix_sources(docs.limit(0)).count() == 0
    empty = documents(spark, [None, "", " "])
    assert sorted(r.doc.doc_id for r in mix_sources(empty).collect()) == [0, 1, 2]
