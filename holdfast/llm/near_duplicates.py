"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles. One permutation places each
shingle on a circle of ``CIRCLE`` points, a second one ranks the points; the
signature's next value comes from turning the ranks by one point, so two
permutations give all values. Documents that share one of ``BANDS`` bands of
the signature are candidates, and candidates are linked only if their full
sets are similar enough.

Work stays in proportion to the documents, however large a group of copies is:

1. Documents with the same set are one candidate from the start.
2. Each candidate is compared with one other: of the smallest ids in its bands,
   the one it meets most often. The links found give first components.
3. Where candidates of one such document, or of one band, still lie in several
   components, those outside the largest one are compared with those of other
   components. A pair is listed only if ``PROBE_BITS`` more signature values,
   one bit each, do not speak against it: a pair at the limit is missed about
   three times in a million. Pairs inside a component are never listed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.steps import Steps
from holdfast.llm.words import SPACED, as_bytes, hash_words, in_parts, mix, window_hashes

SHINGLE = 5
#: Smallest similarity of linked documents, in percent.
PERCENT = 75
CIRCLE = 1 << 20
BANDS = 32
ROWS = 4
PROBE_BITS = 1024
SKETCH = "n_shingles long, content binary, bands array<long>"


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a shorter text is one shingle."""
    words = hash_words(texts, SPACED, fold_case=True)
    return [np.unique(window_hashes(own, min(size, max(len(own), 1)))) for own in words]


@lru_cache(maxsize=2)
def ranks(turns: int) -> np.ndarray:
    """Row i holds the ranks that a shingle at point i gets under each turn."""
    order = np.argsort(mix(np.arange(1, CIRCLE + 1, dtype=np.uint64))).astype(np.uint32)
    return sliding_window_view(np.concatenate([order, order[: turns - 1]]), turns)


def signature(shingles: np.ndarray, turns: int = BANDS * ROWS) -> np.ndarray:
    """Smallest rank under each turn of the circle."""
    points = (mix(shingles + np.uint64(1)) % np.uint64(CIRCLE)).astype(np.int64)
    table = ranks(turns)
    parts = [table[points[i : i + 1024]].min(axis=0) for i in range(0, len(points), 1024)]
    return np.min(parts, axis=0)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        keys = mix(keys) + column
    return mix(keys).view(np.int64)


@in_parts
def sketch(texts: pa.Array) -> pa.Array:
    """Size and digest of a text's shingle set, and its band keys."""
    sets = shingle_sets(as_bytes(texts))
    return pa.StructArray.from_arrays(
        [
            pa.array([len(own) for own in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary()),
            pa.array(
                [band_keys(signature(own)) if len(own) else [] for own in sets],
                pa.list_(pa.int64()),
            ),
        ],
        names=["n_shingles", "content", "bands"],
    )


@in_parts
def full_set(texts: pa.Array) -> pa.Array:
    """A text's full shingle set, and the last bit of each of its probe values."""
    sets = shingle_sets(as_bytes(texts))
    probes = [np.packbits((signature(own, PROBE_BITS) & 1).astype(bool)).view(np.int64) for own in sets]
    return pa.StructArray.from_arrays(
        [pa.array([own.tobytes() for own in sets], pa.binary()), pa.array(probes, pa.list_(pa.int64()))],
        names=["shingles", "probe"],
    )


@in_parts
def shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that two sets have in common."""
    counts = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
        both.sort(kind="stable")
        counts.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(counts, pa.int64())


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    sizes = [F.octet_length(f"set_{side}") / 8 for side in ("a", "b")]
    possible = pairs.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    overlap = F.arrow_udf(shared, "long").asNondeterministic()
    counted = possible.select("a", "b", (sizes[0] + sizes[1]).alias("both"), overlap("set_a", "set_b").alias("n"))
    return counted.where(100 * F.col("n") >= percent * (F.col("both") - F.col("n"))).select("a", "b")


def _across(members: DataFrame, key: str, percent: int, condition: Column) -> DataFrame:
    """Pairs (a, b) of ``members`` with the same ``key`` in different components
    that may be similar enough, where one of the two lies outside the key's
    largest component."""
    sizes = members.groupBy(key, "component").count().groupBy(key)
    largest = sizes.agg(F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    largest = largest.where("components > 1").select(key, F.col("largest.component").alias("main"))
    mixed = members.join(largest, key)
    columns = [c for c in members.columns if c != key]
    others = mixed.where("component != main").select(key, F.struct(*dict.fromkeys(["centre", *columns])).alias("other"))
    share = (1 - percent / 100) / 2
    limit = PROBE_BITS * share + 4.5 * (PROBE_BITS * share * (1 - share)) ** 0.5
    words = range(PROBE_BITS // 64)
    unequal = sum(F.bit_count(F.col("probe")[i].bitwiseXOR(F.col("other.probe")[i])) for i in words)
    new = (F.col("component") == F.col("main")) | (F.col("other.doc_id") < F.col("doc_id"))
    apart = (F.col("component") != F.col("other.component")) & new & condition & (unequal <= limit)
    pairs = mixed.withColumn("key", F.col(key)).join(others.withColumnRenamed(key, "key"), "key").where(apart)
    return pairs.select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``docs`` has doc_id and text; more columns are ignored. Documents are linked
    if their shingle sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id reachable over links. ``kept`` marks the
    document of that id. Null and empty texts have no shingles and stay alone;
    null ids reach others but are never reached. Repeated rows get equal
    results.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    sketches = docs.select("doc_id", F.arrow_udf(sketch, SKETCH)("text").alias("s"))
    sketches = steps.keep("sketches", sketches.select("doc_id", "s.*"))
    filled = sketches.where("n_shingles > 0")
    first = filled.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    first = steps.keep("first", first.where("first_id is not null"))

    # One row per band of each distinct set, where another set has the same band.
    bands = filled.join(first.withColumnRenamed("first_id", "doc_id"), ["content", "doc_id"])
    bands = bands.select("doc_id", F.explode("bands").alias("band"))
    common = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    bands = steps.keep("bands", bands.join(common.where("low != high").drop("high"), "band"))

    texts = docs.select("doc_id", "text").join(bands.select("doc_id").distinct(), "doc_id")
    full = F.arrow_udf(full_set, "shingles binary, probe array<long>")
    sets = texts.dropDuplicates(["doc_id"]).select("doc_id", full("text").alias("set")).select("doc_id", "set.*")
    sets = steps.keep("sets", sets, "none")

    meetings = bands.where("doc_id != low").groupBy("doc_id", "low").count()
    nearest = meetings.groupBy("doc_id").agg(F.max(F.struct("count", "low")).alias("most"))
    pairs = nearest.select(F.col("doc_id").alias("a"), F.col("most.low").alias("b"))
    pairs = steps.keep("pairs", pairs)
    links = steps.keep("near", _links(pairs, sets, percent))
    groups = connected_components(links, steps)

    members = sets.select("doc_id", "probe").join(pairs.withColumnRenamed("a", "doc_id"), "doc_id", "left")
    members = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        F.coalesce("b", "doc_id").alias("centre"),
        F.coalesce("component", "doc_id").alias("component"),
        "probe",
    )
    members = steps.keep("members", members)
    met = bands.select("band", "doc_id").join(members, "doc_id")
    across = _across(met, "band", percent, F.col("centre") != F.col("other.centre"))
    rest = _across(members, "centre", percent, F.lit(True)).union(across).distinct()
    links = links.union(_links(steps.keep("rest", rest), sets, percent))
    groups = connected_components(links, steps)

    first = first.join(groups, F.col("first_id") == F.col("node"), "left")
    first = first.select("content", F.coalesce("component", "first_id").alias("component_id"))
    found = sketches.join(first, "content", "left")
    alone = (F.col("n_shingles") == 0) | F.col("component_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that are the first of their group.

    Rows with a null id stay, and rows that share an id stay or go together.
    """
    dropped = near_duplicates(docs, percent).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
