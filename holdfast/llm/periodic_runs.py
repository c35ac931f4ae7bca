"""Stretches of text that repeat themselves at once: the same few words over and over.

A run is a stretch of words with smallest period ``q`` (each word equals the
one ``q`` places on) that cannot be made longer with that period. Runs are found
with a dictionary of basic factors: every stretch of 1, 2, 4, 8 ... words gets
a name, equal for equal stretches. Where a name comes back within twice its
length, and again after the same distance, the distance is proposed as a
period; the stretch is then extended as far as the words keep to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.words import SPACED, as_bytes, hash_words, part_rows, spaced_words

#: A run has at least this many words and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _names(keys: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name equal keys alike: (positions whose key is not alone, their names, the
    next position with the same name or -1), in order of position.

    ``positions`` ascend; keys that stand alone can be part of no repetition."""
    order = np.argsort(keys, kind="stable")
    ordered, places = keys[order], positions[order]
    same = ordered[1:] == ordered[:-1]
    following = np.full(len(keys), -1, np.int64)
    following[:-1][same] = places[1:][same]
    shared = np.zeros(len(keys), bool)
    shared[:-1] |= same
    shared[1:] |= same
    names = np.cumsum(np.concatenate([[0], ~same])) if len(keys) else np.zeros(0, np.int64)
    back = np.argsort(places[shared])
    return places[shared][back], names[shared][back], following[shared][back]


def propose(words: np.ndarray) -> set[tuple[int, int]]:
    """(position, period) of each stretch that may lie in a run.

    A run with period ``q`` has at least four periods. Of its stretches of
    ``2**k`` words, ``q <= 2**k < 2 * q``, more than ``q`` in a row come back
    after exactly ``q`` words, so the run is proposed at that level.
    """
    size, proposed = len(words), set()
    positions, names, following = _names(words, np.arange(size))
    length = 1
    while len(positions):
        gaps = np.where(following >= 0, following - positions, 0)
        gaps[gaps > 2 * length] = 0
        # Stretches of consecutive positions with one gap; long enough, they
        # hold a progression: a position, the one a gap on, and the one after.
        edges = np.flatnonzero((np.diff(gaps) != 0) | (np.diff(positions) != 1)) + 1
        starts = np.concatenate([[0], edges])
        counts = np.diff(np.concatenate([starts, [len(gaps)]]))
        held = (gaps[starts] > 0) & (counts > gaps[starts])
        proposed.update(zip(positions[starts[held]].tolist(), gaps[starts[held]].tolist()))
        name_at = np.full(size + length, -1, np.int64)
        name_at[positions] = names
        both = name_at[positions + length] >= 0
        positions, names = positions[both], names[both]
        positions, names, following = _names(names * size + name_at[positions + length], positions)
        length *= 2
    return proposed


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal words at the start of two sequences."""
    size, done, step = min(len(left), len(right)), 0, 16
    while done < size:
        differ = np.flatnonzero(left[done : done + step][: size - done] != right[done : done + step][: size - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    periods: dict[tuple[int, int], int] = {}
    reached: dict[int, int] = {}
    for at, period in sorted(propose(words)):
        if at < reached.get(period, 0):
            continue  # inside a stretch that this period has already given
        start = at - _matching(words[:at][::-1], words[: at + period][::-1])
        end = at + period + _matching(words[at:], words[at + period :])
        reached[period] = end - period
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            periods[start, end] = min(period, periods.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def _text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. Texts are searched together, each word marked with
    its text, so that nothing reaches from one into the next."""
    hashed = hash_words(texts, SPACED)
    limits = np.cumsum([0, *map(len, hashed)])
    owners = np.repeat(np.arange(len(texts)), np.diff(limits))
    _, words = np.unique(np.concatenate([*hashed, np.zeros(0, np.uint64)]), return_inverse=True)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(words * len(texts) + owners):
        runs[owners[start]].append((int(start - limits[owners[start]]), length, period))
    return runs


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by spaces, each run cut to its first period."""
    words = spaced_words(text)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of each row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period in words; ``collapsed`` is the text
    without the repetitions. Words are runs of anything but ASCII white space. A
    null or empty text has no runs and collapses to an empty one. Every row is
    judged on its own, so repeated rows repeat their result, more columns are
    ignored and an empty table gives an empty one. Texts are taken whole; a
    task holds a few megabytes of them, or one longer text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (part for batch in batches for part in part_rows(*batch.columns)):
            plain = as_bytes(texts)
            runs = _text_runs(plain)
            named = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            collapsed = pa.array(map(collapse, plain, runs), pa.binary()).cast(pa.string())
            yield pa.record_batch([ids, pa.array(named, _RUN_TYPE), collapsed], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, f"doc_id long, runs {RUNS}, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """Per row of :func:`collapse_runs`: the number of runs, the longest one (the
    first of equals, then the smaller period) and digests of runs and text."""
    order = F.transform(
        "runs",
        lambda run: F.struct(
            (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period")
        ),
    )
    longest = F.array_min(order)
    length = -longest["shortness"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        F.floor(1000 * length / longest["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
