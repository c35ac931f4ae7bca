import hashlib
import random

import numpy as np
from corpus import documents, texts

from holdfast.llm.periodic_runs import collapse_runs, describe_runs, find_runs


def runs_by_definition(words):
    """Every start and period tried in turn."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        unit = [rng.randint(0, 2) for _ in range(rng.randint(1, 7))]
        words += unit * rng.randint(1, 7) + unit[: rng.randint(0, 3)]
        words += [rng.randint(0, 3) for _ in range(rng.randint(0, 4))]
    return words


def test_runs_equal_their_definition():
    rng = random.Random(2)
    for _ in range(3000):
        words = repetitive(rng)
        assert find_runs(np.array(words)) == runs_by_definition(words), words
    assert find_runs(np.zeros(0, np.int64)) == []


def test_long_periods_and_one_long_run():
    unit = np.arange(3000)
    assert find_runs(np.concatenate([[7], np.tile(unit, 5), [9, 9]])) == [(1, 15_000, 3000)]
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_texts_lose_their_repetitions(spark):
    rng = random.Random(4)
    rows = texts() + [" ".join("wxyz"[i] for i in repetitive(rng)) for _ in range(60)]
    rows += ["buy now\n" * 9, "a a a a a", "a a a a a a", "Ab ab " * 4 + "end"]
    found = {row.doc_id: row for row in describe_runs(collapse_runs(documents(spark, rows))).collect()}
    assert len(found) == len(rows)
    for doc_id, text in enumerate(rows):
        words = (text or "").encode().split()
        runs = runs_by_definition(words) if len(words) < 5000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        row = found[doc_id]
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        if best is None:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4
        else:
            assert (-row.length, row.start, row.period) == best
            assert row.exponent_milli == 1000 * row.length // row.period


def test_empty_table(spark):
    assert collapse_runs(documents(spark).limit(0)).collect() == []
