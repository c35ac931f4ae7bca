"""Small made-up documents, odd ones included, for the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, found int"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(["ka", "lo", "mi", "tu", "ré", "sen"]) for _ in range(rng.randint(1, 3)))


def prose(rng: random.Random, size: int) -> str:
    return " ".join(word(rng) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(size))


def changed(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def texts(seed: int = 5) -> list[str | None]:
    """Plain documents, near and exact copies, and odd texts."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.randint(20, 150)) for _ in range(30)]
    copies = [changed(rng, rng.choice(plain[:6]), rng.randint(0, 6)) for _ in range(40)]
    long = prose(rng, 20_000)
    odd = [None, "", " \t\n", "one", "one", "ONE", "a b c d", " x y", "\U0001f600 !!", "a" * 50_000, "$$ ## $$"]
    return plain + copies + [long, changed(rng, long, 3)] + odd + [None, ""]


def documents(spark, rows: list[str | None] | None = None):
    """Documents whose extra columns have names that operators use themselves."""
    rows = texts() if rows is None else rows
    table = [(i, t, ("en", "fr", None)[i % 3], f"s{i % 4 // 2}", len(t or ""), "x", 1) for i, t in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).repartition(3)
