"""Quality rules from tokenizer fertility.

A public vocabulary spells ordinary text of a language with a steady number of
characters per token, hardly any byte tokens and a varied mix of tokens. Junk
(symbols, capitals, repeated phrases, wrong encodings) leaves one of these
bands. The bands of each language come from all its documents: its quartiles,
widened by ``SPREAD`` times their distance, and by ``SLACK`` at least.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.steps import Steps
from holdfast.llm.vocabularies import piece_vocabulary
from holdfast.llm.words import (
    SPACE,
    SPACED,
    as_bytes,
    code_points,
    hash_words,
    in_parts,
    spaced_words,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
SPREAD = 2.0
#: Least width beside the quartiles: a share of the median, and plain units for the byte share.
#: It is for languages whose few documents are alike and must stay below the usual spread.
SLACK = {"chars_per_token": 0.01, "token_entropy": 0.01, "byte_share": 0.05}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, byte_share double, token_entropy double"
)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur more than once."""
    _, which, counts = np.unique(window_hashes(hashes, size), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1) if len(which) else which
    covered = np.zeros(len(hashes), bool)
    for offset in range(size):
        covered[starts + offset] = True
    return int(covered.sum())


def entropy(ids: np.ndarray) -> float:
    """Bits per token of the text's own token frequencies."""
    counts = np.bincount(ids)
    shares = counts[counts > 0] / max(len(ids), 1)
    return float(-(shares * np.log2(shares)).sum()) + 0.0


def measure(model: str):
    """Column function of a text: its ``MEASURES``. Null texts have no words."""

    @F.arrow_udf(MEASURES)
    @in_parts
    def measures(texts: pa.Array) -> pa.Array:
        vocabulary = piece_vocabulary(model)
        texts = as_bytes(texts)
        words = [spaced_words(text) for text in texts]
        ids = vocabulary.encode(words)
        columns = {
            "n_words": [len(own) for own in words],
            "word_chars": [code_points(text.translate(None, SPACE)) for text in texts],
            "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            "n_dup_lines": [repeated_lines(text) for text in texts],
            "n_repeat_words": [repeated_words(hashes) for hashes in hash_words(texts, SPACED)],
            "n_tokens": [len(own) for own in ids],
            "byte_share": [float(vocabulary.is_byte[own].mean()) if len(own) else 0.0 for own in ids],
            "token_entropy": [entropy(own) for own in ids],
        }
        types = [pa.float64() if c in ("byte_share", "token_entropy") else pa.int64() for c in columns]
        arrays = [pa.array(values, kind) for values, kind in zip(columns.values(), types)]
        return pa.StructArray.from_arrays(arrays, names=list(columns))

    return measures


def _within(name: str, lower: bool, upper: bool) -> Column:
    low, middle, high = (F.col(f"{name}_quartiles")[i] for i in range(3))
    slack = F.lit(SLACK[name]) * (F.lit(1.0) if name == "byte_share" else middle)
    width = F.greatest(SPREAD * (high - low), slack)
    inside = F.lit(True)
    if lower:
        inside &= F.col(name) >= low - width
    if upper:
        inside &= F.col(name) <= high + width
    return inside


def fertility_verdicts(docs: DataFrame, model: str, language: str = "lang") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text and the ``language`` column; more columns are
    ignored. ``base_failed`` marks texts of under 50 words, or where over half
    of the words stand in repeated three-word windows; null and empty texts are
    such. Other documents are kept if characters per token, byte share and
    token entropy lie in the bands of their language. Documents of null
    language form a group of their own. Repeated rows each get a verdict.
    """
    steps = Steps(docs.sparkSession, "fertility")
    rows = docs.select("doc_id", F.col(language).alias("language"), measure(model)("text").alias("m"))
    rows = rows.select("doc_id", "language", "m.*").withColumn(
        "base_failed",
        (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )
    rows = rows.withColumn(
        "chars_per_token", F.col("word_chars") / F.greatest(F.col("n_tokens"), F.lit(1))
    )
    rows = steps.keep("measures", rows)
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(f"{name}_quartiles")
        for name in SLACK
    ]
    bands = rows.where("not base_failed").groupBy("language").agg(*quartiles)
    bands = bands.withColumnRenamed("language", "band_language")
    judged = rows.join(bands, F.col("language").eqNullSafe(F.col("band_language")), "left")
    fertile = (
        _within("chars_per_token", True, True)
        & _within("byte_share", False, True)
        & _within("token_entropy", True, False)
    )
    return judged.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        (~F.col("base_failed") & F.coalesce(fertile, F.lit(False))).alias("kept"),
        *("language", "n_tokens", "chars_per_token", "byte_share", "token_entropy"),
    )
