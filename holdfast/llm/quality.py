"""Quality classifier on random-indexing word vectors.

Every token (a run of letters, a run of digits or one other sign) falls into one
of ``BUCKETS`` hashed entries. An entry has a fixed sparse random index vector;
its word vector is the sum of the index vectors of the tokens that stood near it
anywhere in the corpus. A document is the mean and the spread of its words'
vectors, how often words repeat at once, and its length. A small two-layer network turns that into the probability of good
quality, with a temperature fitted on rows that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.steps import Steps
from holdfast.llm.words import TOKENS, as_bytes, hash_words, in_parts, mix, part_rows

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZERO = 2
REACH = 2
#: Entries per row when tasks send their sums.
CHUNK = 1024
TRAINING_ROWS = 20_000

#: Pooled values of a text: mean and spread of its word vectors, repetition, length.
POOLED = 2 * DIMENSIONS + 2


def token_buckets(texts: list[bytes]) -> list[np.ndarray]:
    """The entry of each token."""
    return [(own % np.uint64(BUCKETS)).astype(np.int64) for own in hash_words(texts, TOKENS)]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each entry's nonzero index values, the same everywhere."""
    draws = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    places = (draws >> np.uint64(8)) % np.uint64(DIMENSIONS)
    return places.astype(np.int64), np.where(draws & np.uint64(1), 1, -1).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors (BUCKETS x DIMENSIONS) from every text of the corpus."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for texts in (texts for batch in batches for (texts,) in part_rows(batch.column(0))):
            for ids in token_buckets(as_bytes(texts)):
                for distance in range(1, REACH + 1):
                    left, right = ids[:-distance], ids[distance:]
                    for word, near in ((left, right), (right, left)):
                        keys = word[:, None] * DIMENSIONS + places[near]
                        np.add.at(total, keys.ravel(), signs[near].ravel())
        chunks = total.reshape(-1, CHUNK * DIMENSIONS)
        yield pa.record_batch(
            {"chunk": pa.array(range(len(chunks)), pa.int32()), "sums": [x.tobytes() for x in chunks]}
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(*(column.to_pylist() for column in batch.columns)):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(sums, np.int64)
        yield pa.record_batch(
            {
                "chunk": pa.array(totals.keys(), pa.int32()),
                "sums": pa.array([x.tobytes() for x in totals.values()], pa.binary()),
            }
        )

    parts = texts.mapInArrow(gather, "chunk int, sums binary")
    parts = parts.repartition(BUCKETS // CHUNK, "chunk").mapInArrow(add_up, "chunk int, sums binary")
    vectors = np.zeros((BUCKETS // CHUNK, CHUNK * DIMENSIONS))
    for row in parts.collect():  # BUCKETS // CHUNK rows
        vectors[row["chunk"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pool(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The ``POOLED`` values of each text; zeros without tokens."""
    pooled = np.zeros((len(texts), POOLED), np.float32)
    for row, ids in zip(pooled, token_buckets(texts)):
        if len(ids):
            counts = np.bincount(ids)
            found = np.flatnonzero(counts)
            shares = (counts[found] / len(ids)).astype(np.float32)
            own = vectors[found]
            row[:DIMENSIONS] = mean = shares @ own
            row[DIMENSIONS:-2] = np.sqrt(np.maximum(shares @ (own * own) - mean * mean, 0))
            row[-2] = np.mean(ids[REACH:] == ids[:-REACH]) + np.mean(ids[1:] == ids[:-1]) if len(ids) > REACH else 0
            row[-1] = np.log(len(ids))
    return pooled


@dataclass
class Network:
    """Two layers and a temperature; ``constant`` answers where nothing was learnt."""

    constant: float = 0.5
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        hidden = np.maximum(((pooled - self.centre) / self.scale) @ first + bias, 0)
        return hidden @ second + last[0]

    def predict(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each pooled text."""
        if not self.weights:
            return np.full(len(pooled), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def train(pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 300) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    if len(set(labels.tolist())) < 2:
        return Network(constant=float(labels.mean()) if len(labels) else 0.5)
    random = np.random.default_rng(7)
    order = random.permutation(len(labels))
    rest, fit = order[: len(labels) // 5], order[len(labels) // 5 :]
    x, y = pooled[fit].astype(np.float64), labels[fit].astype(np.float64)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / scale
    weights = [
        random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)),
        np.zeros(hidden),
        random.normal(0, np.sqrt(1 / hidden), hidden),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for epoch in range(1, epochs + 1):
        active = np.maximum(x @ weights[0] + weights[1], 0)
        error = 1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - y
        back = np.outer(error, weights[2]) * (active > 0)
        slopes = [x.T @ back, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope / len(y) + 1e-4 * weights[i]
            first, second = moments[i]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            step = (first / (1 - 0.9**epoch)) / (np.sqrt(second / (1 - 0.999**epoch)) + 1e-8)
            weights[i] = weights[i] - 0.01 * step
    network = Network(centre=centre, scale=scale, weights=tuple(weights))
    if len(rest):
        logits, sign = network.logits(pooled[rest]), 2 * labels[rest] - 1
        options = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, -sign * logits / t).mean() for t in options]
        network.temperature = float(options[int(np.argmin(losses))])
    return network


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS):
    """Column function of a text: its probability of good quality.

    Word vectors come from every text of ``docs``. The network learns from the
    rows of ``labels`` (doc_id, quality) outside the held-out fifth, from at
    most ``max_rows`` of them, chosen by a hash of the id. Null labels and ids
    without a document teach nothing; with fewer than two kinds of labels every
    text gets the same score.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs.select("text")))

    @F.arrow_udf("array<float>")
    @in_parts
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(as_bytes(texts), vectors.value)), pa.list_(pa.float32()))

    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id", "quality")).limit(max_rows)
    known = Steps(spark, "quality").keep("labels", known)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = sample.select(pooled("text").alias("pooled"), "quality", "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["quality"], row["pooled"]))
    x = np.array([row["pooled"] for row in rows], np.float32).reshape(len(rows), POOLED)
    network = train(x, np.array([row["quality"] for row in rows], np.int64))

    @in_parts
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.predict(pool(as_bytes(texts), vectors.value)), pa.float64())

    # Declared nondeterministic so that a filter on the score does not compute it twice.
    return F.arrow_udf(score, "double").asNondeterministic()


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose probability of good quality is ``threshold`` at least."""
    score = fit_quality(docs, labels)
    scored = docs.select(F.struct(*docs.columns).alias("doc"), score("text").alias("score"))
    return scored.where(F.col("score") >= threshold).select("doc.*")
