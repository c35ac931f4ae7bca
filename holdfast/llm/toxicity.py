"""Toxicity scores of texts whose insults may be disguised.

Writers hide words behind look-alike signs ("1d10t"), spaces ("i d i o t") and
repeated letters ("stuuupid"). Each suspicious piece becomes a lattice of what
its signs may stand for, and a Viterbi search picks the reading that a
character model, counted over every text of the corpus, finds likeliest.

Restored words are weighed by how much more often they, or words that begin
like them, stand in toxic texts than in others. A text's score follows from how
many of its words weigh much, through a small logistic model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.quality import held_out
from holdfast.llm.steps import Steps
from holdfast.llm.words import WordTable, as_bytes, in_parts, part_rows, spaced_words

#: Characters of the model: 0 stands between words, 1 to 26 for a to z, 27 for other letters.
SIZE = 28
_CODES = np.array([c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 * (c >= 128) for c in range(256)], np.int64)

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Costs of reading a sign as a letter or as a gap between words, of leaving out
#: the second of two equal signs, and of a kept space.
AS_LETTER, AS_GAP, LEFT_OUT, KEPT_SPACE = 1.0, 6.0, 3.0, 1.0

#: Punctuation around words.
MARKS = "?.,;:()[]\"'"

_SIGNS = re.escape("".join(LOOKALIKES))
_LETTER = r"[^\W\d_]"
_SUSPICIOUS = re.compile(
    rf"({_LETTER})\1\1|{_LETTER}[{_SIGNS}]|[{_SIGNS}]{_LETTER}|{_LETTER}(?:[._*~-]{_LETTER}){{2,}}"
)
_SPACED_OUT = re.compile(rb"(?<!\S)(?:[a-z0-9@$!|+] ){2,}[a-z0-9@$!|+](?![^\s.,;:!?])")
_WORDS = re.compile(f"{_LETTER}+")

BUCKETS = 1 << 16
PREFIXES = (4, 5, 6, 7)
#: Share of a text's words below which a difference between toxic and other texts says little.
DOUBT = 1e-4
LEVELS = np.array([0.7, 1.4, 2.1, 2.8])
TRAINING_ROWS = 20_000


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each four characters in a row stand in all texts, as a SIZE**4 array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**4, np.int64)
        for part in (part for batch in batches for (part,) in part_rows(batch.column(0))):
            codes = _CODES[np.frombuffer(b" ".join([b"  ", *as_bytes(part), b" "]), np.uint8)]
            grams = ((codes[:-3] * SIZE + codes[1:-2]) * SIZE + codes[2:-1]) * SIZE + codes[3:]
            total += np.bincount(grams, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(found, pa.int32()), "n": pa.array(total[found], pa.int64())})

    counts = texts.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = np.zeros(SIZE**4)
    for row in counts.collect():  # SIZE**4 rows at most
        total[row["gram"]] = row["n"]
    return total.reshape((SIZE,) * 4)


def character_model(counts: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """Log probability of a character after the three before it; rare contexts
    lean on their last two, one or no characters."""
    chance = np.full(SIZE, 1 / SIZE)
    for size in range(1, 5):
        own = counts.sum(axis=tuple(range(4 - size)))
        chance = (own + prior * chance) / (own.sum(axis=-1, keepdims=True) + prior)
    return np.log(chance).astype(np.float32)


def readings(piece: str) -> list[list[tuple[str, float]]]:
    """What each character of a suspicious piece may stand for, with its cost."""
    slots = []
    for i, char in enumerate(piece):
        if i and char == piece[i - 1] and char not in " ._*~-":
            if i > 1 and char == piece[i - 2]:
                continue  # a third one in a row only stretches the word
            again = (LOOKALIKES.get(char, char if char.isalpha() else " ")[0], 0.0)
            if piece[i + 1 : i + 2] == char:
                slots.append([("", 0.0), again])
            else:
                slots.append([("", LEFT_OUT), again] if char in LOOKALIKES else [again])
        elif char in LOOKALIKES:
            slots.append([(letter, AS_LETTER) for letter in LOOKALIKES[char]] + [(" ", AS_GAP)])
        elif char in " ._*~-":
            slots.append([("", 0.0), (" ", KEPT_SPACE)])
        else:
            slots.append([(char if char.isalpha() else " ", 0.0)])
    return slots


def restore(piece: str, model: np.ndarray) -> str:
    """The likeliest reading of ``piece`` (Viterbi over the last three characters)."""
    best = {(0, 0, 0): (0.0, None)}
    for slot in [*readings(piece), [(" ", 0.0)]]:
        following: dict[tuple, tuple] = {}
        for (a, b, c), (cost, path) in best.items():
            for char, extra in slot:
                if not char or (char == " " and c == 0):
                    state, total, longer = (a, b, c), cost + extra, path
                else:
                    code = ord(char) - 96 if "a" <= char <= "z" else 27 * (char != " ")
                    state, total = (b, c, code), cost + extra - float(model[a, b, c, code])
                    longer = (path, char)
                if state not in following or total < following[state][0]:
                    following[state] = (total, longer)
        best = following
    path, chars = min(best.values(), key=lambda reached: reached[0])[1], []
    while path:
        path, char = path
        chars.append(char)
    return "".join(reversed(chars)).strip()


class Restorer:
    """Lower-cases texts and restores their disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def join_spaced(self, text: bytes) -> bytes:
        """Lower-cased ``text`` with letters that stand alone in a row joined to words."""
        return _SPACED_OUT.sub(lambda found: restore(found[0].decode(), self.model).encode(), text.lower())

    def word(self, word: str) -> str:
        """One word without the punctuation around it, restored where it looks disguised."""
        core = word.lstrip(MARKS).rstrip(f"!{MARKS}")
        return restore(core, self.model) if _SUSPICIOUS.search(core) else core

    def text(self, text: bytes) -> str:
        words = self.join_spaced(text).decode("utf-8", "replace").split()
        return " ".join(filter(None, map(self.word, words)))


def word_buckets(word: str) -> list[int]:
    """The hashed entries of a word and of its beginnings."""
    keys = [f"{word} ", *(word[:size] for size in PREFIXES if len(word) >= size)]
    return [1 + crc32(key.encode()) % (BUCKETS - 1) for key in keys]


def word_weights(counts: np.ndarray) -> np.ndarray:
    """Weight of each entry from its counts in other and in toxic texts; entry 0
    counts their words."""
    shares = counts / np.maximum(counts[:, :1], 1)
    weights = np.log((shares[1] + DOUBT) / (shares[0] + DOUBT))
    weights[0] = -np.inf
    return weights


class Weigher:
    """Pools the weights of a text's words; each distinct word is restored once."""

    def __init__(self, restorer: Restorer, weights: np.ndarray | None = None):
        self.restorer = restorer
        self.weights = weights
        self.entries = WordTable(self._entries)
        self.weighed = WordTable(self._weighed)

    def _found(self, word: bytes) -> list[list[int]]:
        return [word_buckets(own) for own in _WORDS.findall(self.restorer.word(word.decode("utf-8", "replace")))]

    def _entries(self, word: bytes) -> bytes:
        return np.array([e for own in self._found(word) for e in (0, *own)], np.int32).tobytes()

    def _weighed(self, word: bytes) -> float:
        return max((self.weights[e] for own in self._found(word) for e in own), default=-np.inf)

    def count(self, text: bytes) -> np.ndarray:
        """How often the text has each entry."""
        words = spaced_words(self.restorer.join_spaced(text))
        return np.bincount(np.frombuffer(b"".join(map(self.entries.__getitem__, words)), np.int32), minlength=BUCKETS)

    def pool(self, text: bytes) -> np.ndarray:
        """Share and number of the words above each level, and the text's length."""
        words = spaced_words(self.restorer.join_spaced(text))
        weights = np.fromiter(map(self.weighed.__getitem__, words), np.float64, len(words))
        size = np.count_nonzero(weights > -np.inf)
        above = np.count_nonzero(weights[:, None] > LEVELS, axis=0)
        return np.concatenate([100 * above / max(size, 1), np.log1p(above), [np.log1p(size)]])


@dataclass
class Logistic:
    """Logistic model of pooled values; ``constant`` answers where nothing was learnt."""

    constant: float = 0.0
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def predict(self, pooled: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(pooled), self.constant)
        x = np.column_stack([(pooled - self.centre) / self.scale, np.ones(len(pooled))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit_logistic(pooled: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> Logistic:
    """Newton steps on the penalised likelihood."""
    if len(set(labels.tolist())) < 2:
        return Logistic(constant=float(labels.mean()) if len(labels) else 0.0)
    model = Logistic(centre=pooled.mean(axis=0), scale=pooled.std(axis=0) + 1e-6, weights=np.zeros(pooled.shape[1] + 1))
    x = np.column_stack([(pooled - model.centre) / model.scale, np.ones(len(pooled))])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(30):
        chance = model.predict(pooled)
        slope = x.T @ (chance - labels) / len(labels) + ridge @ model.weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x / len(labels) + ridge
        model.weights = model.weights - np.linalg.solve(curve, slope)
    return model


@dataclass
class ToxicityModel:
    """Fitted scores; ``score`` and ``restored`` take a text column."""

    spark: object
    characters: np.ndarray
    weights: np.ndarray
    logistic: Logistic

    def score(self, text):
        """Probability that a text is toxic."""
        shared, logistic = self.spark.sparkContext.broadcast((self.characters, self.weights)), self.logistic

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weigher = Weigher(Restorer(shared.value[0]), shared.value[1])
            for batch in batches:
                pooled = [weigher.pool(text) for (texts,) in part_rows(batch) for text in as_bytes(texts)]
                yield pa.array(logistic.predict(np.array(pooled)) if pooled else [], pa.float64())

        return F.arrow_udf(run, "double")(text)

    def restored(self, text):
        """The lower-cased text with disguised words restored; null stays null."""
        shared = self.spark.sparkContext.broadcast(self.characters)

        @in_parts
        def run(texts: pa.Array) -> pa.Array:
            restorer = Restorer(shared.value)
            found = [None if not ok else restorer.text(x) for x, ok in zip(as_bytes(texts), texts.is_valid().to_pylist())]
            return pa.array(found, pa.string())

        return F.arrow_udf(run, "string")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The character model counts every text. Words are weighed on at most
    ``max_rows`` labelled rows outside the held-out fifth, chosen by a hash of
    the id, in two halves: each half's texts are pooled with the weights of the
    other, so that the logistic model sees them as it will see new texts. Null
    labels and ids without a document teach nothing; repeated rows count each
    time. With fewer than two kinds of labels every text gets the same score,
    0 without any. Null, empty and very long texts are scored like all others.
    """
    spark = docs.sparkSession
    characters = character_model(character_counts(docs.select("text")))
    shared = spark.sparkContext.broadcast(characters)
    steps = Steps(spark, "toxicity")
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = steps.keep("labels", known.orderBy(F.xxhash64("doc_id", "toxic")).limit(max_rows))
    half = (F.crc32(F.col("doc_id").cast("string").cast("binary")) / 5).cast("long") % 2
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = steps.keep("sample", sample.select("text", "toxic", half.cast("int").alias("half")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigher, total = Weigher(Restorer(shared.value)), np.zeros((2, 2, BUCKETS), np.int64)
        for texts, toxic, half in (part for batch in batches for part in part_rows(*batch.columns)):
            for text, label, side in zip(as_bytes(texts), toxic.to_pylist(), half.to_pylist()):
                total[side, min(label, 1)] += weigher.count(text)
        found = np.flatnonzero(total)
        yield pa.record_batch({"entry": pa.array(found, pa.int32()), "n": pa.array(total.ravel()[found], pa.int64())})

    counts = np.zeros(4 * BUCKETS)
    sums = sample.mapInArrow(count, "entry int, n long").groupBy("entry").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # 4 * BUCKETS rows at most
        counts[row["entry"]] = row["n"]
    counts = counts.reshape(2, 2, BUCKETS)
    halves = spark.sparkContext.broadcast([word_weights(counts[1]), word_weights(counts[0])])

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighers = [Weigher(Restorer(shared.value), weights) for weights in halves.value]
        for texts, toxic, half in (part for batch in batches for part in part_rows(*batch.columns)):
            pooled = [weighers[side].pool(text) for text, side in zip(as_bytes(texts), half.to_pylist())]
            yield pa.record_batch({"pooled": pa.array(pooled, pa.list_(pa.float64())), "toxic": toxic})

    rows = sorted(tuple(row) for row in sample.mapInArrow(pool, "pooled array<double>, toxic int").collect())
    x = np.array([row[0] for row in rows]).reshape(len(rows), 2 * len(LEVELS) + 1)
    logistic = fit_logistic(x, np.array([min(row[1], 1) for row in rows], np.float64))
    return ToxicityModel(spark, characters, word_weights(counts.sum(axis=0)), logistic)
