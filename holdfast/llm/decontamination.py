"""Removal of benchmark passages from training documents.

All test items go into one generalised suffix automaton over words. A document
then streams through it once: the automaton's state always stands for the
longest run of words, ending here, that occurs in some item. Where that run
reaches the window length, its words are hit.

Every worker holds the automaton, so the items' texts are limited to
``MAX_ITEM_BYTES`` together; more than that is an error, never a partial result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.words import as_bytes, in_parts, plain_words

WINDOW = 10
MAX_ITEM_BYTES = 50_000_000


@dataclass
class ItemAutomaton:
    """Suffix automaton of word lists. State 0 is the empty run."""

    window: int = WINDOW
    edges: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Items whose window ends in a state, and shorter items that are whole there.
    windows: dict[int, set[int]] = field(default_factory=dict)
    short: dict[int, set[tuple[int, int]]] = field(default_factory=dict)
    shortest: int = WINDOW

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the run ``state`` + ``word`` a state of its own, apart from ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, dict(self.edges[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = own
            state = self.link[state]
        return own

    def add(self, words: list[bytes]) -> None:
        """Take in all runs of an item's words."""
        last = 0
        for word in words:
            known = self.edges[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and word not in self.edges[state]:
                self.edges[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.edges[state][word])
            last = new

    def mark(self, item: int, words: list[bytes]) -> None:
        """Note in which states the item's windows end; call it after every ``add``."""
        if len(words) < self.window:
            self.shortest = min(self.shortest, len(words))
        size = min(self.window, len(words))
        state = 0
        for place, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if place >= size and size == self.window:
                self.windows.setdefault(state, set()).add(item)
            elif place == size:
                self.short.setdefault(state, set()).add((size, item))

    def finish(self) -> None:
        """Let each state know the short items that end its runs."""
        if self.short:
            for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
                above = self.short.get(self.link[state])
                if above:
                    self.short[state] = self.short.get(state, set()) | above
        self.vocabulary = set(self.edges[0])

    def scan(self, words: list[bytes], hit: np.ndarray, items: set[int]) -> int:
        """Mark hit words and items; return the longest matching run's length."""
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        turns = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        longest = 0
        for start, end in turns[turns[:, 1] - turns[:, 0] >= self.shortest].tolist():
            longest = max(longest, self._scan_run(words, start, end, hit, items))
        return longest

    def _scan_run(self, words, start: int, end: int, hit: np.ndarray, items: set[int]) -> int:
        edges, link, lengths, window = self.edges, self.link, self.length, self.window
        state = size = longest = 0
        for place in range(start, end):
            word = words[place]
            while word not in edges[state]:
                state = link[state]
                size = lengths[state]
            state = edges[state][word]
            size += 1
            if size > longest:
                longest = size
            if size >= window:
                hit[place + 1 - window : place + 1] = True
                at = state
                while lengths[link[at]] >= window:
                    at = link[at]
                items |= self.windows[at]
            if state in self.short:
                for short, item in self.short[state]:
                    if short <= size:
                        hit[place + 1 - short : place + 1] = True
                        items.add(item)
        return longest


class Benchmark:
    """Test items and, once a worker has asked for it, their automaton."""

    def __init__(self, items: DataFrame, window: int):
        items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
        size = items.agg(F.sum(F.octet_length(items[1]) + F.coalesce(F.octet_length(items[0]), F.lit(0)))).first()[0]
        if (size or 0) > MAX_ITEM_BYTES:
            raise ValueError(f"{size} bytes of test items; run parts of under {MAX_ITEM_BYTES} in turn")
        rows = items.collect()
        self.ids = [row[0] for row in rows]
        self.texts = [row[1].encode() for row in rows]
        self.window = window

    @cached_property
    def automaton(self) -> ItemAutomaton:
        automaton = ItemAutomaton(self.window, shortest=self.window)
        items = [(number, plain_words(text)) for number, text in enumerate(self.texts)]
        for _, words in items:
            automaton.add(words)
        for number, words in items:
            if words:
                automaton.mark(number, words)
        automaton.finish()
        return automaton

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, list[str], int]:
        """Hit words, ids of items with a hit window, longest matching run."""
        hit, items = np.zeros(len(words), bool), set()
        longest = self.automaton.scan(words, hit, items)
        return hit, sorted({self.ids[i] for i in items if self.ids[i] is not None}), longest


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how much of it occurs in benchmark items.

    ``docs`` has doc_id and text, ``items`` has item_id and text; more columns
    are ignored. A window is ``window`` consecutive words of an item, or a whole
    shorter item. Null and empty texts have no words, on either side. Repeated
    item ids count as one item, null ids mark words but are not listed.
    """
    benchmark = docs.sparkSession.sparkContext.broadcast(Benchmark(items, window))

    @F.arrow_udf(
        "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "longest_match long, items array<string>"
    )
    @in_parts
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            words = plain_words(text)
            hit, own, longest = benchmark.value.scan(words)
            count = int(hit.sum())
            digest = hashlib.sha256(",".join(own).encode()).hexdigest()
            rows.append((len(words), count, len(own), digest, count > 0, longest, own))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 3 + [pa.string(), pa.bool_(), pa.int64(), pa.list_(pa.string())]
        names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match", "items"]
        arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
        return pa.StructArray.from_arrays(arrays, names=names)

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def _without(text: bytes, words: list[bytes], hit: np.ndarray) -> bytes:
    """``text`` without its hit words and what stands between them."""
    folded, kept, done, place = text.translate(_LOWER), [], 0, 0
    starts, ends = [], []
    for word in words:
        place = folded.index(word, place)
        starts.append(place)
        place += len(word)
        ends.append(place)
    for a, b in np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2).tolist():
        kept.append(text[done : starts[a]])
        done = ends[b - 1]
    return b"".join([*kept, text[done:]])


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without benchmark passages; all columns stay.

    Hit spans are cut out of the texts. Documents of which hit words make up
    more than ``max_coverage`` are dropped. Untouched texts, null and empty
    ones included, stay as they are.
    """
    benchmark = docs.sparkSession.sparkContext.broadcast(Benchmark(items, window))

    def clean(texts: pa.Array) -> pa.Array:
        coverage, cleaned = [], []
        for text in as_bytes(texts):
            words = plain_words(text)
            hit, _, _ = benchmark.value.scan(words)
            coverage.append(float(hit.mean()) if len(words) else 0.0)
            cleaned.append(_without(text, words, hit).decode("utf-8") if hit.any() else None)
        arrays = [pa.array(coverage, pa.float64()), pa.array(cleaned, pa.string())]
        return pa.StructArray.from_arrays(arrays, names=["coverage", "clean"])

    # Declared nondeterministic so that the filter below is not evaluated apart.
    clean = F.arrow_udf(in_parts(clean), "coverage double, clean string").asNondeterministic()
    cleaned = docs.select(F.struct(*docs.columns).alias("doc"), clean("text").alias("found"))
    return cleaned.where(F.col("found.coverage") <= max_coverage).select(
        *(
            (F.coalesce("found.clean", "doc.text") if c == "text" else F.col("doc")[c]).alias(c)
            for c in docs.columns
        )
    )
