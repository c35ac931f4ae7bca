"""Licence notices in texts, with a bounded number of typing errors.

A notice with at most ``k`` errors, cut into ``k + 1`` pieces, has one piece
without an error. The pieces of all notices are looked up together; around each
find, a pattern that allows ``k`` errors confirms the notice and says where it
starts and ends. Line breaks with their indents and comment marks count as one
space. SPDX identifiers have to be exact, and plain phrases (``PHRASES``) are
matched word by word besides.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.words import as_bytes, in_parts, plain_words

#: Words that stand for a licence when they follow one another, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences that notices of a licence contain, by label.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": ["licensed under the apache license, version 2.0"],
    "bsd": ["redistribution and use in source and binary forms, with or without modification"],
    "cc-by": ["licensed under cc by 4.0", "creative commons attribution 4.0 international"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "creative commons attribution-noncommercial"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "creative commons attribution-sharealike"],
    "gpl": ["gnu general public license, version 3"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["permission is hereby granted, free of charge, to any person obtaining a copy"],
    "mpl": ["subject to the terms of the mozilla public license"],
    "reserved": ["all rights reserved"],
}

#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 14

#: White space other than a single space, with the comment marks that start a line.
GAP = re.compile(r"[^\S\n]*+\n(?:\s*+[*#/;%!>-]++(?=\s))*+\s*+|[^\S\n ]\s*+| \s++")

#: An SPDX line: one identifier or several joined by "or" and "and".
_ID = r"\(*+[a-z0-9][a-z0-9.+-]*+\)*+"
SPDX = re.compile(rf"spdx-license-identifier: ?({_ID}(?: (?:or|and) {_ID})*+)")
SPDX_ID = re.compile(r"(?<![a-z0-9.+-])(?!(?:or|and)\b)[a-z0-9][a-z0-9.+-]*+")
#: Identifiers that are versions of a licence in ``NOTICES``; others are labels themselves.
SPDX_FAMILY = re.compile(
    r"(agpl|apache|bsd|cc-by|cc-by-nc|cc-by-sa|gpl|lgpl|mit|mpl)(?:-[0-9]\.[0-9](?:\+|-only|-or-later)?|-[23]-clause)?"
)


class NoticeSearch:
    """Seeds and patterns of a set of notices."""

    def __init__(self, notices: dict[str, list[str]], chars_per_error: int):
        self.patterns = []
        seeds: dict[str, list[tuple[int, int, int]]] = {}
        for label, texts in notices.items():
            for text in texts:
                errors = len(text) // chars_per_error
                pattern = regex.compile(rf"(?e)(?:{regex.escape(text)}){{e<={errors}}}")
                cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    seeds.setdefault(text[a:b], []).append((len(self.patterns), a, len(text) + errors))
                self.patterns.append((label, pattern, errors, len(text)))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, errors) of every notice in lower-cased ``text``."""
        plain = GAP.sub(" ", text)
        found = sorted(self.find_plain(plain) + spdx_labels(plain), key=lambda x: (x[1], x[2], x[0]))
        if not found or len(plain) == len(text):
            return found
        gaps = [(gap.end(), gap.end() - gap.start() - 1) for gap in GAP.finditer(text)]
        cut = [0, *accumulate(size for _, size in gaps)]
        after = [end - total for (end, _), total in zip(gaps, cut[1:])]
        place = lambda i: i + cut[bisect_right(after, i)]
        return [(label, place(start), place(end - 1) + 1, errors) for label, start, end, errors in found]

    def find_plain(self, text: str) -> list[tuple[str, int, int, int]]:
        """Notices in a text whose gaps are single spaces.

        Seeds of one notice whose surroundings overlap are searched as one
        stretch, so a text full of seeds is still read once per notice.
        """
        stretches: dict[int, list[list[int]]] = {}
        for last, (size, uses) in self.seeds.iter(text):
            first = last + 1 - size
            for which, offset, reach in uses:
                errors = self.patterns[which][2]
                start, end = max(0, first - offset - errors), first - offset + reach
                own = stretches.setdefault(which, [])
                if own and start <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], end)
                    own[-1][0] = min(own[-1][0], start)
                else:
                    own.append([start, end])
        found = []
        for which, own in stretches.items():
            label, pattern, _, _ = self.patterns[which]
            for start, end in own:
                for match in pattern.finditer(text, start, min(end, len(text))):
                    found.append((label, match.start(), match.end(), sum(match.fuzzy_counts)))
        return found


def spdx_labels(text: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, 0) of every SPDX identifier in a text like that of ``find_plain``."""
    if "spdx-license-identifier:" not in text:
        return []
    found = []
    for line in SPDX.finditer(text):
        for own in SPDX_ID.finditer(text, *line.span(1)):
            name = own[0].rstrip(".-")
            family = SPDX_FAMILY.fullmatch(name)
            found.append((family[1] if family else name, own.start(), own.start() + len(name), 0))
    return found


@lru_cache(maxsize=1)
def notice_search(notices: tuple[tuple[str, tuple[str, ...]], ...], chars_per_error: int) -> NoticeSearch:
    """The worker's copy of the seeds and patterns."""
    return NoticeSearch({label: list(texts) for label, texts in notices}, chars_per_error)


def phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """(first word, label) of each place where a phrase's words follow one another."""
    places = []
    for phrase, label in phrases:
        place = -1
        for _ in range(words.count(phrase[-1])):
            place = words.index(phrase[-1], place + 1)
            start = place + 1 - len(phrase)
            if start >= 0 and words[start : place + 1] == phrase:
                places.append((start, label))
    return sorted(places)


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    chars_per_error: int = CHARS_PER_ERROR,
) -> DataFrame:
    """One row per document: plain phrases, notices with their spans, all labels.

    ``docs`` has doc_id and text; more columns are ignored. Null texts are
    empty. Spans count characters; ``score`` is 1 for a plain phrase or an exact
    notice, less by the share of wrong characters for the best inexact one, and
    0 without any.
    """
    table = tuple((label, tuple(texts)) for label, texts in notices.items())
    wanted = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    span = pa.struct(
        [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())]
    )
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]

    @F.arrow_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label string, start long, end long, errors long>>"
    )
    @in_parts
    def scan(texts: pa.Array) -> pa.Array:
        search = notice_search(table, chars_per_error)
        rows = []
        for text in as_bytes(texts):
            words = plain_words(text)
            places = phrase_places(words, wanted)
            spans = search.find(text.lower().decode("utf-8"))
            base = {label for _, label in places}
            score = max(
                [float(bool(places)), *(1 - errors / (end - start) for _, start, end, errors in spans)]
            )
            rows.append(
                (
                    len(words),
                    len(places),
                    places[0][0] if places else None,
                    places[-1][0] if places else None,
                    ",".join(sorted(base)),
                    ",".join(sorted(base | {label for label, *_ in spans})),
                    score,
                    [dict(zip(("label", "start", "end", "errors"), s)) for s in spans],
                )
            )
        columns = list(zip(*rows)) or [()] * len(names)
        arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
        return pa.StructArray.from_arrays(arrays, names=names)

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
