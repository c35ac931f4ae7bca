"""Removal of passages that an earlier document has already.

Documents that share passages are found through hashes of the shortest runs of
lines that are long enough to be one: every such run names the first document
that has it. Any longer passage consists of such runs, and lines that stand alone
in many documents lead to no comparison. A patience diff then aligns the two documents
line by line, and aligned blocks go from the later one, as do further copies of
passages that the earlier one has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.steps import Steps
from holdfast.llm.words import as_bytes

#: Words of the shortest passage that is removed.
MIN_WORDS = 40
BLANK = int(np.uint64(xxhash.xxh3_64_intdigest(b"")).view(np.int64))


def line_table(texts: pa.Array) -> pa.Array:
    """Hash and word count of each text's lines. Outer white space does not count."""
    lines = [[line.split() for line in text.split(b"\n")] for text in as_bytes(texts)]
    hashes = [np.array([xxhash.xxh3_64_intdigest(b" ".join(x)) for x in own], np.uint64) for own in lines]
    return pa.StructArray.from_arrays(
        [
            pa.array([own.view(np.int64) for own in hashes], pa.list_(pa.int64())),
            pa.array([[len(x) for x in own] for own in lines], pa.list_(pa.int32())),
        ],
        names=["hashes", "words"],
    )


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` whose second members rise."""
    tails, ends, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of ``a`` and ``b``: lines unique in both anchor the alignment,
    which grows from there over equal neighbours and goes on between anchors."""
    aligned, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = longest_rise([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        for (i, j), (k, m) in zip(anchors, [*anchors[1:], (a1, b1)]):
            open_parts.append((i, k, j, m))
        if anchors:
            open_parts.append((a0, anchors[0][0], b0, anchors[0][1]))
    return sorted(aligned)


def shortest_runs(words: list[int], min_words: int) -> set[tuple[int, int]]:
    """Start and end of the shortest runs of lines with at least ``min_words``:
    one from each line on and one up to each line, where there are enough words.

    ``words`` are the lines' counts, none of them 0. Every line of a longer run
    lies in a shortest run inside it.
    """
    total = np.cumsum([0, *words])
    ends = np.searchsorted(total, total + min_words).tolist()
    starts = (np.searchsorted(total, total - min_words, "right") - 1).tolist()
    return {(i, j) for i, j in enumerate(ends) if j < len(total)} | {(i, j) for j, i in enumerate(starts) if i >= 0}


def run_keys(min_words: int):
    """Column function of a text's line hashes and word counts: hashes of its
    ``shortest_runs``, each once. Lines without words do not count."""

    @F.arrow_udf("array<long>")
    def keys(hashes: pa.Array, words: pa.Array) -> pa.Array:
        found = []
        for own, counts in zip(hashes.to_pylist(), words.to_pylist()):
            lines = np.array([line for line, count in zip(own, counts) if count], np.int64)
            runs = shortest_runs([count for count in counts if count], min_words)
            keys = {xxhash.xxh3_64_intdigest(lines[i:j].tobytes()) for i, j in runs}
            found.append(np.array([*keys], np.uint64).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return keys


def repeated_runs(a: list[int], words: list[int], b: list[int], min_words: int) -> set[int]:
    """Lines of ``a`` in runs of at least ``min_words`` that ``b`` has anywhere."""
    in_b = set(b)
    if sum(count for line, count in zip(a, words) if line in in_b) < min_words:
        return set()
    size = dict(zip(a, words))
    # A line that only b has ends a run there, which then equals none of a.
    known = {tuple(b[i:j]) for i, j in shortest_runs([size.get(line, min_words) for line in b], min_words)}
    return {k for i, j in shortest_runs(words, min_words) if tuple(a[i:j]) in known for k in range(i, j)}


def common_passages(a: list[int], words: list[int], b: list[int], min_words: int) -> list[int]:
    """Lines of ``a`` in blocks of at least ``min_words`` that ``b`` has too.

    An alignment keeps the order and pairs each line once. If it leaves lines that
    ``b`` has, passages that moved or that stand more than once in ``a`` or ``b``
    are looked up too, and again where removed lines stood between two parts of
    one. Lines without words neither part a block nor count; those among removed
    lines go with them.
    """
    b = [line for line in b if line != BLANK]
    left, gone = [i for i, count in enumerate(words) if count], set()
    lines, block, blocks = [a[i] for i in left], [], []
    for i, j in patience(lines, b):
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            blocks.append(block)
            block = []
        block.append((i, j))
    long = [x for x in [*blocks, block] if sum(words[left[i]] for i, _ in x) >= min_words]
    taken, in_b = {i for x in long for i, _ in x}, set(b)
    if any(line in in_b for i, line in enumerate(lines) if i not in taken):
        taken |= repeated_runs(lines, [words[i] for i in left], b, min_words)
    while taken:
        gone.update(left[i] for i in taken)
        left = [k for i, k in enumerate(left) if i not in taken]
        taken = repeated_runs([a[i] for i in left], [words[i] for i in left], b, min_words)
    for before, after in zip([-1, *left], [*left, len(a)]):
        if any(i in gone for i in range(before + 1, after)):
            gone.update(i for i in range(before + 1, after))
    return sorted(gone)


def remove_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with two more columns in a struct ``shared``: the removed lines'
    numbers and the earlier documents they were aligned with (null if none).

    ``docs`` has doc_id and text. Earlier means a smaller doc_id, and the first
    document with a passage always keeps it. Texts without a removed line stay as
    they are, null and empty ones included; a text of which every line goes is
    empty. Rows with a null id are left alone, and rows that share an id count
    as one document, of which a line goes only where it stands at the same place.
    """
    steps = Steps(docs.sparkSession, "line-alignment")
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.arrow_udf(line_table, "hashes array<long>, words array<int>")("text").alias("lines")
    )
    lines = steps.keep("lines", lines.select("doc_id", "lines.*").dropDuplicates(["doc_id"]))
    runs = lines.select("doc_id", F.explode(run_keys(min_words)("hashes", "words")).alias("run"))
    runs = steps.keep("runs", runs)
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
    again = runs.join(holders.where("earlier != last"), "run").where("doc_id != earlier")
    pairs = steps.keep("pairs", again.select("doc_id", "earlier").distinct())

    @F.arrow_udf("array<struct<line int, hash long>>")
    def align(later: pa.Array, words: pa.Array, earlier: pa.Array) -> pa.Array:
        """Lines that go from the later document."""
        gone = []
        for a, counts, b in zip(later.to_pylist(), words.to_pylist(), earlier.to_pylist()):
            gone.append([{"line": i, "hash": a[i]} for i in common_passages(a, counts, b, min_words)])
        return pa.array(gone, pa.list_(pa.struct([("line", pa.int32()), ("hash", pa.int64())])))

    first = lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes"))
    aligned = pairs.join(lines, "doc_id").join(first, "earlier")
    aligned = aligned.select("doc_id", "earlier", align("hashes", "words", "earlier_hashes").alias("gone"))
    gone = aligned.where(F.size("gone") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("gone")).alias("gone"), F.sort_array(F.collect_set("earlier")).alias("earlier")
    )
    gone = steps.keep("gone", gone).withColumnRenamed("doc_id", "of")

    @F.arrow_udf("text string, lines array<int>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        """The text without its gone lines."""
        kept, numbers = [], []
        hashes = line_table(texts).field("hashes").to_pylist()
        for text, own, lines in zip(as_bytes(texts), hashes, gone.to_pylist()):
            drop = {x["line"] for x in lines or () if x["line"] < len(own) and own[x["line"]] == x["hash"]}
            rest = [line for i, line in enumerate(text.split(b"\n")) if i not in drop] if drop else None
            kept.append(None if rest is None else b"\n".join(rest).decode("utf-8"))
            numbers.append(sorted(drop))
        arrays = [pa.array(kept, pa.string()), pa.array(numbers, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(arrays, names=["text", "lines"])

    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    found = whole.join(gone, F.col("doc.doc_id") == F.col("of"), "left")
    found = found.select("doc", "earlier", cut("doc.text", "gone").alias("cut"))
    return found.select(
        *(
            (F.coalesce("cut.text", "doc.text") if c == "text" else F.col("doc")[c]).alias(c)
            for c in docs.columns
            if c != "shared"
        ),
        F.struct(F.col("cut.lines").alias("lines"), "earlier").alias("shared"),
    )
