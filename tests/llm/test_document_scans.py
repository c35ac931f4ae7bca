"""Fertility rules, benchmark passages and licence notices against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from corpus import documents, prose, texts
from pyspark.sql import functions as F

from holdfast.llm import decontamination
from holdfast.llm.decontamination import find_contamination, remove_contamination
from holdfast.llm.fertility import fertility_verdicts
from holdfast.llm.license_notices import CHARS_PER_ERROR, NOTICES, NoticeSearch, scan_licenses
from holdfast.llm.queries import table
from holdfast.llm.vocabularies import tokenizer_file

PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECES = "piece_bpe_32k.model"


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_fertility_measures(spark):
    rng = random.Random(2)
    # Made-up junk: marks after every word, and one phrase over and over.
    rows = [prose(rng, 300) for _ in range(40)]
    junk = [" ".join(w + "$$$" for w in rows[0].split()), "ka lo mi tu " * 40, "a b c\n\nx\nx\n x\na b c"]
    rows = rows + junk + texts()
    found = {r.doc_id: r for r in fertility_verdicts(documents(spark, rows), tokenizer_file(PIECES)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        threes = list(zip(words, words[1:], words[2:]))
        counts = Counter(threes)
        repeated = {j + k for j, w in enumerate(threes) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated),
        )
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(found[i].kept for i in range(40))
    assert not found[40].kept and not found[40].base_failed and not found[41].kept


def test_fertility_rejects_junk_and_keeps_good_texts(spark, medium_dir):
    docs, labels = table(spark, medium_dir, "documents"), table(spark, medium_dir, "labels")
    found = fertility_verdicts(docs, tokenizer_file(PIECES)).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.2 and kept[1] > 0.95


def leaks(text, items):
    """Hit words and items by comparing every window with every place."""
    words, hit, own = re.findall(PLAIN, folded(text)), set(), set()
    for item_id, item in items:
        item = re.findall(PLAIN, folded(item))
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    own.add(item_id)
    return words, hit, sorted(own)


def test_contamination_and_its_removal(spark):
    rng = random.Random(4)
    rows, items = texts(), [(str(i), prose(rng, n)) for i, n in enumerate([12, 30, 5, 3, 40, 10])]
    items += [("dup", items[1][1]), ("dup", "a b c d"), (None, "mi tu"), ("none", None), ("empty", " ,")]
    items += [("inner", " ".join(items[4][1].split()[5:30])), ("tail", " ".join(items[1][1].split()[-4:]))]
    for i in range(0, 40, 3):
        passage = items[i % len(items)][1] or ""
        rows[i] = f"{prose(rng, 9)} {passage.upper()}! {passage[: len(passage) // 2]} {rows[i] or ''}"
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in find_contamination(docs, table).collect()}
    cleaned = {r.doc_id: r.text for r in remove_contamination(docs, table).collect()}
    for i, text in enumerate(rows):
        words, hit, own = leaks(text, items)
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(own), bool(hit)), i
        assert r.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
        if 2 * len(hit) > len(words):
            assert i not in cleaned
        elif hit:
            rest = [w for j, w in enumerate(words) if j not in hit]
            assert re.findall(PLAIN, folded(cleaned[i])) == rest
        else:
            assert cleaned[i] == text
    assert remove_contamination(docs, table).columns == docs.columns
    assert find_contamination(docs, table.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.limit(0), table).count() == 0


def test_too_many_benchmark_items_are_refused(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 10)
    items = lambda text: spark.createDataFrame([("a", text), (None, None)], "item_id string, text string")
    assert find_contamination(documents(spark, ["x"]), items("é" * 4)).count() == 1
    with pytest.raises(ValueError, match="11 bytes"):
        find_contamination(documents(spark, ["x"]), items("é" * 5))


def test_license_phrases_and_notices(spark):
    rows = texts()
    rows[0] = "Apache-License mit LICENSE license MIT license. " + rows[0]
    rows[1] = "x GNU General Publik License, versiom 3 y"
    rows[2] = "mit licenses, general public, license"
    rows[3] = "Permission is hereby granted free of charge, to any persson obtaining a copy"
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, text in enumerate(rows):
        words = re.findall(PLAIN, folded(text))
        places = sorted(
            (j, label)
            for phrase, label in phrases.items()
            for j in range(len(words))
            if words[j : j + len(phrase.split())] == phrase.split()
        )
        r = found[i]
        starts = [j for j, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), starts[0], starts[-1])
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[0].labels == "apache,mit" and found[0].score == 1
    assert found[1].labels == "gpl" and 0.9 < found[1].score < 1
    [notice] = found[1].notices
    assert rows[1][notice.start : notice.end] == "GNU General Publik License, versiom 3"
    assert found[2].labels == "gpl" and found[3].labels == "mit"
    assert found[5].labels == "" and found[5].score == 0


def test_notices_in_comments_and_spdx_lines(spark):
    rows = [
        "/*\n * Redistribution and use in source\n *  and binary forms, with or without\n *\n * modification, are fine */",
        "# Licensed under the Apache\r\n#    License, Version 2.0 (the",
        "x\t\n  // Permission is hereby granted, free\n  // of charge, to any person  obtaining\n  // a copy of",
        "// SPDX-License-Identifier: ISC\n",
        "SPDX-License-Identifier: (MIT OR Apache-2.0).\nand more",
        "spdx-license-identifier:\tGPL-3.0-or-later WITH an exception",
        "SPDX-License-Identifier: ",
        " \n" * 50_000 + "-" * 50_000 + "\n" + "-" * 50_000,
    ]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert [found[i].labels for i in range(len(rows))] == ["bsd", "apache", "mit", "isc", "apache,mit", "gpl", "", ""]
    cut = lambda i: [rows[i][n.start : n.end] for n in found[i].notices]
    assert cut(0) == [rows[0][6 : rows[0].index(", are")]]
    assert cut(1) == ["Licensed under the Apache\r\n#    License, Version 2.0"]
    assert cut(2)[0].startswith("Permission") and cut(2)[0].endswith("a copy")
    assert cut(4) == ["MIT", "Apache-2.0"]


def test_seeds_miss_no_notice():
    rng = random.Random(5)
    search = NoticeSearch(NOTICES, CHARS_PER_ERROR)
    for _ in range(300):
        # Notices with made-up typing errors between made-up words.
        text = prose(rng, 8).lower()
        for notice in rng.sample(sum(NOTICES.values(), []), 2):
            signs = list(notice)
            for _ in range(rng.randrange(7)):
                signs[rng.randrange(len(signs))] = rng.choice(["", "x", "e ", "."])
            text += " " + "".join(signs) + " " + prose(rng, 5).lower()
        text = " ".join(text.split())
        plain = {label for label, pattern, *_ in search.patterns if pattern.search(text)}
        assert {label for label, *_ in search.find_plain(text)} == plain
