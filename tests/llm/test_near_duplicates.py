import re

from corpus import changed, documents, prose, texts
import random

from holdfast.llm.near_duplicates import near_duplicates


def shingles(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    """Components over all pairs: {doc_id: (n_shingles, component, kept)}."""
    sets = [shingles(text) for text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    assert result(near_duplicates(documents(spark))) == brute_force(texts())


def test_chain_of_edits_is_one_group(spark):
    rng = random.Random(3)
    chain = [prose(rng, 120)]
    for _ in range(60):
        chain.append(changed(rng, chain[-1], 2))
    rng.shuffle(chain)
    expected = brute_force(chain)
    assert len({component for _, component, _ in expected.values()}) < 5
    assert result(near_duplicates(documents(spark, chain))) == expected


def test_empty_table_null_ids_and_repeated_rows(spark):
    docs = documents(spark)
    assert near_duplicates(docs.limit(0)).collect() == []
    text = "a b c d e f g"
    rows = [(None, text), (7, text), (7, text), (9, text), (None, "other words here")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.n_shingles == 3) == [
        (0, 7, False),
        (7, 7, True),
        (7, 7, True),
        (9, 7, False),
    ]
