import random

from corpus import documents, prose, texts
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.line_alignment import common_passages, patience, remove_shared_passages


def line(rng, size):
    return prose(rng, size).replace("\n", "")


def test_shared_passages_go_from_later_documents(spark):
    rng = random.Random(8)
    passage = [line(rng, 30), "", line(rng, 30)]
    common = line(rng, 12)
    rows = ["\n".join([line(rng, 20), common, line(rng, 20)]) for _ in range(20)]
    rows[3] += "\n" + "\n".join(passage)
    rows[9] = "\n".join([*passage, rows[9], "  ".join(passage[0].split(" ")), passage[2]])
    rows[12] = "\n".join(passage[::-1]) + "\n" + rows[12]
    rows += [rows[5], *texts()]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in remove_shared_passages(docs).collect()}
    assert len(found) == len(rows)
    assert found[3].text == rows[3] and found[3].shared.lines == []
    assert found[9].text.split("\n") == rows[9].split("\n")[3:6] and found[9].shared.earlier == [3]
    assert found[12].text == rows[12]
    assert found[20].text == "" and found[20].shared.earlier == [5]
    assert found[0].text == rows[0]
    for i in range(21, len(rows)):
        if not found[i].shared.lines:
            assert found[i].text == rows[i]


def test_passage_whose_lines_have_other_first_holders(spark):
    rng = random.Random(3)
    lines = [line(rng, 15) for _ in range(4)]
    rows = [lines[:2], lines[2:], [line(rng, 20), *lines], [*lines, line(rng, 20)]]
    docs = documents(spark, ["\n".join(own) for own in rows])
    found = {r.doc_id: r for r in remove_shared_passages(docs).collect()}
    assert [found[i].shared.lines for i in range(4)] == [[], [], [], [0, 1, 2, 3]]
    assert found[3].text == rows[3][4] and found[3].shared.earlier == [2]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "ka lo mi " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (2, "x")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.text) for r in remove_shared_passages(docs).collect()))
    assert [t for _, t in found[:3]] == [text] * 3
    assert {t for _, t in found[3:]} <= {"", text, "x"}
    assert remove_shared_passages(docs.limit(0)).count() == 0


def test_passages_that_stand_twice_go():
    twice, once = [1, 7, 8, 2, 7, 8, 3], [4, 7, 8, 5]
    assert common_passages(twice, [20] * 7, once, 40) == [1, 2, 4, 5]
    assert common_passages(once, [20] * 4, twice, 40) == [1, 2]
    assert common_passages(twice, [20] * 7, [3, *once], 40) == [1, 2, 4, 5]
    assert common_passages(twice, [20] * 7, once, 41) == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(1, 4), max_size=12), st.integers(1, 9)
)
def test_every_common_run_goes(a, b, min_words):
    gone = common_passages(a, a, b, min_words)
    for i in range(len(a)):
        for j in range(i + 1, len(a) + 1):
            if sum(a[i:j]) >= min_words and any(a[i:j] == b[k : k + j - i] for k in range(len(b))):
                assert set(range(i, j)) <= set(gone)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=12), st.lists(st.integers(0, 6), max_size=12))
def test_alignment_is_a_common_subsequence(a, b):
    pairs = patience(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
    gone = common_passages(a, [1] * len(a), b, 1)
    rest = [x for i, x in enumerate(a) if i not in gone]
    assert not patience(rest, b)
