import itertools
import random
import re
import zlib

import numpy as np
import pytest
from corpus import documents, prose, texts

from holdfast.llm.toxicity import (
    SIZE,
    Restorer,
    character_counts,
    character_model,
    fit_logistic,
    fit_toxicity,
    readings,
    restore,
)

# Made-up insults, plain and disguised, for the test only.
INSULTS = ["grumbler", "nitwit", "dunderhead"]
DISGUISED = ["gr0mbl3r", "n1tw1t", "n i t w i t", "nitwiiiiit", "d.u.n.d.e.r.h.e.a.d", "dund3rhe4d"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [f"{prose(rng, 30)} {rng.choice(INSULTS)} {prose(rng, 5)}" for _ in range(200)]
    return character_model(character_counts(documents(spark, rows).select("text")))


def test_counts_equal_a_plain_count(spark):
    rows = texts()
    counts = character_counts(documents(spark, rows).select("text"))
    code = lambda char: ord(char) - 96 if "a" <= char <= "z" else 27
    lowered = [re.sub(rb"[^a-zA-Z\x80-\xff]", b" ", (x or "").encode()).lower().decode("latin-1") for x in rows]
    grams = [x[i : i + 4] for x in lowered for i in range(len(x) - 3) if " " not in x[i : i + 4]]
    assert counts[1:, 1:, 1:, 1:].sum() == len(grams)
    assert counts[code("k"), code("a"), code("l"), code("o")] == grams.count("kalo")


def test_model_gives_probabilities(model):
    assert np.allclose(np.exp(model).sum(axis=-1), 1, atol=1e-4)


def test_search_finds_the_cheapest_reading(model):
    """Compared with trying every reading."""

    def cost(chars, extra):
        state, total, text = (0, 0, 0), extra, ""
        for char in [*chars, " "]:
            if not char or (char == " " and state[2] == 0):
                continue
            code = ord(char) - 96 if "a" <= char <= "z" else 27 * (char != " ")
            total -= float(model[(*state, code)])
            state, text = (*state[1:], code), text + char
        return total, text.strip()

    for piece in ["n1tw1t", "a$$$", "k4l0", "ll1iii", "a b c", "5!5", "t.u.1"]:
        every = itertools.product(*readings(piece))
        best = min(cost([char for char, _ in way], sum(extra for _, extra in way)) for way in every)
        assert restore(piece, model) == best[1]


def test_disguised_words_are_restored(model):
    restorer = Restorer(model)
    assert restorer.text("You N1tw1t, a n i t w i t!".encode()) == "you nitwit a nitwit"
    assert restorer.text(b"nitwiiiiit d.u.n.d.e.r.h.e.a.d") == "nitwit dunderhead"
    plain = "letters and 12.5 kg, (see 2024) - fine"
    assert restorer.text(plain.encode()) == "letters and 12.5 kg see 2024 - fine"


def test_disguised_insults_score_high(spark):
    rng = random.Random(1)

    def row(i):
        words = prose(rng, 80).split(" ")
        if i % 4 == 0:
            is_test = zlib.crc32(str(i).encode()) % 5 == 0
            words[10:10] = [rng.choice(DISGUISED if is_test else INSULTS) for _ in range(3)]
        return " ".join(words)

    rows = [row(i) for i in range(800)] + texts()
    docs = documents(spark, rows)
    labels = [(i, 0, int(i % 4 == 0)) for i in range(800)] + [(None, 1, 1), (5000, 1, 1), (804, 1, None)]
    fitted = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = docs.select("doc_id", "text", fitted.score(docs.text).alias("score"), fitted.restored(docs.text).alias("plain"))
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all((r.text is None) == (r.plain is None) for r in found.values())
    held_out = [i for i in range(800) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i].score >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.95
    assert found[800].score < 0.5


def test_empty_tables(spark):
    docs, labels = documents(spark), spark.createDataFrame([], "doc_id long, toxic int")
    assert {r[0] for r in docs.select(fit_toxicity(docs, labels).score(docs.text)).collect()} == {0.0}
    none = docs.limit(0)
    assert none.select(fit_toxicity(none, labels).score(none.text)).collect() == []
    assert fit_logistic(np.zeros((3, 2)), np.ones(3)).predict(np.zeros((2, 2))).tolist() == [1, 1]
