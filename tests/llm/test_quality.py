import random
import zlib

import numpy as np
from corpus import documents, prose, texts

from holdfast.llm.quality import fit_quality, train


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    # Made-up junk: every second document has signs after its words or one word repeated.
    junk = lambda i: " ".join(w + "!!" for w in prose(rng, 80).split()) if i % 4 else f"{prose(rng, 9)} " + "ka " * 60
    rows = [junk(i) if i % 2 else prose(rng, 80) for i in range(600)] + texts()
    docs = documents(spark, rows)
    labels = [(i, 1 - i % 2, 0) for i in range(600)] + [(None, 1, 0), (5000, 1, 0), (604, None, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    score = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in held_out]) > 0.95


def test_without_labels_every_text_scores_the_same(spark):
    docs = documents(spark)
    score = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(score("text")).collect()} == {0.5}
    assert train(np.zeros((3, 2), np.float32), np.array([1, 1, 1])).predict(np.zeros((2, 2))).tolist() == [1, 1]
