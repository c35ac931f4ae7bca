import numpy as np
import pytest

from holdfast.llm.whitening import whiten


def table(spark, vectors, kind="double"):
    own = float if kind == "double" else int
    rows = [(i, None if v is None else [None if x is None else own(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>, size string").repartition(3)


@pytest.mark.parametrize("kind", ["double", "long"])
def test_equals_a_direct_computation(spark, kind):
    rng = np.random.default_rng(2)
    plain = np.round(rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 50) + 1e6
    plain[100:200] = plain[100]
    odd = [None, [], [1, 2, 3, 4, 5, None], [1, 2, 3]]
    if kind == "double":
        odd += [[1, 2, 3, 4, 5, float("nan")], [float("inf"), 2, 3, 4, 5, 6]]
    found = whiten(table(spark, [*plain, *odd], kind), components=4)
    centred = plain - plain.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(plain))
    variances, directions = variances[::-1], directions[:, ::-1]
    assert found.explained == pytest.approx((variances / variances.sum())[:4])
    assert found.identity_error < 1e-9
    rows = sorted(found.rows.collect())
    assert [row.vec_id for row in rows] == list(range(len(plain)))
    whitened = np.array([row.whitened for row in rows])
    expected = centred @ directions[:, :4] / np.sqrt(variances[:4])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-6)
    assert np.allclose(whitened.T @ whitened / len(plain), np.eye(4), atol=1e-8)


def test_blocks_and_partial_products_give_the_same(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = table(spark, rng.normal(size=(1000, 5)))
    whole = whiten(vectors)
    monkeypatch.setattr("holdfast.llm.whitening.BLOCK_CELLS", 35)
    monkeypatch.setattr("holdfast.llm.whitening.BLOCKS_AT_ONCE", 9)
    parts = whiten(vectors)
    assert parts.explained == pytest.approx(whole.explained)
    one, other = ({row.vec_id: np.abs(row.whitened) for row in found.rows.collect()} for found in (whole, parts))
    assert one.keys() == other.keys() and all(np.allclose(one[i], other[i]) for i in one)


def test_without_variance(spark):
    empty = whiten(table(spark, []))
    assert empty.rows.collect() == []
    for vectors in ([[1, 2]], [[1, 2]] * 5):
        assert [row.whitened for row in whiten(table(spark, vectors)).rows.collect()] == [[]] * len(vectors)
    line = whiten(table(spark, [[i, 2 * i, 7] for i in range(10)]))
    assert len(line.explained) == 1 and {len(row.whitened) for row in line.rows.collect()} == {1}
