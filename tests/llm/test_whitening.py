import numpy as np
import pytest

from podium.llm.eigen import count_below, largest_eigenpairs, within
from podium.llm.whitening import fit, whiten, whitened_embeddings_job


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * np.array(values, float)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1, 41),
        10.0 ** np.arange(-4, 8),
        [5, 5, 5, 5, 2, 2, 1, 0, 0, 0],
        np.random.default_rng(3).uniform(0.9, 1.1, 64),
        [1e6, *np.random.default_rng(4).uniform(0, 1, 63)],
        [7],
    ],
)
def test_eigenpairs(values):
    a = symmetric(values)
    expected = np.sort(np.array(values, float))[::-1]
    expected = expected[expected > 1e-9][:16]
    found, vectors = largest_eigenpairs(a, 16)
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-12 * len(values) * max(values)
    for shift in (0.5, 3.3, 999.0):
        assert count_below(a, shift) == sum(v < shift for v in values)


def test_a_missed_pair_is_reported():
    with pytest.raises(ArithmeticError):
        within(symmetric([1, 2, 3, 4, 5, 6, 7, 8, 9, 10]), 4.5, 7.5, 4)


def check(found, vectors, number):
    """Compare with an eigendecomposition of the centred distinct vectors."""
    distinct = np.unique(vectors, axis=0).astype(float)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / len(distinct)
    values, axes = np.linalg.eigh(covariance)
    white = (vectors - distinct.mean(axis=0)) @ axes[:, ::-1][:, :number] / np.sqrt(values[::-1][:number])
    signs = np.sign((white * found).sum(axis=0))
    assert np.allclose(found * signs, white, atol=1e-7)
    return values[::-1][:number] / values.sum()


def test_whitening_counts_repeated_vectors_once(spark):
    vectors = np.random.default_rng(2).integers(-50, 50, (400, 6)) * [9, 7, 5, 3, 2, 1] + 1_000_000
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)] + [(999, None, "mine")]
    table = spark.createDataFrame(rows, "id long, v array<long>, deviation string").repartition(4)
    whitening, error = fit(table, "v", 4)
    found = {r["id"]: r for r in whiten(table, "id", "v", whitening).collect()}
    explained = check(np.array([found[i]["whitened"] for i in range(400)]), vectors, 4)
    assert np.allclose(whitening.explained, explained) and error < 1e-9 and len(found) == 400
    distinct = {tuple(map(int, v)) for v in vectors}
    n, sums = len(distinct), [sum(column) for column in zip(*distinct, strict=True)]
    assert (whitening.n, whitening.sums) == (n, sums)
    for i, v in enumerate(vectors.tolist()):
        assert found[i]["deviation"] == sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True))


def test_odd_tables(spark):
    def table(rows):
        return spark.createDataFrame(rows, "id long, v array<long>")

    assert fit(table([]), "v") == (None, 0.0)
    same = table([(1, [4, 4]), (2, [4, 4])])
    whitening, _ = fit(same, "v")
    assert whitening.n == 1 and [r["whitened"] for r in whiten(same, "id", "v", whitening).collect()] == [[], []]
    line = table([(1, [0, 0]), (2, [2]), (3, [4, 0])])
    whitening, error = fit(line, "v")
    assert len(whitening.variances) == 1 and error < 1e-9
    far = table([(1, [2**40]), (2, [0])])
    assert [r["deviation"] for r in whiten(far, "id", "v", fit(far, "v")[0]).collect()] == [None, None]


def test_stored_embeddings(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        rows = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
        vectors = np.floor(64 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64) + 1_000_000
        found = whitened_embeddings_job(spark, root).orderBy("vec_id", "component").collect()
        assert len(found) == 16 * len(rows) and found[0]["identity_error"] < 1e-9
        explained = check(np.array([r["whitened"] for r in found]).reshape(len(rows), 16), vectors, 16)
        assert np.allclose([r["explained"] for r in found[:16]], explained)
        assert [r["component"] for r in found[:16]] == list(range(1, 17))
