import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.vector_codes import MetricTree, compress, compressed_embeddings_job


def plain(vectors, parts, entries, rounds):
    """K-means over each part, comparing all points with all entries."""
    codes, errors, books = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for i in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if i < rounds:
                for e in range(len(book)):
                    if (nearest == e).any():
                        book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + squares.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("spread", [3, 400])
def test_tree_assigns_as_comparing_all(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (3000, 3)) + rng.integers(-2, 3, (3000, 1)) * 5 * spread
    entries = points[:40]
    squares = ((points[:, None] - entries) ** 2).sum(axis=2)
    tree = MetricTree.build(points)
    codes, errors = tree.codes(entries)
    assert (codes == squares.argmin(axis=1)).all() and (errors == squares.min(axis=1)).all()
    totals = tree.totals(entries)
    for e in range(40):
        assert totals[e].tolist() == [*points[codes == e].sum(axis=0), (codes == e).sum()]


def test_whole_balls_are_owned():
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    tree = MetricTree.build(np.repeat(centers, 500, axis=0) + rng.integers(0, 50, (1500, 2)))
    assert sum(len(places) for _, _, places, _ in tree.owners(centers)) == 0


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (900, 8))
    vectors[300:500] = vectors[7]  # repeated vectors
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, v array<long>, error string").repartition(5)
    found, books = compress(table, "id", "v", parts=4, entries=20, rounds=3)
    codes, errors, expected = plain(vectors, 4, 20, 3)
    assert (books == expected).all()
    assert found.columns == ["id", "code", "error"]
    got = {r["id"]: (list(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(900)}


def test_odd_rows(spark):
    rows = [(2, [5, 5]), (1, [9]), (1, [3, 4]), (1, [3, 4]), (7, None), (None, [3, 5])]
    found, books = compress(spark.createDataFrame(rows, "id long, v array<long>"), "id", "v", parts=2, rounds=0)
    assert books.tolist() == [[[3], [5]], [[4], [5]]]
    assert sorted((r["id"] or 0, list(r["code"]), r["error"]) for r in found.collect()) == [
        (0, [0, 1], 0), (1, [0, 0], 0), (1, [0, 0], 0), (1, [1, 0], 32), (2, [1, 1], 0)
    ]
    nothing, books = compress(spark.createDataFrame([], "id long, v array<long>"), "id", "v")
    assert nothing.count() == 0 and books.shape[1] == 0


def test_stored_embeddings(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
        vectors = np.floor(256 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64)
        codes, errors, _ = plain(vectors, 16, 64, 2)
        found = compressed_embeddings_job(spark, f"{data_dir}/{folder}")
        assert found.select("codebooks_sha256").distinct().count() == 1
        got = {r["vec_id"]: (bytes.fromhex(r["code"]), r["error"], r["label_error"]) for r in found.collect()}
        by_label = {}
        for r, e in zip(rows, errors, strict=True):
            by_label[r["label"]] = by_label.get(r["label"], 0) + int(e)
        expected = {r["vec_id"]: (c.astype(np.uint8).tobytes(), e, by_label[r["label"]]) for r, c, e in zip(rows, codes, errors, strict=True)}
        assert got == expected
        assert found.where(F.col("code").rlike("^[0-9a-f]{32}$")).count() == len(rows)
