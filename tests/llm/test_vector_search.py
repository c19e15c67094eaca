import random

import numpy as np
from pyspark.sql import functions as F

from podium.llm.vector_search import Cells, nearest_center, top_k


def every_pair(rows, k):
    out = {}
    for query, asked in rows:
        if query % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != query]
            out[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def found(spark, rows, k=4, **options):
    df = spark.createDataFrame(rows, "id long, vector array<long>, score string")
    out = {}
    for r in top_k(df, F.col("id") % 10 == 0, k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_same_as_comparing_every_pair(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-20, 20) for _ in range(5)]) for i in range(900)]
    rows += [(i, [7, 7, 7, 7, 7]) for i in range(900, 1300)]  # ties
    rows += [(1300, [0, 0, 0, 0, 0]), (1301, [2**40, 0, 0, 0, 1])]  # sums beyond a double's whole numbers
    mixed = [(*row, "own column") for row in rows]
    assert found(spark, mixed, shard_rows=300) == every_pair(rows, 4)


def test_odd_rows(spark):
    rows = [(0, [1, 2], ""), (1, [3], ""), (2, None, ""), (3, [1, None], ""), (None, [9, 9], ""), (4, [], "")]
    assert found(spark, rows) == {0: [(1, 3), (4, 0)]}
    assert found(spark, []) == {}


def test_repeated_queries_ask_once(spark):
    rows = [(i, [i % 7, 1]) for i in range(30)]
    repeated = [(*row, "") for row in [*rows, (10, [3, 1]), (10, [5, 1])]]
    wanted = every_pair(rows, 4)
    got = found(spark, repeated, shard_rows=5)
    assert got[10] == wanted[10]
    assert [score for _, score in got[0]] == [1] * 4


def clusters(rng):
    """Twenty groups of vectors, each around a far-off point of its own."""
    middles = [[rng.randint(-900, 900) for _ in range(6)] for _ in range(20)]
    return [(i, [x + rng.randint(-9, 9) for x in middles[i % 20]]) for i in range(2000)]


def test_clustered_vectors_skip_shards():
    rows = clusters(random.Random(3))
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    centers = points[:20]
    cell, apart = nearest_center(points, centers)
    cells = Cells(centers, np.array([apart[cell == c].max() for c in range(20)]), np.full(20, 3))
    tenth_best = np.sort(points @ points.T, axis=1)[:, -11].astype(np.int64)
    start, others = cells.visits(ids, points, tenth_best)
    visited = [{own, *more} for own, more in zip(start, others)]
    assert sum(map(len, visited)) < len(rows) * 60 / 5
    for query, shards in enumerate(visited):  # no shard that holds one of the best is left out
        best = np.flatnonzero(points @ points[query] >= tenth_best[query])
        assert {shard for c in cell[best] for shard in range(3 * c, 3 * c + 3)} <= shards


def test_clustered_vectors_same_as_comparing_every_pair(spark):
    rows = clusters(random.Random(4))
    assert found(spark, [(*row, "") for row in rows], shard_rows=90) == every_pair(rows, 4)


def test_one_vector_that_fills_most_rows(spark):
    rows = [(i, [3, 4]) for i in range(300)] + [(i, [i % 9, 1]) for i in range(300, 400)]
    assert found(spark, [(*row, "") for row in rows], shard_rows=40) == every_pair(rows, 4)
