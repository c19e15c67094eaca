"""Exact search for the vectors with the highest inner product, with ball trees over shards.

Vectors are gathered by nearness into cells, and cells into shards of bounded size. Each
cell is a ball, so its centre and radius bound the inner product of a query with all of its
vectors. Every query first searches one shard of the cell with the highest bound; its k-th
best score there is a floor that any better result must reach. Then it visits only the
shards of cells whose bound reaches the floor. A shard's ball tree is built once for all of
its queries. It is walked from the node with the highest bound, and a walk ends when no
bound reaches the query's current k-th score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.vectors import is_finite, matrix, on_grid
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

LEAF_ROWS = 128
# Rows of a shard: what one task holds at a time, beside a batch of queries.
SHARD_ROWS = 16_384
# Every task knows the centres of all cells, so their number is bounded; larger cells have more shards.
MAX_CELLS = 512
NO_FLOOR = -(2**63)


def highest_products(queries: np.ndarray, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each query and ball, at least the highest inner product with any vector in the ball."""
    queries = queries.astype(np.float64)
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    rounding = 1e-9 * lengths * (np.linalg.norm(centers, axis=1) + radii) + 1e-6
    return queries @ centers.T + lengths * radii + rounding


class BallTree:
    """Nested balls around integer vectors; the rows of a ball are contiguous."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.arange(len(ids))
        points = vectors.astype(np.float64)
        self.spans, self.below, centers, radii = [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            start, end, parent = todo.pop()
            rows = points[order[start:end]]
            center = rows.mean(axis=0)
            apart = np.linalg.norm(rows - center, axis=1)
            if parent >= 0:
                self.below[parent].append(len(self.spans))
            self.spans.append((start, end))
            self.below.append([])
            centers.append(center)
            radii.append(apart.max())
            if end - start > leaf_rows and apart.max() > 0:
                one = rows[apart.argmax()]
                other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(rows @ (one - other), middle)]
                todo += [(start, start + middle, len(self.spans) - 1), (start + middle, end, len(self.spans) - 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centers, self.radii = np.array(centers), np.array(radii)

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int):
        """The ids and scores of the k best vectors that reach the floor, but for the query's own."""
        ids, scores, least = np.empty(0, self.ids.dtype), np.empty(0, np.int64), floor
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            if self.below[node]:
                for child in self.below[node]:
                    if bounds[child] >= least:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            found = (self.vectors[start:end] @ query).astype(np.int64)
            near = (found >= least) & (self.ids[start:end] != query_id)
            if near.any():
                ids = np.concatenate([ids, self.ids[start:end][near]])
                scores = np.concatenate([scores, found[near]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, int(scores[-1]))
        return ids, scores


def nearest_center(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of its nearest centre and the distance to it."""
    points = points.astype(np.float64)
    cell = ((centers**2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
    return cell, np.linalg.norm(points - centers[cell], axis=1)


@dataclass
class Cells:
    """Balls that hold all vectors; cell ``i`` has ``shards[i]`` shards, numbered on from ``first[i]``."""

    centers: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return np.cumsum(self.shards) - self.shards

    def visits(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each query the shard to search first, and all others that may hold a vector reaching its floor."""
        bounds = np.where(self.shards > 0, highest_products(queries, self.centers, self.radii), -np.inf)
        best = bounds.argmax(axis=1)
        start = self.first[best] + ids % np.maximum(self.shards[best], 1)
        cell_of_shard = np.repeat(np.arange(len(self.shards)), self.shards)
        reached = [np.flatnonzero(near[cell_of_shard]) for near in bounds >= floors[:, None]]
        return start, [shards[shards != own] for shards, own in zip(reached, start, strict=True)]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The batch cut where the shard changes or its queries begin."""
    shard, asks = np.asarray(batch["shard"]), batch["asks"].to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((np.diff(shard) != 0) | (asks[1:] != asks[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, len(shard)], strict=True):
        if end > start:
            yield int(shard[start]), bool(asks[start]), batch.slice(start, end - start)


def _search(vectors: DataFrame, queries: DataFrame, k: int, width: int, number: type) -> DataFrame:
    """The best vectors for each query in the shard that it visits.

    A task reads one shard after the other, the vectors before the queries, so it holds one
    shard and a batch of queries however many queries visit.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            for visited, asks, rows in _runs(batch):
                if visited != shard:
                    shard, held, tree = visited, [], None
                ids, points = np.asarray(rows["id"]), matrix(rows["vector"], width).astype(number)
                if not asks:
                    held.append((ids, points))
                    continue
                if not held:
                    continue
                tree = tree or BallTree(*(np.concatenate(x) for x in zip(*held, strict=True)))
                bounds = highest_products(points, tree.centers, tree.radii)
                floors = np.asarray(rows["floor"])
                for i, query_id in enumerate(ids):
                    found, scores = tree.search(query_id, points[i], bounds[i], k, int(floors[i]))
                    if len(found):
                        asked = np.full(len(found), query_id)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked, found, scores)], ["query_id", "vec_id", "score"])

    shelved = vectors.select("shard", F.lit(False).alias("asks"), "id", "vector", F.lit(NO_FLOOR).alias("floor"))
    asked = queries.select("shard", F.lit(True).alias("asks"), "id", "vector", "floor")
    in_order = shelved.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks")
    return in_order.mapInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each vector that ``is_query`` marks, the ``k`` others with the highest inner product.

    ``vectors`` has ``id`` and ``vector`` (whole numbers whose products fit in a long).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id and a query with fewer than ``k`` others gets them all. Rows with a null id
    or vector, or a null in it, take no part; short vectors count as filled with zeros. Rows that repeat
    an id are results each, but never of that id itself; as a query they ask once, with the
    smallest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))).where(whole)
    rows = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"), "asked")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    n, width, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(largest)).first()
    width = max(1, width or 0)
    # Doubles are faster, and exact as long as every sum is a whole number below 2^53.
    number = np.float64 if (largest or 0) ** 2 * width < 2**53 else np.int64

    n_cells = min(MAX_CELLS, max(1, math.ceil(n / shard_rows)))
    chosen = rows.orderBy(F.xxhash64("id"), "vector").select("vector").limit(n_cells).toArrow()["vector"].combine_chunks()
    centers = matrix(chosen, width).astype(np.float64) if len(chosen) else np.zeros((1, width))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, apart = nearest_center(matrix(batch["vector"], width), centers)
            yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("apart", pa.array(apart))

    placed = rows.mapInArrow(gather, "id long, vector array<long>, asked boolean, cell int, apart double")
    placed = placed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    cells = Cells(centers, np.zeros(len(centers)), np.zeros(len(centers), np.int64))
    for cell, held, radius in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("apart")).collect():
        cells.radii[cell], cells.shards[cell] = radius, math.ceil(held / shard_rows)
    numbers = list(zip(range(len(centers)), cells.first.tolist(), cells.shards.tolist(), strict=True))
    numbers = F.broadcast(spark.createDataFrame(numbers, "cell int, first long, shards long"))
    # Rows are dealt to a cell's shards in turn, so copies of one vector or id spread too.
    shelved = placed.join(numbers, "cell").select("id", "vector", (F.col("first") + F.col("row") % F.col("shards")).alias("shard"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, floors = np.asarray(batch["id"]), np.asarray(batch["floor"])
            start, others = cells.visits(ids, matrix(batch["vector"], width), floors)
            batch = batch.append_column("start", pa.array(start, pa.int64()))
            yield batch.append_column("others", pa.array(others, pa.list_(pa.int64())))

    visits = "id long, vector array<long>, floor long, start long, others array<long>"
    asking = placed.where("asked").groupBy("id").agg(F.min("vector").alias("vector"))
    starts = asking.withColumn("floor", F.lit(2**63 - 1)).mapInArrow(visit, visits)  # so high that no other shard is listed
    starts = starts.select("id", "vector", F.lit(NO_FLOOR).alias("floor"), F.col("start").alias("shard"))
    at_start = _search(shelved, starts, k, width, number).checkpoint()
    floors = at_start.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    floor = F.coalesce(F.when(F.col("n") >= k, F.col("least")), F.lit(NO_FLOOR)).alias("floor")
    others = asking.join(floors, "id", "left").select("id", "vector", floor).mapInArrow(visit, visits)
    others = others.select("id", "vector", "floor", F.explode("others").alias("shard"))
    found = at_start.unionByName(_search(shelved, others, k, width, number))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one, on a scale of 1/1024."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    vectors = rows.where(is_finite("embedding")).select(F.col("vec_id").alias("id"), on_grid("embedding", 1024).alias("vector"))
    return top_k(vectors, F.col("id") % 100 == 0)
