"""Whiten vectors: rotate them onto their main components and scale each to variance one.

The covariance is gathered from whole numbers, so its sums are exact, over all different
vectors. Only these sums, a matrix as wide as the vectors are long, reach the driver, where
its largest components are found by contour integration (see ``eigen``).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.eigen import largest_eigenpairs
from podium.llm.vectors import is_finite, matrix, on_grid, width
from podium.session import run_dir
from podium.sources.tables import read_table

COMPONENTS = 16
# The grid's zero lies this far below the vectors' own, so that numbers on it are positive.
GRID_ZERO = 1_000_000


@dataclass
class Whitening:
    """``n`` different vectors with their ``sums``, and the components found in them, as columns."""

    n: int
    sums: list[int]
    variances: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors (rows) in terms of the components, each with variance one over the fitted vectors."""
        center = [s // self.n for s in self.sums]
        rest = np.array([float(Fraction(s, self.n) - c) for s, c in zip(self.sums, center, strict=True)])
        return ((vectors - np.array(center, np.int64)) - rest) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Squared distance between n times a vector and the sums; masked where a long can't hold it."""
        apart = self.n * vectors - np.array(self.sums, np.int64)
        # Longs wrap around, so the sum is exact whenever it fits.
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
        return np.ma.array((apart**2).sum(axis=1), mask=~fits)


def _products(vectors: DataFrame, length: int, transform, kind: str) -> np.ndarray:
    """The sum over all rows of the products of each two numbers that ``transform`` makes of ``vector``."""

    def add(batches):
        out = 0
        for batch in batches:
            rows = transform(matrix(batch["vector"], length))
            if rows.dtype == np.int64 and len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53:
                out = out + (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64)  # exact, and faster
            else:
                out = out + rows.T @ rows
        if np.ndim(out):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["cell", "total"])

    # As many rows as the matrix has cells, however many vectors there are.
    cells = vectors.select("vector").mapInArrow(add, f"cell long, total {kind}").groupBy("cell")
    total = F.sum(F.col("total").cast("decimal(38,0)")) if kind == "long" else F.sum("total")
    found = sorted(cells.agg(total.alias("total")).collect())
    side = int(len(found) ** 0.5)
    return np.array([int(x) if kind == "long" else x for _, x in found], object if kind == "long" else float).reshape(side, side)


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Find the main components of the different vectors in a table of whole-numbered ones.

    Returns them with the largest difference between the covariance of the whitened vectors,
    measured over the same vectors, and the identity. Null vectors take no part and short ones are
    filled up with zeros. There are fewer components if the vectors vary in fewer
    directions, and None is returned if there is no vector.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "different_vectors")
    vectors.where(F.col(vector).isNotNull()).select(F.col(vector).alias("vector")).distinct().write.parquet(path)
    different = spark.read.schema("vector array<long>").parquet(path)
    length, n = width(different, "vector"), different.count()
    if not n:
        return None, 0.0
    totals = different.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)"))).collect()
    sums = [0] * length
    for at, total in totals:
        sums[at] = int(total)
    center = [s // n for s in sums]
    middle = np.array(center, np.int64)
    rest = np.array([s - n * c for s, c in zip(sums, center, strict=True)], object)
    # Whole numbers throughout: the products are those of centred vectors times n squared.
    exact = n * _products(different, length, lambda x: x - middle, "long") - np.outer(rest, rest)
    covariance = np.array([[float(Fraction(x, n * n)) for x in row] for row in exact]).reshape(length, length)
    values, found = largest_eigenpairs(covariance, components)
    trace = np.trace(covariance)
    whitening = Whitening(n, sums, values, values / (trace or 1.0), found)
    if not len(values):
        return whitening, 0.0
    white = _products(different, length, lambda x: np.column_stack([whitening.apply(x), np.ones(len(x))]), "double") / n
    error = white[:-1, :-1] - np.outer(white[:-1, -1], white[-1, :-1]) - np.eye(len(values))
    return whitening, round(float(np.abs(error).max()), 12)


def whiten(vectors: DataFrame, key: str, vector: str, whitening: Whitening) -> DataFrame:
    """``key``, ``deviation`` (from the mean, squared and times n squared) and ``whitened``, a list, for each vector."""
    length = len(whitening.sums)

    def apply(batches):
        for batch in batches:
            rows = matrix(batch["vector"], length)
            white = whitening.apply(rows)
            ends = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
            far = whitening.deviations(rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(far.data, mask=np.ma.getmaskarray(far)), lists], [key, "deviation", "whitened"])

    rows = vectors.where(F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    return rows.mapInArrow(apply, f"`{key}` long, deviation long, whitened array<double>")


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding, on a grid of 1/64, in terms of the main components of all embeddings."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"]).where(is_finite("embedding"))
    moved = F.transform(on_grid("embedding", 64), lambda x: x + GRID_ZERO)
    rows = rows.select("vec_id", moved.alias("x"))
    whitening, error = fit(rows, "x")
    whitening = whitening or Whitening(0, [], np.empty(0), np.empty(0), np.empty((0, 0)))
    explained = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    whitened = whiten(rows, "vec_id", "x", whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return whitened.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
