"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

Vectors are cut into equal parts, and the codebook of each part position is fitted by
k-means. Vectors are held in blocks. Over each part of a block stands a metric tree of
the anchors hierarchy, built from the middle out: about as many anchors as the root of the
number of points divide these among them, small balls are merged upwards to one root, and large
ones are divided again. Every ball keeps the sum and the number of its points.

Entries are assigned by walking down the tree. A ball inherits the entries that may be nearest
to points of its parent and drops those that are farther than another for all of its
own points. When a single entry is left, it owns the whole ball, whose sum and number are
added without looking at a point. Trees are built once and serve all rounds.
"""

from __future__ import annotations

import hashlib
import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.vectors import is_finite, matrix, on_grid, width
from podium.operators.joins import join_measured
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Vectors of one block, and points of a ball that is not divided further.
BLOCK_ROWS = 8_192
LEAF_ROWS = 64


def _apart(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of every point (rows) to every other (columns)."""
    return np.linalg.norm(points[:, None, :] - others[None, :, :], axis=2)


def anchors(points: np.ndarray) -> np.ndarray:
    """Divide points among about the root of their number of anchors; returns the anchor of each.

    Each new anchor is the point farthest from its own, and takes the points that are closer
    to it. Only points farther from their anchor than half the way to the new one can be.
    """
    owner, pivots = np.zeros(len(points), np.int64), [points[0]]
    apart = np.linalg.norm(points - points[0], axis=1)
    while len(pivots) < math.isqrt(len(points) - 1) + 1 and apart.max() > 0:
        new = points[apart.argmax()]
        between = np.linalg.norm(np.array(pivots) - new, axis=1)
        near = np.flatnonzero(apart > between[owner] / 2)
        to_new = np.linalg.norm(points[near] - new, axis=1)
        closer = to_new < apart[near]
        owner[near[closer]], apart[near[closer]] = len(pivots), to_new[closer]
        pivots.append(new)
    return owner


class MetricTree:
    """Balls around the points of one part, each with its centre, radius, sum and span of points."""

    NAMES = ("order", "points", "spans", "below", "centers", "radii", "sums")

    def __init__(self, *arrays: np.ndarray):
        self.order, self.points, self.spans, self.below, self.centers, self.radii, self.sums = arrays

    @classmethod
    def build(cls, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> MetricTree:
        """A tree over whole-numbered points, one at least."""
        exact, points = points, points.astype(np.float64)
        rows, below, centers, radii, sums = [], [], [], [], []

        def add(own: np.ndarray, children: tuple[int, int]) -> int:
            total = exact[own].sum(axis=0)
            center = total / len(own)
            for column, value in zip((rows, below, centers, radii, sums), (own, children, center, np.linalg.norm(points[own] - center, axis=1).max(), total), strict=True):
                column.append(value)
            return len(rows) - 1

        def divide(own: np.ndarray) -> int:
            owner = anchors(points[own]) if len(own) > leaf_rows else np.zeros(len(own), np.int64)
            if not owner.any():
                return add(own, (-1, -1))
            balls = [divide(own[owner == i]) for i in range(owner.max() + 1) if (owner == i).any()]
            return merge(balls)

        def merge(balls: list[int]) -> int:
            """Join the two balls that fit into the smallest one, until one is left."""
            middle, reach = np.array([centers[b] for b in balls]), np.array([radii[b] for b in balls])
            joint = _apart(middle, middle) + reach[:, None] + reach[None, :]
            np.fill_diagonal(joint, np.inf)
            for _ in range(len(balls) - 1):
                i, j = divmod(int(joint.argmin()), len(balls))
                balls[i] = add(np.concatenate([rows[balls[i]], rows[balls[j]]]), (balls[i], balls[j]))
                middle[i], reach[i], reach[j] = centers[balls[i]], radii[balls[i]], np.inf
                joint[i] = joint[:, i] = np.linalg.norm(middle - middle[i], axis=1) + reach + reach[i]
                joint[j] = joint[:, j] = joint[i, i] = np.inf
                root = balls[i]
            return root

        root = divide(np.arange(len(points)))
        # The joined rows of a ball are those of its children in turn, so the root's order gives every ball a span.
        starts, todo = np.zeros(len(rows), np.int64), [root]
        while todo:
            node = todo.pop()
            one, two = below[node]
            if one >= 0:
                starts[one], starts[two] = starts[node], starts[node] + len(rows[one])
                todo += [one, two]
        spans = np.stack([starts, starts + [len(own) for own in rows]], axis=1)
        order = rows[root]
        return cls(order, exact[order], spans, np.array(below), np.array(centers), np.array(radii), np.array(sums))

    def owners(self, entries: np.ndarray):
        """Assign all points to their nearest entries, the lower of equally near ones.

        Yields balls with the entry that owns each, and single points (by place in ``order``) with theirs.
        """
        nodes = np.array([len(self.spans) - 1])
        inherited = np.ones((1, len(entries)), bool)
        while len(nodes):
            apart, reach = _apart(self.centers[nodes], entries.astype(np.float64)), self.radii[nodes, None]
            error = 1e-9 * (apart + reach + 1)  # rounding must not drop an entry
            farthest = np.where(inherited, apart + reach + error, np.inf).min(axis=1, keepdims=True)
            inherited = inherited & (apart - reach - error <= farthest)
            owned = inherited.sum(axis=1) == 1
            leaf = ~owned & (self.below[nodes, 0] < 0)
            sizes = np.diff(self.spans[nodes[leaf]])[:, 0]
            places = np.arange(sizes.sum()) + np.repeat(self.spans[nodes[leaf], 0] - np.cumsum(sizes) + sizes, sizes)
            squares = ((self.points[places][:, None, :] - entries) ** 2).sum(axis=2)
            squares[~np.repeat(inherited[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
            yield nodes[owned], inherited[owned].argmax(axis=1), places, squares.argmin(axis=1)
            rest = ~owned & ~leaf
            nodes, inherited = self.below[nodes[rest]].ravel(), np.repeat(inherited[rest], 2, axis=0)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the sum of its points, and their number in the last column."""
        out = np.zeros((len(entries), self.points.shape[1] + 1), np.int64)
        for balls, owners, places, nearest in self.owners(entries):
            np.add.at(out, owners, np.column_stack([self.sums[balls], np.diff(self.spans[balls])]))
            np.add.at(out, nearest, np.column_stack([self.points[places], np.ones(len(places), np.int64)]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance, in the order that the tree was built from."""
        found = np.empty(len(self.order), np.int64)
        for balls, owners, places, nearest in self.owners(entries):
            for (start, end), owner in zip(self.spans[balls], owners, strict=True):
                found[start:end] = owner
            found[places] = nearest
        codes, errors = np.empty_like(found), np.empty_like(found)
        codes[self.order], errors[self.order] = found, ((self.points - entries[found]) ** 2).sum(axis=1)
        return codes, errors


def _packed(trees: list[MetricTree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{name}{i}": getattr(tree, name) for i, tree in enumerate(trees) for name in MetricTree.NAMES})
    return out.getvalue()


def _unpacked(data: bytes) -> list[MetricTree]:
    with np.load(io.BytesIO(data)) as arrays:
        return [MetricTree(*(arrays[f"{name}{i}"] for name in MetricTree.NAMES)) for i in range(len(arrays.files) // len(MetricTree.NAMES))]


def _with_trees(vectors: DataFrame, vector: str, parts: int, length: int) -> DataFrame:
    """Blocks of rows: their other columns as a list ``rows``, and ``trees``, one for each part of the vectors."""
    others = T.StructType([field for field in vectors.schema if field.name != vector])

    def build(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                cut = np.split(matrix(block["vector"], length), parts, axis=1)
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block["row"]]))
                trees = pa.array([_packed([MetricTree.build(part) for part in cut])], pa.binary())
                yield pa.RecordBatch.from_arrays([rows, trees], ["rows", "trees"])

    kind = T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("trees", T.BinaryType())])
    row = F.struct(*[vectors[name] for name in others.names])
    return vectors.select(row.alias("row"), vectors[vector].alias("vector")).mapInArrow(build, kind)


def _totals(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Sums and numbers of the points of every entry of every part, over all blocks."""

    def add(batches):
        out = None
        for batch in batches:
            for data in batch["trees"].to_pylist():
                found = np.stack([tree.totals(book) for tree, book in zip(_unpacked(data), books, strict=True)])
                out = found if out is None else out + found
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["cell", "total"])

    # As many rows as the codebooks have numbers, however many vectors there are.
    sums = blocks.select("trees").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(len(books) * books.shape[1] * (books.shape[2] + 1), np.int64)
    for cell, total in sums.collect():
        out[cell] = total
    return out.reshape(len(books), books.shape[1], -1)


def compress(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vector`` holds whole numbers whose squared distances fit in a long; a row with a null in
    place of a vector is left out, and short vectors are filled up with zeros. ``entries`` (256
    at most) start as the vectors with the smallest keys, of repeated keys the smallest
    vector; with fewer keys there are fewer entries. Each round assigns every part to its
    nearest entry, the lower of equally near ones, and moves entries to the means of their
    parts, rounded down; entries without parts stay.

    Returns the other columns with ``code``, a byte for each part, and ``error``, the squared distance
    between a vector and its code, which replace columns of those names; and the codebooks
    by part, entry and place within the part. Repeated rows are each returned.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.drop(*{"code", "error"} - {key, vector}).where(F.col(vector).isNotNull())
    length = -(-max(1, width(vectors, vector)) // parts) * parts
    keys = vectors.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(entries)
    last = keys.agg(F.max(key)).first()[0]
    first = vectors.where(F.col(key) <= F.lit(last)).groupBy(key).agg(F.min(vector).alias("first")).orderBy(key).collect()
    start = matrix(pa.array([row["first"] for row in first], pa.list_(pa.int64())), length)
    books = np.stack(np.split(start, parts, axis=1))
    blocks = _with_trees(vectors, vector, parts, length).checkpoint()
    for _ in range(rounds if len(first) else 0):
        totals = _totals(blocks, books)
        numbers = totals[:, :, -1:]
        books = np.where(numbers > 0, totals[:, :, :-1] // np.maximum(numbers, 1), books)

    def assign(batches):
        for batch in batches:
            for rows, data in zip(batch["rows"], batch["trees"].to_pylist(), strict=True):
                codes, errors = zip(*(tree.codes(book) for tree, book in zip(_unpacked(data), books, strict=True)), strict=True)
                code = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(code, pa.binary()), pa.array(sum(errors))], ["row", "code", "error"])

    row = blocks.schema["rows"].dataType.elementType
    kind = T.StructType([T.StructField("row", row), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(assign, kind).select("row.*", "code", "error"), books


def compressed_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings on a scale of 1/256 as codes of 16 parts, with the error of each and of its label."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]).where(is_finite("embedding"))
    codes, books = compress(rows.withColumn("embedding", on_grid("embedding", 256)), "vec_id", "embedding")
    codes = codes.checkpoint()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = join_measured(codes, labels, codes["label"].eqNullSafe(labels["of"]), "inner")
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
