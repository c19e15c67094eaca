"""Quality classifier: random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's vector is the sum of the index
vectors of the words beside it, over all documents, so words used alike have like vectors.
Words are hashed to a fixed number of rows, which bounds the table that goes to every
executor. A document is the mean and the spread of its words' vectors; a network with one
hidden layer, fitted on labelled documents, turns that into a score, and a temperature
fitted on labelled documents set aside makes the score a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.texts import in_fold, utf8, word_hashes
from podium.sources.tables import read_table

WORD_ROWS = 1 << 15
DIMENSIONS = 64
MARKS = 4  # entries of an index vector that are not zero
SLICES = 512
SEED = 7
# Texts whose words are held at a time.
AT_ONCE = 500
# The network is fitted on at most this many labelled documents.
MAX_LABELLED = 20_000
HIDDEN = 32
STEPS = 1_500

_random = np.random.default_rng(SEED)
_PLACES = _random.integers(0, DIMENSIONS, (WORD_ROWS, MARKS))
_SIGNS = _random.choice([-1, 1], (WORD_ROWS, MARKS))


def _some(texts: list[bytes]) -> list[list[bytes]]:
    return [texts[i : i + AT_ONCE] for i in range(0, len(texts), AT_ONCE)]


def _word_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word, and how many words each text has."""
    words = [text.split() for text in texts]
    rows = word_hashes([word for text in words for word in text]) % np.uint64(WORD_ROWS)
    return rows.astype(np.int64), np.array([len(text) for text in words], np.int64)


def context_sums(texts: list[bytes]) -> np.ndarray:
    """For each table row, the sum of the index vectors of its words' neighbours."""
    rows, sizes = _word_rows(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[1:] == text[:-1]
    left, right = rows[:-1][inside], rows[1:][inside]
    sums = np.zeros(WORD_ROWS * DIMENSIONS)
    for word, beside in ((left, right), (right, left)):
        for mark in range(MARKS):
            sums += np.bincount(word * DIMENSIONS + _PLACES[beside, mark], _SIGNS[beside, mark], len(sums))
    return sums.astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each table row, from the neighbours of its words in all documents."""

    def slices(batches):
        sums = np.zeros(WORD_ROWS * DIMENSIONS, np.int64)
        for batch in batches:
            for texts in _some(utf8(batch["text"])):
                sums += context_sums(texts)
        yield packed(enumerate(sums.reshape(SLICES, -1)))

    def added(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch["slice"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(part, np.int64)
        yield packed(sums.items())

    def packed(parts):
        rows = [(number, part.tobytes()) for number, part in parts if part.any()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["slice", "sums"]
        )

    kind = "slice int, sums binary"
    table = np.zeros((SLICES, WORD_ROWS * DIMENSIONS // SLICES))
    for row in docs.select("text").mapInArrow(slices, kind).repartition("slice").mapInArrow(added, kind).collect():
        table[row["slice"]] = np.frombuffer(row["sums"], np.int64)
    table = table.reshape(WORD_ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def document_features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, the mean's length, and the text's; zeros if empty."""
    rows, sizes = _word_rows(texts)
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    ends = np.cumsum(sizes)
    for i, (start, end) in enumerate(zip(ends - sizes, ends, strict=True)):
        if end > start:
            used = vectors[rows[start:end]]
            mean = used.mean(axis=0)
            out[i, :DIMENSIONS] = mean
            out[i, DIMENSIONS:-2] = np.sqrt(np.maximum(np.einsum("ij,ij->j", used, used) / len(used) - mean**2, 0))
            out[i, -2:] = np.linalg.norm(mean), np.log1p(len(used))
    return out


class Network:
    """Two layers: rectified hidden units, then one logit, divided by a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, aside: np.ndarray):
        """Fit on the rows not set ``aside``, and the temperature on those that are."""
        self.shift, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.temperature = 1.0
        random = np.random.default_rng(SEED)
        width = features.shape[1]
        self.layers = [
            random.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN),
            random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1),
        ]
        inputs, wanted = self._scaled(features[~aside]), labels[~aside].astype(np.float64)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in self.layers]
        for step in range(1, STEPS + 1):
            some = random.integers(0, len(inputs), min(256, len(inputs)))
            for layer, moment, slope in zip(self.layers, moments, self._slopes(inputs[some], wanted[some]), strict=True):
                moment[0] += 0.1 * (slope + 1e-4 * layer - moment[0])
                moment[1] += 0.001 * (slope**2 - moment[1])
                layer -= 0.003 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        if aside.any():
            logits, known = self._logits(features[aside]), labels[aside]
            losses = {t: np.logaddexp(0, np.where(known == 1, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 61)}
            self.temperature = min(losses, key=losses.get)

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.shift) / self.scale

    def _slopes(self, inputs: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(inputs @ w1 + b1, 0)
        error = (_sigmoid(hidden @ w2 + b2) - wanted) / len(inputs)
        back = np.outer(error, w2) * (hidden > 0)
        return [inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]

    def _logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(self._scaled(features) @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_documents(docs: DataFrame, labels: DataFrame, may_learn: Column, text: str = "text") -> DataFrame:
    """Add ``score`` to each document: how likely it is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown); ``may_learn`` says
    which of them may be used. Of more than ``MAX_LABELLED``, a fixed random choice is.
    Only the text decides a score. Null texts are empty, and empty ones get a score too.
    Repeated rows score alike, and one row of each ``doc_id`` is learnt from. Without usable
    labels of both kinds nothing can be learned, and every score is the share of good
    labels, or 0.5 without any.
    Other columns pass through; one named ``score`` is replaced.
    """
    texts = docs.select("doc_id", F.col(text).alias("text"))
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(texts))

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        found = [row for texts in _some(utf8(column)) for row in document_features(texts, vectors.value)]
        return pa.array(found, pa.list_(pa.float32()))

    usable = labels.where(may_learn & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELLED)
    known = texts.join(F.broadcast(chosen), "doc_id")
    known = known.select("doc_id", "quality", features("text").alias("x"))
    # However many rows repeat a document, the driver gets one.
    known = known.groupBy("doc_id", "quality").agg(F.min("x").alias("x"))
    known = known.withColumn("aside", in_fold(F.col("doc_id"), 5, 0)).toArrow()
    known = known.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    quality = np.asarray(known["quality"])
    aside = np.asarray(known["aside"])
    if len(set(quality[~aside].tolist())) < 2:
        return docs.withColumn("score", F.lit(float(quality.mean()) if len(quality) else 0.5))
    inputs = np.array(known["x"].combine_chunks().flatten()).reshape(len(quality), -1).astype(np.float64)
    network = Network(inputs, quality, aside)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [network.scores(document_features(texts, vectors.value)) for texts in _some(utf8(column))]
        return pa.array(np.concatenate([np.empty(0), *found]), pa.float64())

    return docs.withColumn("score", score.asNondeterministic()(text))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from two thirds of the labelled ones; the rest measure accuracy."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = in_fold(F.col("doc_id"), 3, 1)
    scored = score_documents(docs, read_table(spark, root, "labels", ["doc_id", "quality"]), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
