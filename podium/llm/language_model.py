"""Score texts with a language model of three words, as a weighted automaton with failure arcs.

The automaton has a state for each pair of words seen in training, one for each word and an
empty one. A word that followed a state in training is an arc and carries its smoothed
log-probability. Any other word is reached over failure arcs: each leads to the state of one
word less and carries the backoff weight, until an arc fits or the word's own probability is left.

Backoff weights are learnt from the training texts: how often a context that was seen so many
times is followed by something new.

The model of a large corpus fits no single machine, so no task holds it. Documents are
dealt into blocks of bounded size. Each block asks for the counts of the n-grams in it:
its keys go, sorted and with the counts of its own training documents, to the tasks
that add up a range of keys over all blocks, and come back with the totals. Every block
then builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from podium.llm.texts import in_fold, utf8, word_hashes
from podium.sources.tables import read_table

# Text held by one task at a time.
BLOCK_BYTES = 4 * 1024 * 1024
# Keys of so many blocks' worth of text are added up together.
RANGE_BLOCKS = 4
# Blocks that one task works through, one after the other, in a large corpus.
TASK_BLOCKS = 16
# Keys of pairs and triples have so many bits more than it takes to number them all. The more
# of them there are, the longer the keys, so that always fewer than one in 8,000 unseen ones is taken for another.
SPARE_BITS = 13
END = np.uint64(xxh64_intdigest(b" "))  # no word holds white space
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


class Backoff(NamedTuple):
    """After a context seen ``c`` times, something new follows with probability ``first * c ** -decay``."""

    first: float
    decay: float

    def of(self, seen: np.ndarray) -> np.ndarray:
        """The weight of the failure arc that leaves each state; a state never seen is no state and costs nothing."""
        return np.where(seen > 0, np.minimum(self.first * np.maximum(seen, 1.0) ** -self.decay, 0.99), 1.0)


class Training(NamedTuple):
    """What is known of all texts to learn from: tokens, different words, and backoff after one and two words."""

    tokens: int
    words: int
    after_word: Backoff
    after_pair: Backoff


def fit_backoff(new: dict[int, int], tokens: dict[int, int]) -> Backoff:
    """A power law through the shares of new successors, given by the binary logarithm of how often contexts were seen."""
    if not tokens:
        return Backoff(0.5, 0.0)
    sizes = sorted(tokens)
    weights = np.array([tokens[i] for i in sizes], float)
    x = np.array(sizes) + 0.5
    y = np.log2([(new.get(i, 0) + 0.5) / (tokens[i] + 1) for i in sizes])
    middle, level = np.average(x, weights=weights), np.average(y, weights=weights)
    spread = np.average((x - middle) ** 2, weights=weights)
    decay = max(0.0, -np.average((x - middle) * (y - level), weights=weights) / spread) if spread else 0.0
    return Backoff(float(2 ** (level + decay * middle)), float(decay))


def successor_tallies(contexts: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens whose context and successor met only here, and all tokens, by how often their context occurs elsewhere.

    Each token is judged as if the rest had been seen before it. ``contexts`` are numbers from 0, ``follows`` is one
    number for each different pair of context and successor. Place ``i`` stands for 2**i to 2**(i+1) - 1 occurrences.
    """
    elsewhere = np.bincount(contexts)[contexts] - 1
    alone = np.bincount(follows)[follows] == 1
    size = np.frexp(elsewhere)[1] - 1
    return np.bincount(size[alone & (size >= 0)]), np.bincount(size[size >= 0])


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, and how many each text has."""
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(text) + 1 for text in words], np.int64)
    ends = np.cumsum(sizes)
    tokens = np.full(ends[-1] if len(ends) else 0, END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[ends - 1] = False
    tokens[inside] = word_hashes([word for text in words for word in text])
    return tokens, sizes


def _joined(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    hashes = (before ^ (before >> _HALF)) * _ODD + tokens
    return (hashes ^ (hashes >> _HALF)) * _ODD


class Block:
    """The n-grams of some texts: ``words`` and ``grams`` (pairs and triples) in order, and where each token's are in them."""

    def __init__(self, texts: list[bytes], bits: int):
        tokens, self.sizes = _tokens(texts)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # A text starts in the state of an end. No pair of words leads there, so its first token has no triple.
        self.inner = np.ones(len(tokens), bool)
        self.inner[self.starts] = False
        pairs = _joined(np.roll(tokens, 1), tokens)
        triples = np.where(self.inner, _joined(np.roll(pairs, 1), tokens), pairs)
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        cut = np.uint64(64 - bits)
        self.grams, places = np.unique(np.concatenate([pairs, triples]) >> cut << cut, return_inverse=True)
        self.pair_at, self.triple_at = places[: len(tokens)], places[len(tokens) :]

    def counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair or triple occurs in the texts to learn from."""
        learnt = np.repeat(learn, self.sizes)
        grams = np.concatenate([self.pair_at[learnt], self.triple_at[learnt & self.inner]])
        return np.bincount(self.word_at[learnt], minlength=len(self.words)), np.bincount(grams, minlength=len(self.grams))


class Automaton:
    """The arcs that a block's texts can take, with their weights in log10."""

    def __init__(self, block: Block, words: np.ndarray, grams: np.ndarray, training: Training):
        """``words`` and ``grams`` are the counts of the block's own in all training texts."""
        self.starts = block.starts
        seen, pairs = words[block.word_at], grams[block.pair_at]
        triples = np.where(block.inner, grams[block.triple_at], 0)
        self.known = seen > 0
        own = (seen + 0.5) / (training.tokens + 0.5 * (training.words + 1))
        self.word_weights = np.log10(own)
        after_word, self.word_arcs, self.word_failures = self._arcs(np.roll(seen, 1), pairs, training.after_word, own)
        before = np.where(block.inner, np.roll(pairs, 1), 0)
        after_pair, self.pair_arcs, self.pair_failures = self._arcs(before, triples, training.after_pair, after_word)
        self.after_word, self.after_pair = np.log10(after_word), np.log10(after_pair)

    @staticmethod
    def _arcs(states: np.ndarray, together: np.ndarray, backoff: Backoff, shorter: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probability of each token after its state, whether an arc holds it, and the weight of the state's failure arc."""
        back = backoff.of(states)
        together = np.minimum(together, states)
        return (1 - back) * together / np.maximum(states, 1) + back * shorter, together > 0, np.log10(back)

    def walk(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text, its known tokens, the sum of its words' own weights, and that of the arcs taken.

        The state after a token is the last pair, or the token's own if that pair is no state. So a walk from left
        to right reads, for each token, the arc that leaves this state, or else follows failure arcs until one fits.
        """
        from_word = np.where(self.word_arcs, self.after_word, self.word_failures + self.word_weights)
        steps = np.where(self.pair_arcs, self.after_pair, self.pair_failures + from_word)
        return tuple(np.add.reduceat(x, self.starts) for x in (self.known.astype(np.int64), self.word_weights, steps))


def _ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each run of sorted keys that go to the same task, and where runs start."""
    return np.unique(((keys >> _HALF) * np.uint64(ranges) >> _HALF).astype(np.int64), return_index=True)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, all first bytes before all second ones, so that their many zeros compress."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel().cumsum()


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return zstandard.compress(counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1)


def _widen(parts: list[bytes], sizes: list[int]) -> np.ndarray:
    """All counts of some narrow parts, given how many each holds."""
    plain = map(zstandard.decompress, parts)
    return np.concatenate([np.frombuffer(x, f"u{len(x) // n}") for x, n in zip(plain, sizes, strict=True)]).astype(np.int64)


def _summed(asked: pa.Table) -> pa.Table:
    """Answer every block's keys with their counts over all blocks."""
    keys = [_unpacked(x) for x in asked["keys"].to_pylist()]
    sizes = [len(x) for x in keys]
    counts = _widen(asked["counts"].to_pylist(), sizes)
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts).astype(np.int64)[places]
    parts = pa.array([_narrow(x) for x in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table({"block": asked["block"], "range": asked["range"], "totals": parts})


def training_statistics(docs: DataFrame) -> Training:
    """Size and backoff weights of the rows to ``learn`` from, ends of texts included.

    New successors are counted within each batch of rows that a task reads, and added up over all.
    """

    def tally(batches):
        for batch in batches:
            tokens, sizes = _tokens(utf8(batch["text"]))
            words, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            n, first = len(words), np.cumsum(sizes) - sizes
            parts = [(0, words.view(np.int64), counts)]
            if len(tokens):
                _, pairs = np.unique(np.roll(at, 1) * n + at, return_inverse=True)
                inner = np.ones(len(tokens), bool)
                inner[first] = False
                before = np.roll(pairs, 1)[inner]
                _, triples = np.unique(before * n + at[inner], return_inverse=True)
                found = [*successor_tallies(np.roll(at, 1), pairs), *successor_tallies(before, triples)]
                parts += [(kind, np.arange(len(x)), x) for kind, x in enumerate(found, 1)]
            columns = [np.concatenate([np.full(len(x), kind, np.int32) for kind, x, _ in parts])]
            columns += [np.concatenate([part[i] for part in parts]).astype(np.int64) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["kind", "key", "n"])

    rows = docs.where("learn").select("text").mapInArrow(tally, "kind int, key long, n long")
    sums = rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))
    is_word = F.col("kind") == 0
    # At most 64 sizes of each of the four kinds that aren't words.
    tallies = F.collect_list(F.when(~is_word, F.struct("kind", "key", "n")))
    found = sums.agg(F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)), F.count_if(is_word), tallies).first()
    kinds = [{row["key"]: row["n"] for row in found[2] if row["kind"] == kind} for kind in range(1, 5)]
    return Training(found[0], found[1], fit_backoff(*kinds[:2]), fit_backoff(*kinds[2:]))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model of those that ``learn`` marks.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (the words' own probabilities) and ``score`` (the model's),
    both log10 of the whole text. A-Z are lower-cased. Null and blank texts are one end.
    Repeated rows are scored each. Without training texts all words are equally likely. Other
    columns are ignored; an empty table gives an empty one.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = training_statistics(rows)
    bits = min(64, (2 * training.tokens).bit_length() + SPARE_BITS)
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count(F.lit(1))).first()[0]
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    ranges = math.ceil(blocks / RANGE_BLOCKS)
    tasks = max(blocks // TASK_BLOCKS, min(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    id_type = docs.select(key).schema[0].dataType.simpleString()

    def runs(found: Block) -> list[tuple[int, int, int, int]]:
        """Keys that go to the same task: 0 for words or 1 for grams, number of their range, first key and end."""
        spans = []
        for kind, keys in enumerate((found.words, found.grams)):
            numbers, starts = _ranges(keys, ranges)
            ends = np.append(starts[1:], len(keys))
            spans += zip([kind] * len(numbers), (numbers + kind * ranges).tolist(), starts.tolist(), ends.tolist(), strict=True)
        return spans

    def ask(block: pa.Table) -> pa.Table:
        found = Block(utf8(block["text"].combine_chunks()), bits)
        keys, counts = (found.words, found.grams), found.counts(np.asarray(block["learn"]))
        spans = runs(found)
        return pa.table(
            {
                "block": pa.array(np.full(len(spans), block["block"][0].as_py())),
                "range": pa.array([number for _, number, _, _ in spans], pa.int64()),
                "keys": pa.array([_packed(keys[kind][a:b]) for kind, _, a, b in spans], pa.binary()),
                "counts": pa.array([_narrow(counts[kind][a:b]) for kind, _, a, b in spans], pa.binary()),
            }
        )

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = Block(utf8(block["text"].combine_chunks()), bits)
        totals = _widen(answers.sort_by("range")["totals"].to_pylist(), [b - a for _, _, a, b in runs(found)])
        known, base, model = Automaton(found, *np.split(totals, [len(found.words)]), training).walk()
        columns = [found.sizes, known, np.full(len(known), training.tokens), base, model]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table({"id": block["id"], **dict(zip(names, map(pa.array, columns), strict=True))})

    rows = rows.repartition(tasks, "block")
    asked = rows.groupBy("block").applyInArrow(ask, "block long, range long, keys binary, counts binary")
    answers = asked.repartition(tasks, "range").groupBy("range").applyInArrow(_summed, "block long, range long, totals binary").repartition(tasks, "block")
    kind = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, kind)
    return scored.withColumnRenamed("id", key)


def text_probabilities_job(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, by a model of four fifths of the documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
