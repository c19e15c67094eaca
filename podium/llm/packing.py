"""Pack tokenized documents into as few training sequences as possible.

The plan works on how many pieces there are of each length, not on documents: lengths are
placed from long to short, each into the fullest sequences with room for it, and
sequences filled alike are planned together. The plan's size depends on the sequence
length only. Pieces then take their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's tokenizer parts a text before it joins bytes to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in a row that SPLIT can't take: it steps back over every character, up to a limit.
LONG_GAP = 100_000
# Pieces of one length that are ranked together in one task.
RANKED_ROWS = 4096


class Tokenizer:
    """Token ids of whole texts of any length."""

    def __init__(self, ranks: bytes, long_gap: int = LONG_GAP):
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        end = {END_OF_TEXT: len(tokens)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=end)
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=tokens, special_tokens={})
        self.long_gap = regex.compile(rf"\p{{White_Space}}{{{long_gap},}}")

    def ids(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for gap in self.long_gap.finditer(text):
            end = gap.end()
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1  # the last one goes with the word after it
            parts += [self._words(text[start : gap.start()]), self.gaps.encode_to_numpy(text[gap.start() : end])]
            start = end
        return np.concatenate([*parts, self._words(text[start:])])

    def _words(self, text: str) -> np.ndarray:
        return self.words.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of ``size`` if longer.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, not the tokens. The
    first piece of a cut document takes what doesn't fill a whole one.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches):
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(tokenizer.ids(text or ""), END_ID).astype("<u4")
                start, end = 0, len(ids) % size or size
                for piece in range(-(-len(ids) // size)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end = end, end + size
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts`` pieces of each length.

    Returns rows of length, first rank, end of ranks, first sequence, pieces in each
    sequence, and the place of the first of these: piece ``r`` of a length goes to sequence
    ``first + (r - rank) // each``, at ``place + (r - rank) % each * length``.
    """
    plan, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence and number of them
    sizes: list[int] = []  # the keys of room in order

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                bisect.insort(sizes, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                free, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            each = free // length
            full, rest = min(n, left // each), 0
            if full:
                plan.append((length, rank, rank + full * each, first, each, size - free))
                put(free - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if left and full < n:  # fewer than fill one more sequence
                rest = left
                plan.append((length, rank, rank + rest, first + full, rest, size - free))
                put(free - rest * length, first + full, 1)
                rank, left = rank + rest, 0
            put(free, first + full + bool(rest), n - full - bool(rest))
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in it; offsets leave no gap.

    ``pieces`` is stored or checkpointed and has a ``length`` from 1 to ``size``; its other
    columns order pieces of equal length and pass through. Pieces equal in all columns
    take a place each. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    kind = "planned long, from_rank long, end_rank long, first_sequence long, each long, place long"
    plan = spark.createDataFrame(plan_packing(counts, size), kind)
    # Ranks in two steps, so that a very common length is not ranked in one task.
    parts = max(1, sum(counts.values()) // RANKED_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)))
    before = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = dealt.withColumn("rank", F.row_number().over(own) - 1).join(before, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    fits = (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("end_rank"))
    placed = ranked.join(F.broadcast(plan), fits).withColumn("nth", F.col("rank") - F.col("from_rank"))
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(F.col("nth") / F.col("each"))).alias("sequence_id"),
        (F.col("place") + F.col("nth") % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document stands in the training sequences.

    A null text is empty: its document is one end token. Repeated rows are packed each.
    Columns other than ``doc_id`` and ``text`` are ignored. ``vocabulary`` is a file of token
    ranks; the default is ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(token_pieces(docs, vocabulary, size).checkpoint(), size)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The layout of all documents in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
