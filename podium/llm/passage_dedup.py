"""Find passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text word by word and sees its last two. A chunk ends after a word
where that hash is the lowest among some words in a row, so the same passage is cut alike
wherever it stands, text inserted before it moves no later cut, and no chunk is long. What counts
are words, so their length and the white space between them make no difference.

Chunks are looked up by digest, short ones with those after them. What occurred before, in the order of
document and place, is a copy. Copies in a row are one passage, also if their chunks first occurred in
different documents, and go on to both sides as far as the words equal the earlier ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.texts import WHITE_SPACE, WORD, utf8, word_hashes
from podium.sources.tables import read_table

# A copy is a repeated passage from this many words on.
MIN_WORDS = 25
# Of so many words in a row, a chunk ends after one at least.
WINDOW = 7
# Chunks are looked up from here on to the first cut that leaves this many words. Any passage of MIN_WORDS
# holds such a run that is cut alike in both documents: it begins within WINDOW words, is at most
# SEED_WORDS + WINDOW - 1 long, and the cuts up to WINDOW words before the end don't depend on what follows.
SEED_WORDS = 5
# Words compared before the first copied run of chunks, and from where the last begins. Within WINDOW words of either
# end of a passage cuts may differ, so its first copied run begins up to two windows after its start, and its last
# up to three windows and a seed before its end.
BEFORE, AFTER = (rf"^\s*+(?:\S++\s*+){{0,{n}}}+" for n in (2 * WINDOW + 1, SEED_WORDS + 3 * WINDOW + 1))

_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_HALF = np.uint64(32)
_ODD = 0x9E3779B97F4A7C15
_LOW = 2**32 - 1


def gear_hashes(words: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = (h << 32) + gear[word]`` in 64 bits, after each word; a word's own hash is its gear."""
    hashes = words.copy()
    hashes[1:] += words[:-1] << _HALF
    return hashes


def chunk_ends(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """After how many words chunks end: where the rolling hash is the lowest of a window, and at the end."""
    hashes = gear_hashes(words)[1:-1]  # the first depends on where the text begins
    cuts = np.empty(0, np.int64)
    if len(hashes) >= window:
        lowest = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
        cuts = np.unique(lowest + np.arange(len(lowest))) + 2
    return np.append(cuts, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod()


def run_digests(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A digest of the words of each run, from differences of one sum over all words."""
    sums = np.concatenate([np.zeros(1, np.uint64), (words * _powers(_ODD, len(words))[:-1]).cumsum()])
    digests = (sums[ends] - sums[starts]) * _powers(pow(_ODD, -1, 2**64), len(words))[starts]
    return (digests ^ (digests >> _HALF)) * np.uint64(_ODD) + (ends - starts).astype(np.uint64)


def _seeds(text: bytes) -> tuple[np.ndarray, ...]:
    """Of each run of chunks to look up: its digest, and its place and length in bytes, in 32 bits each."""
    words = word_hashes(text.split())
    if not len(words):
        return (np.empty(0, np.int64),) * 2
    space = np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]])
    begins, closes = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    ends = chunk_ends(words)
    starts = np.concatenate([[0], ends[:-1]])
    last = np.searchsorted(ends, starts + min(SEED_WORDS, len(words)))
    starts, last = starts[last < len(ends)], ends[last[last < len(ends)]]
    at = begins[starts]
    return run_digests(words, starts, last).view(np.int64), at << 32 | closes[last - 1] - at



PLACE = "struct<doc_id: bigint, span: bigint>"


def document_seeds(docs: DataFrame) -> DataFrame:
    """Runs of chunks by ``digest``, each once for a batch of documents.

    ``doc_id`` and ``span`` (start and length in bytes) are those of its first place in the batch, ``more`` has the
    others. So a run that very many documents share is shuffled in few rows.
    """
    names = ["digest", "doc_id", "span"]

    def cut(batches):
        for batch in batches:
            parts = [[np.empty(0, np.int64)] for _ in names]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                digest, span = _seeds(text)
                for part, column in zip(parts, (digest, np.full(len(digest), doc_id), span), strict=True):
                    part.append(column)
            columns = [np.concatenate(part) for part in parts]
            order = np.argsort(columns[0])
            same = columns[0][order][1:] == columns[0][order][:-1]
            repeated = np.append(same, False) | np.insert(same, 0, False) if len(order) else np.empty(0, bool)
            several = order[repeated]
            several = several[np.lexsort([columns[i][several] for i in (2, 1, 0)])]
            digests = columns[0][several]
            first = np.append(True, digests[1:] != digests[:-1])[: len(digests)]
            alone, heads = order[~repeated], several[first]
            others = pa.StructArray.from_arrays([pa.array(column[several[~first]]) for column in columns[1:]], names[1:])
            sizes = np.diff(np.append(np.flatnonzero(first), len(several))) - 1
            offsets = np.concatenate([np.zeros(len(alone) + 1, np.int64), np.cumsum(sizes)]).astype(np.int32)
            none = np.arange(len(alone) + len(heads)) < len(alone)
            more = pa.ListArray.from_arrays(pa.array(offsets), others, mask=pa.array(none))
            kept = np.concatenate([alone, heads])
            yield pa.RecordBatch.from_arrays([*(pa.array(column[kept]) for column in columns), more], [*names, "more"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, f"digest long, doc_id long, span long, more array<{PLACE}>")


def _start(span: str) -> F.Column:
    return F.shiftright(span, 32)


def _end(span: str) -> F.Column:
    return F.shiftright(span, 32) + F.col(span).bitwiseAND(_LOW)


def copied_runs(seeds: DataFrame) -> DataFrame:
    """Copied chunks in a row, as the places of the first and last seed (``head``, ``tail``) and of what they copy."""
    own = F.struct("doc_id", "span")
    source = F.first(own).over(Window.partitionBy("digest").orderBy("doc_id", "span"))
    places = F.concat(F.array(own), F.coalesce("more", F.array().cast(f"array<{PLACE}>")))
    copies = seeds.withColumn("source", source).select("source", F.explode(places).alias("own")).where("own != source")
    copies = copies.select("own.doc_id", "own.span", "source")
    in_order = Window.partitionBy("doc_id").orderBy("span")
    before = F.max(_end("span")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(_start("span") > before + 1, F.lit(True)).cast("int")
    runs = copies.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    pair = F.struct(own.alias("own"), "source")
    return runs.groupBy("doc_id", "run").agg(F.min_by(pair, "span").alias("head"), F.max_by(pair, "span").alias("tail"))


def equal_before(a: bytes, b: bytes) -> tuple[int, int]:
    """Words, and their bytes in ``a``, that end both texts."""
    x, y = a.split(), b.split()
    n = next((i for i, (v, w) in enumerate(zip(reversed(x), reversed(y), strict=False)) if v != w), min(len(x), len(y)))
    rest = a.rsplit(None, n)[:-n] if n else [a]
    return n, len(a[len(rest[0]) if rest else 0 :].lstrip())


def equal_after(a: bytes, b: bytes) -> tuple[int, int]:
    """Words, and their bytes in ``a``, that begin both texts."""
    x, y = a.split(), b.split()
    n = next((i for i, (v, w) in enumerate(zip(x, y, strict=False)) if v != w), min(len(x), len(y)))
    rest = a.split(None, n)[n:] if n else [a]
    return n, len(a[: len(a) - len(rest[0]) if rest else len(a)].rstrip())


def _extended(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Exact ends and number of words of each run: from where to where its words equal those of the earlier text."""
    ends = ("head.own", "head.source", "tail.own", "tail.source")
    asked = [F.struct(F.lit(i).alias("side"), F.col(f"{end}.doc_id").alias("d"), _start(f"{end}.span").alias("at")) for i, end in enumerate(ends)]
    kept = ["doc_id", "run", "start", "tail_start", "source_id"]
    edges = runs.select(
        "doc_id", "run", _start("head.own.span").alias("start"), _start("tail.own.span").alias("tail_start"),
        F.col("head.source.doc_id").alias("source_id"), F.explode(F.array(*asked)).alias("edge"),
    )
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("text_id"), F.col("text").cast("binary").alias("text"))
    ahead = F.substring("text", (F.col("edge.at") + 1).cast("int"), 2**31 - 1).cast("string")
    back = F.reverse(F.substring("text", 1, F.col("edge.at").cast("int")).cast("string"))
    near = F.when(F.col("edge.side") < 2, F.reverse(F.regexp_extract(back, BEFORE, 0))).otherwise(F.regexp_extract(ahead, AFTER, 0))
    within = F.substring("text", (F.col("edge.at") + 1).cast("int"), (F.col("tail_start") - F.col("edge.at")).cast("int"))
    between = F.when(F.col("edge.side") == 0, F.regexp_count(within.cast("string"), F.lit(WORD)))
    found = edges.join(texts, F.col("edge.d") == F.col("text_id")).select(*kept, F.col("edge.side").alias("side"), near.cast("binary").alias("near"), between.alias("between"))
    sides = [F.min(F.when(F.col("side") == i, F.col("near"))).alias(f"near{i}") for i in range(4)]
    found = found.groupBy(*kept).agg(F.max("between").cast("long").alias("between"), *sides)
    names = ["doc_id", "start", "end", "words", "first_doc_id"]

    def extend(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                before, size = equal_before(row["near0"], row["near1"])
                after, length = equal_after(row["near2"], row["near3"])
                rows.append((row["doc_id"], row["start"] - size, row["tail_start"] + length, before + row["between"] + after, row["source_id"]))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return found.mapInArrow(extend, ", ".join(f"{name} long" for name in names))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more that occurred before, in the same or another document.

    Returns ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text), ``words``, and ``first_doc_id``, the earlier
    document that its chunks first occurred in and that its ends are compared with. The first occurrence itself is not returned. Passages of a document may overlap if they
    come from different places; one that lies within another is left out. Null and blank texts have no passages, and rows without a
    ``doc_id`` take no part. Rows that repeat a ``doc_id`` count as one document. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    passages = _extended(copied_runs(document_seeds(docs)), docs).where(F.col("words") >= min_words)
    # From long to short among those that start together, so that what reaches no farther than an earlier one lies within it.
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    passages = passages.withColumn("covered", F.max("end").over(earlier))
    return passages.where("covered IS NULL OR end > covered").drop("covered")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that stand in an earlier document or place already."""
    return repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))
