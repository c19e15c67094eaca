"""Find documents that hold passages of test items, by winnowed fingerprints.

Both sides are cut into words. Of every few runs of ``GRAM`` words in a row, the one
with the lowest hash becomes a fingerprint, so any passage of ``WINDOW`` words or more that a
document shares with an item gives both a common fingerprint. The fingerprints are joined,
and each hit is extended to all windows of ``WINDOW`` words around it, which must equal one of
the item's. Items shorter than a window are one window each, which may hold no fingerprint;
they are looked for at every place.

Nothing that grows with the tables is broadcast unchecked: what documents are first held
against is a bitmap of fixed size, which lets all true hits through and few others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.texts import utf8, word_hashes
from podium.operators.joins import join_measured
from podium.session import ensure_checkpoint_dir, run_dir
from podium.sources.tables import read_table

# Words of a window, and of a fingerprint.
WINDOW = 10
GRAM = 5
# Bits of each bitmap of digests: 4 MB.
BITMAP_BITS = 2**25
# Stands for fingerprints where other runs of words go by their length.
PRINTS = 0
# Text that is cut into words at a time.
LOT_BYTES = 2 * 1024 * 1024

# Letters and digits stay, A-Z as a-z, as do all characters beyond ASCII; others part words.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def run_digests(words: np.ndarray, length: int) -> np.ndarray:
    """A digest of every run of so many word hashes, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = (out ^ (out >> _HALF)) * _ODD + words[i : i + n]
    return (out ^ (out >> _HALF)) * _ODD


def winnow(digests: np.ndarray, window: int) -> np.ndarray:
    """Places of the digests that are the lowest among some ``window`` in a row (or among all, if fewer)."""
    window = min(window, len(digests))
    if not window:
        return np.empty(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(digests, window).min(axis=1)
    around = np.concatenate([np.zeros(window - 1, np.uint64), lowest, np.zeros(window - 1, np.uint64)])
    return np.flatnonzero(digests == np.lib.stride_tricks.sliding_window_view(around, window).max(axis=1))


def _lots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of some texts in a row, and how many words each text has."""
    sizes, words, held = [], [], 0
    for text in utf8(column):
        own = text.translate(_LETTERS).split()
        sizes.append(len(own))
        words += own
        held += len(text)
        if held > LOT_BYTES:
            yield word_hashes(words), np.array(sizes, np.int64)
            sizes, words, held = [], [], 0
    if sizes:
        yield word_hashes(words), np.array(sizes, np.int64)


def item_windows(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item``, ``length`` in words and ``digest`` of each different window, and the fingerprints ``prints`` in it."""

    def cut(batches):
        for batch in batches:
            rows = []
            for key, own in zip(batch["item"].to_pylist(), utf8(batch["text"]), strict=True):
                words = word_hashes(own.translate(_LETTERS).split())
                length = min(WINDOW, len(words))
                if length:
                    grams = run_digests(words, GRAM) if length == WINDOW else np.empty(0, np.uint64)
                    for place, digest in enumerate(run_digests(words, length).view(np.int64).tolist()):
                        inside = grams[place : place + WINDOW - GRAM + 1]
                        prints = [] if length < WINDOW else [int(inside.min().view(np.int64))]
                        rows.append({"item": key, "length": length, "digest": digest, "prints": prints})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.string()), ("length", pa.int32()), ("digest", pa.int64()), ("prints", pa.list_(pa.int64()))]))

    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item IS NOT NULL")
    return rows.mapInArrow(cut, "item string, length int, digest long, prints array<long>").distinct()


def _bitmaps(digests: DataFrame) -> dict[int, np.ndarray]:
    """For each ``length`` (or ``PRINTS``), a bitmap of its digests; its size is fixed, so it may go to every task."""
    at = F.pmod("digest", F.lit(BITMAP_BITS)) + 1  # buckets and their bits are counted from 1
    parts = digests.select("length", at.alias("at")).groupBy("length", F.expr("bitmap_bucket_number(at)").alias("bucket"))
    out: dict[int, np.ndarray] = {}
    for length, bucket, bits in parts.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))")).toLocalIterator():
        whole = out.setdefault(length, np.zeros(BITMAP_BITS // 8, np.uint8))
        whole[(bucket - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _may_hold(bitmap: np.ndarray, digests: np.ndarray) -> np.ndarray:
    at = digests & np.uint64(BITMAP_BITS - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def document_hits(docs: DataFrame, text: str, bitmaps: dict[int, np.ndarray]) -> DataFrame:
    """All columns of ``docs`` but the text as ``row``, with ``n_words`` and ``hits``.

    A hit is a fingerprint that may be an item's, with the ``start`` of the first window around it and
    the digests of these windows; or, without a fingerprint, a short run that may be an item.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)
    hit = pa.struct([("print", pa.int64()), ("length", pa.int32()), ("start", pa.int64()), ("windows", pa.list_(pa.int64()))])

    def search(words: np.ndarray, sizes: np.ndarray) -> list[list[dict]]:
        ends = np.cumsum(sizes)
        found: list[list[dict]] = [[] for _ in sizes]

        def document(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
            """The text that each run of words starts in, and whether it ends there too."""
            own = np.searchsorted(ends, places, side="right")
            return own, places + length <= ends[own]

        for length, bitmap in shared.value.items():
            if length == PRINTS:
                grams = run_digests(words, GRAM)
                places = winnow(grams, WINDOW - GRAM + 1)
                places = places[_may_hold(bitmap, grams[places])]
                windows = run_digests(words, WINDOW).view(np.int64) if len(places) else None
                own, whole = document(places, GRAM)
                for place, i in zip(places[whole].tolist(), own[whole].tolist(), strict=True):
                    first = max(place - WINDOW + GRAM, int(ends[i] - sizes[i]))
                    around = windows[first : min(place, int(ends[i]) - WINDOW) + 1].tolist()
                    if around:
                        found[i].append({"print": int(grams[place].view(np.int64)), "length": WINDOW, "start": first - int(ends[i] - sizes[i]), "windows": around})
            else:
                runs = run_digests(words, length)
                places = np.flatnonzero(_may_hold(bitmap, runs))
                own, whole = document(places, length)
                for place, i in zip(places[whole].tolist(), own[whole].tolist(), strict=True):
                    found[i].append({"print": None, "length": length, "start": place - int(ends[i] - sizes[i]), "windows": [int(runs[place].view(np.int64))]})
        return found

    def cut(batches):
        for batch in batches:
            start = 0
            for words, sizes in _lots(batch["text"]):
                hits = pa.array(search(words, sizes), pa.list_(hit))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(start, len(sizes)), pa.array(sizes), hits], ["row", "n_words", "hits"])
                start += len(sizes)

    row = F.struct(*[docs[name] for name in docs.columns if name != text]).alias("row")
    rows = docs.select(row, docs[text].alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row {kind}, n_words long, hits array<struct<print: long, length: int, start: long, windows: array<long>>>")


def find_items(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Which words of each document lie in a passage of ``WINDOW`` words that an item holds too.

    Words are runs of letters, digits and characters beyond ASCII, without regard to the case of A-Z. An
    item of fewer words counts when it stands in the document as a whole. Every row of ``docs`` is
    returned, with its columns but the text, ``n_words``, ``n_hit``, ``n_items`` (items with a
    passage in it) and ``items_sha256``, the SHA-256 of their sorted ids with commas between.
    Null and empty texts have no words, and items without an id or words are never found. Items
    that repeat an id are one item; repeated documents are judged one by one. Columns of ``docs``
    named like the result's are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "decontamination")
    item_windows(items, item, text).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    prints = windows.select(F.explode("prints").alias("print")).distinct()
    kinds = prints.select(F.lit(PRINTS).alias("length"), F.col("print").alias("digest"))
    kinds = kinds.unionByName(windows.where(F.col("length") < WINDOW).select("length", "digest").distinct())

    new = ("n_words", "n_hit", "n_items", "items_sha256")
    found = document_hits(docs.drop(*(name for name in new if name != text)), text, _bitmaps(kinds))
    found.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    judged = spark.read.parquet(f"{folder}/documents")

    # Windows that the same items hold are one to the documents: ``held`` stands for these items.
    holders = windows.groupBy("length", "digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    holders = holders.withColumn("held", F.sha2(F.to_json("items"), 256)).checkpoint()
    hits = judged.select("at", F.explode("hits").alias("hit")).select("at", "hit.*")
    sure = join_measured(hits, prints.checkpoint(), "print", "left_semi").unionByName(hits.where("print IS NULL").select("print", "at", "length", "start", "windows"))
    around = sure.select("at", "length", "start", F.posexplode("windows").alias("shift", "digest"))
    around = around.select("at", "length", "digest", (F.col("start") + F.col("shift")).alias("start")).distinct()
    passages = join_measured(around, holders.select("length", "digest", "held"), ["length", "digest"], "inner").select("at", "start", "length", "held")

    before = F.max(F.col("start") + F.col("length")).over(Window.partitionBy("at").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    own = F.col("start") + F.col("length") - F.greatest("start", F.coalesce(before, F.lit(0)))
    passages = passages.withColumn("new", F.greatest(own, F.lit(0)))
    found = passages.groupBy("at").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("held")).alias("held")).checkpoint()

    # Documents with the same items share one list of them.
    lists = found.select("held").distinct()
    members = holders.select("held", "items").dropDuplicates(["held"]).checkpoint()
    lists = join_measured(lists.select(F.col("held").alias("all"), F.explode("held").alias("held")), members, "held", "inner")
    lists = lists.select("all", F.explode("items").alias("item")).groupBy("all").agg(F.sort_array(F.collect_set("item")).alias("items"))
    lists = lists.select(F.col("all").alias("held"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    found = join_measured(found, lists.checkpoint(), "held", "inner").drop("held").checkpoint()
    out = join_measured(judged.select("at", "row", "n_words"), found, "at")
    none = {"n_hit": F.lit(0).cast("long"), "n_items": F.lit(0).cast("long"), "items_sha256": F.sha2(F.lit(""), 256)}
    return out.select("row.*", "n_words", *(F.coalesce(name, value).alias(name) for name, value in none.items()))


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark too, and in how many of its items."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = find_items(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return found.withColumn("contaminated", F.col("n_hit") > 0)
