"""Find near-duplicate documents by SimHash fingerprints and a covering code.

Two 64-bit fingerprints that differ in at most ``t`` bits differ in at most ``t // 2`` bits
in one of their halves. In each half, 31 bits are covered by the codewords of the Hamming
code of that length: every value lies within one bit of exactly one codeword, its home
anchor. A fingerprint is copied to every anchor within ``1 + t // 2`` bits (16 of the
2**26, for ``t`` of 2 or 3), so the home anchor of one fingerprint also holds every
fingerprint near it. Fingerprints are compared only at these anchors, each different one
once however many documents share it.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from podium.llm.components import connected_components
from podium.llm.texts import utf8
from podium.operators.joins import join_measured, shuffled_join
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CODE_BITS = 31
LOW_HALF = 0xFFFFFFFF


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x, shingle_words) for x in utf8(texts)], pa.int64())

    return of.asNondeterministic()(text)


def _flips(reach: int) -> list[list[int]]:
    """By syndrome, the bits to flip in a value to reach each codeword within ``reach`` bits."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), n):
            syndrome = 0
            for place in places:
                syndrome ^= place
            flips[syndrome].append(sum(1 << (place - 1) for place in places))
    return flips


def _anchors(half: Column, reach: int) -> Column:
    """The codewords within ``reach`` bits of the lower 31 bits of ``half``."""
    value = half.bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    syndrome = F.lit(0)
    for bit in range(5):
        checked = sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> bit & 1)
        syndrome = syndrome + (F.bit_count(value.bitwiseAND(F.lit(checked))) % 2) * (1 << bit)
    table = "array(" + ",".join("array(" + ",".join(f"{x}L" for x in row) + ")" for row in _flips(reach)) + ")"
    return F.transform(F.element_at(F.expr(table), (syndrome + 1).cast("int")), lambda x: value.bitwiseXOR(x))


def _at_anchors(prints: DataFrame, reach: int, name: str) -> DataFrame:
    halves = (F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(LOW_HALF)))
    upper, lower = (_anchors(half, reach) for half in halves)
    places = F.concat(F.transform(upper, lambda a: a * 2), F.transform(lower, lambda a: a * 2 + 1))
    return prints.select(F.explode(places).alias("anchor"), F.struct("fingerprint", "first_id").alias(name))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``first_id`` of any two different fingerprints within ``max_bits``, each pair once.

    ``prints`` has ``fingerprint``, every value once, and ``first_id``.
    """
    near = max_bits // 2
    homes, reached = _at_anchors(prints, 1, "a"), _at_anchors(prints, 1 + near, "b")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    apart = a.bitwiseXOR(b)
    # A pair near in both halves meets at two anchors; it counts in the upper half.
    once = (F.col("anchor") % 2 == 0) == (F.bit_count(F.shiftrightunsigned(apart, 32)) <= near)
    pairs = shuffled_join(homes, reached, "anchor").where((a < b) & (F.bit_count(apart) <= max_bits) & once)
    return pairs.select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Per row, its key, ``fingerprint`` (long) and ``component_id``, the smallest key linked to it.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and groups
    follow links in any number of steps. Null, empty and blank texts have fingerprint zero
    and link like any other. Rows with a null key are grouped with their text's copies and
    have a null ``component_id`` where none of these has a key. Repeated rows are returned
    each. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc_id"), fingerprints(text, shingle_words).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(near_pairs(prints.where("first_id IS NOT NULL"), max_bits))
    groups = prints.join(linked, prints["first_id"] == linked["node"], "left")
    groups = groups.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(groups, "fingerprint").select(F.col("doc_id").alias(key), "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key.

    Columns stay as they were. Rows that repeat a kept key are kept with it, and rows
    without a key stay, since nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, key=key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy")).distinct().checkpoint()
    return join_measured(docs, copies, docs[key] == copies["_copy"], "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
