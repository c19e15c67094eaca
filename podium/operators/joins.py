"""Equi-joins between a fact table and a dimension, safe against hot keys.

A single key (a team placeholder athlete, a test producer) can own a large share of
the fact rows, and a plain sort-merge join sends all of them to one task. Two guards:

* ``join_dimension`` broadcasts the dimension when its measured size is small; the fact
  rows then never shuffle, so hot keys cost nothing.
* ``skew_join`` otherwise counts rows per key in one pass over the fact key column,
  and splits every key holding more than ``hot_rows`` rows into ``ceil(rows /
  hot_rows)`` pieces by a salt, replicating only that key's dimension row once per
  piece. No task receives more than about ``hot_rows`` rows of one key.

The dimension must be unique on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, HOT_KEY_ROWS
from podium.session import ensure_checkpoint_dir


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of a table's size in memory: its values as text plus 16 bytes each.

    One distributed aggregate; meant for a stored or checkpointed table, which is not
    computed again for it.
    """
    width = F.lit(0).cast("long")
    for name in df.columns:
        width = width + F.lit(16) + F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0))
    return df.agg(F.coalesce(F.sum(width), F.lit(0)).alias("n")).first()["n"]


def shuffled_join(facts: DataFrame, table: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join that shuffles both sides and broadcasts neither.

    Spark estimates rows decoded or exploded from others by the size of their source, often far
    too low, and may then send millions of them through the driver to every executor.
    """
    return facts.join(table.hint("merge"), on, how)


def join_measured(facts: DataFrame, table: DataFrame, on, how: str = "left", max_bytes: int | None = None) -> DataFrame:
    """Join a stored or checkpointed table, broadcasting it only when its measured size allows.

    ``on`` is anything ``DataFrame.join`` takes. Beyond ``max_bytes`` both sides are
    shuffled and Spark's adaptive skew join splits the partitions of hot keys.
    """
    small = measured_bytes(table) <= (BROADCAST_MAX_BYTES if max_bytes is None else max_bytes)
    return facts.join(F.broadcast(table), on, how) if small else shuffled_join(facts, table, on, how)


def hot_key_splits(facts: DataFrame, key: str, hot_rows: int | None = None) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows, with ``_pieces``, the number of pieces to cut each in.

    One aggregate over the key column (combined map-side). There are at most
    rows / ``hot_rows`` such keys, so the table is small enough to broadcast. The default
    comes from ``HOT_KEY_ROWS``.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    hot_rows = hot_rows or HOT_KEY_ROWS
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    pieces = F.ceil(F.col("_rows") / hot_rows).cast("long")
    return counts.where(F.col("_rows") > hot_rows).select(key, pieces.alias("_pieces")).checkpoint()


def skew_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    splits: DataFrame | None = None,
    hot_rows: int | None = None,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension unique on ``key``, cutting hot keys into pieces.

    ``splits`` (see ``hot_key_splits``) may be given; otherwise it is measured. The salt is a
    hash of ``salt_columns`` (default: every fact column), so it is the same on every
    recomputation of a task.
    """
    splits = hot_key_splits(facts, key, hot_rows) if splits is None else splits
    if splits.isEmpty():
        return shuffled_join(facts, dim, key, how)
    hashed = F.xxhash64(*(salt_columns or facts.columns))
    pieces = F.coalesce("_pieces", F.lit(1).cast("long"))
    salted_facts = facts.join(F.broadcast(splits), key, "left").withColumn("_salt", F.pmod(hashed, pieces)).drop("_pieces")
    salts = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))
    salted_dim = dim.join(F.broadcast(splits), key, "left").withColumn("_salt", salts).drop("_pieces")
    return shuffled_join(salted_facts, salted_dim, [key, "_salt"], how).drop("_salt")


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    dim_rows_bound: int | None = None,
    broadcast_max_rows: int | None = None,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Broadcast the dimension when its measured size is small, else ``skew_join``.

    It is measured only if ``dim_rows_bound`` says that it may be small.
    """
    limit = broadcast_max_rows if broadcast_max_rows is not None else BROADCAST_MAX_ROWS
    if dim_rows_bound is not None and dim_rows_bound <= limit and measured_bytes(dim) <= BROADCAST_MAX_BYTES:
        return facts.join(F.broadcast(dim), key, how)
    return skew_join(facts, dim, key, how, salt_columns=salt_columns)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_rows_bound: int | None = None) -> DataFrame:
    """Child rows whose non-NULL key names no parent row (foreign-key violations)."""
    children = child.where(F.col(key).isNotNull())
    return join_dimension(children, parent.select(key).distinct(), key, "left_anti", parent_rows_bound)


def childless_rows(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows that no child row references (child keys are reduced to distinct values first)."""
    return parent.join(child.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition comparing each key with ``<=>`` so NULL keys match each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
