"""Ranking, period-over-period change and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, name: str, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n (per ``by`` group) in ``order``; ties get different numbers.

    Without ``by`` the window runs in a single task, so use it on aggregated rows only
    (countries, medal values), never on raw facts.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def period_growth(
    df: DataFrame, by: Sequence[str], order: str, value: str, prev_name: str, growth_name: str, digits: int = 1
) -> DataFrame:
    """Previous observed ``value`` within ``by`` and the percent change against it.

    Gaps between periods are not filled: the previous value is that of the nearest earlier
    period that has a row. The change is NULL when the previous value is NULL or 0.
    """
    from podium.functions.columns import exact_ratio

    w = Window.partitionBy(*by).orderBy(F.col(order).asc())
    prev = F.lag(value).over(w)
    change = exact_ratio(f"`{value}` - `{prev_name}`", f"`{prev_name}`", digits, scale=100)
    return df.withColumn(prev_name, prev).withColumn(growth_name, change)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order (planned as a per-partition top-k and a merge)."""
    return df.orderBy(*order).limit(k)


def ordered_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally and fix the result, numbering its contiguous ranges as ``_block``.

    The sort range-partitions the rows; a reliable checkpoint pins that partitioning so
    that every later pass sees the same blocks in the same order. Ties in the first
    order column are split by the remaining ones, so even a value shared by a third of
    the rows is spread over several blocks when the order is total.
    """
    from podium.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.sort(*[F.col(c).asc_nulls_first() for c in order]).checkpoint(eager=True)
    return ordered.withColumn("_block", F.spark_partition_id())


def running_max_before(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """For each row, the largest ``value`` among all rows strictly before it in ``order``.

    A distributed prefix scan: a running maximum inside each block, combined with the
    maxima of all earlier blocks (one row per block, broadcast). ``order`` must be a
    total order (unique), as arrival coordinates are.
    """
    blocked = ordered_blocks(df, order)
    within = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_within", F.max(value).over(within))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("_block", F.max("_block_max").over(earlier).alias("_before"))
    joined = rows.join(F.broadcast(prior), "_block")
    return joined.withColumn(out, F.greatest("_before", "_within")).drop("_block", "_within", "_before")


def global_row_number(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Number all rows 1..n in a total ``order`` without gathering them into one task.

    Rows get their position inside their block; block sizes (one row per block) give
    each block's starting number.
    """
    blocked = ordered_blocks(df, order).withColumn("_pos", F.monotonically_increasing_id())
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.col("_pos") - F.shiftleft(F.col("_block").cast("long"), 33)
    joined = blocked.join(F.broadcast(starts), "_block")
    return joined.withColumn(out, (F.col("_start") + local + 1).cast("long")).drop("_block", "_pos", "_start")
