"""Counted rows turned back into single ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of a row are made in lots of this many, so that no list of them grows with their number.
LOT = 10_000


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as many times as its column ``times`` says, without that column; no shuffle."""
    lots = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / LOT)))
    left = F.least(F.lit(LOT), F.col(times) - F.col("_lot") * LOT).cast("int")
    copies = df.where(F.col(times) > 0).withColumn("_lot", lots).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), left)))
    return copies.drop("_lot", "_copy", times)
