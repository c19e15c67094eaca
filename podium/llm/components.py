"""Connected components of a graph given as links, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if smaller."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to in any number of steps.

    ``links`` has two columns of longs; direction, order, repeats and links of a node to
    itself don't matter, and links with a null end are ignored. Nodes without a link to
    another are not returned. Each round first hangs every node's larger neighbours on
    its smallest one, then does so for the smaller neighbours, so that the links turn
    into stars around the smallest node of each component, in a number of rounds that
    grows with the logarithm of the component's size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.union(links.select("v", "u"))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = _smallest(large)
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(least).distinct().checkpoint()
