"""One row per key.

Both operators shuffle on the key only after a map-side reduction: the latest-row
window is planned with a partial ``WindowGroupLimit`` before the exchange, and
``dropDuplicates`` is a partial aggregate. A key that holds a large share of the rows
is therefore reduced to one row per input partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import sql_name


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Keep the newest row per key.

    ``newest_first`` columns are compared descending; remaining ties are broken by
    ``ties`` ascending with NULL last, which gives a total order whenever the rows differ.
    Rows with a NULL key form one group.
    """
    order = [f"{sql_name(c)} DESC NULLS LAST" for c in newest_first]
    order += [f"{sql_name(c)} ASC NULLS LAST" for c in ties]
    partition = ", ".join(sql_name(k) for k in keys)
    rank = F.expr(f"row_number() OVER (PARTITION BY {partition} ORDER BY {', '.join(order)})")
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary, whole input row per key (NULL is one key)."""
    return df.dropDuplicates(list(keys))
