"""Data-quality measurements that return DataFrames instead of printing.

Each check is a single aggregation (partial aggregation before the shuffle), and only
tables of measurements, never raw rows, are small enough to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: ``row_count``, rows with a NULL ``key`` and distinct non-NULL keys."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(key).isNull()).alias(f"null_{key}s"),
        F.count_distinct(key).alias(f"distinct_{key}s"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def value_distribution(df: DataFrame, column: str, null_label: str | None = None, label: str | None = None) -> DataFrame:
    """Rows per exact value of ``column``; NULL is one group, optionally shown as ``null_label``."""
    value = F.col(column) if null_label is None else F.coalesce(F.col(column), F.lit(null_label))
    return df.groupBy(value.alias(label or column)).agg(F.count(F.lit(1)).alias("row_count"))


def column_completeness(df: DataFrame, minimum: float) -> DataFrame:
    """Non-NULL share of every column against ``minimum``; one row per column.

    One aggregate computes every count in a single pass, then ``stack`` turns the
    one-row result into a row per column.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"'{c}', _nn_{i}" for i, c in enumerate(df.columns))
    rows = counts.selectExpr("_total AS total_rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, non_null)")
    completeness = F.when(F.col("total_rows") > 0, F.col("non_null").cast("double") / F.col("total_rows"))
    return rows.select(
        "column_name",
        "total_rows",
        F.col("non_null").cast("bigint").alias("non_null"),
        completeness.alias("completeness"),
        F.coalesce(completeness >= F.lit(minimum), F.lit(False)).alias("passes"),
    )


def duplicate_keys(df: DataFrame, key: str, extra: Sequence = ()) -> DataFrame:
    """Non-NULL keys held by two or more rows, with their row and distinct-row counts.

    Keys are counted first, and whole rows are read only for those that repeat. Identical
    rows are then collapsed by grouping on every column (NULLs and NaNs group together), so
    ``distinct_rows`` compares whole rows null-safely. ``extra`` adds more aggregates over
    the collapsed rows.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(key)
    collapsed = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        collapsed.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            *extra,
        )
        .where(F.col("row_count") >= 2)
    )
