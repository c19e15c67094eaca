"""Database tables over JDBC: partitioned reads and batched writes.

Needs the database's JDBC driver on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table; with a numeric partition column and bounds, in parallel ranges."""
    props = {**properties, "fetchsize": str(fetch_size)}
    if partition_column and bounds:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 10_000) -> None:
    """Append to or overwrite a table with batched inserts from every partition."""
    df.write.jdbc(url, table, mode=mode, properties={**properties, "batchsize": str(batch_size)})
