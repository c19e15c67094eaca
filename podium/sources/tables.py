"""Named Parquet tables under a root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` lets the scan read only those."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the cluster has cores.

    A small stored table (one Parquet row group) scans as a single task, so per-row work
    such as JSON decoding or text cleaning would run on one core. Such inputs are
    redistributed round-robin; inputs that already arrive in at least as many splits as
    there are cores, as any large table does, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
