"""Layer tables on Parquet: overwrite, partitioned overwrite and read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a table as Snappy Parquet.

    With ``partition_by`` the table gets one folder per value; NULL values go to Spark's
    default partition folder and read back as NULL. Spark writes one file per task, so
    the file count follows the data instead of a fixed ``coalesce``.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a written table, recovering partition columns."""
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """``read_back``, or None when nothing has been written there; other errors are raised."""
    try:
        return read_back(spark, path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise


def write_observed(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a table and return its row count, measured during the same write.

    An ``Observation`` counts rows as they stream into the writer, so reporting what
    was written needs no second pass over the data.
    """
    observation = Observation()
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(observation.get["rows"])
