"""Topic logs: records of a message topic with their broker coordinates.

A topic log has ``key``, ``value`` (JSON text), ``topic``, ``partition``, ``offset`` and
``kafka_timestamp``. It can be read from a stored table (batch or as a file stream) or,
on a cluster with the Kafka connector, straight from the broker.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.tables import spread

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)


def read_topic_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored topic log as a batch DataFrame, spread over the cores for decoding."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(f"{root.rstrip('/')}/{name}.parquet"))


def stream_topic_log(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic log as a streaming DataFrame.

    The log ``<root>/<name>.parquet`` is one file or a folder of files; new files that
    appear in the folder are consumed by later micro-batches.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):  # file streams read folders only
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def write_topic_log(messages: DataFrame, root: str, name: str, sent_at: datetime, partitions: int = 8) -> None:
    """Publish ``key`` and ``value`` to a new stored topic log, which readers may batch or stream.

    ``seq`` numbers the messages from 1 and gives their offsets. Messages of one key share a
    partition. Fails when the log exists.
    """
    partition = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition")
    offset = (F.col("seq") - 1).alias("offset")
    log = messages.select("key", "value", F.lit(name).alias("topic"), partition, offset, F.lit(sent_at).alias("kafka_timestamp"))
    log.write.parquet(f"{root.rstrip('/')}/{name}.parquet")


def land_stream(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append what a stream holds by now to a table, each row once, and read the table."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a streaming topic log; tolerates offsets lost to retention.

    Needs the ``spark-sql-kafka`` connector on the cluster's class path.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    )


def publish_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key`` and ``value`` columns of a batch DataFrame to a Kafka topic."""
    (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
