"""Athlete profile updates: the current status per athlete and its use on the
operational athlete table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.tables import read_table
from podium.sources.topics import read_topic_log, stream_topic_log
from podium.streaming.messages import decode_profile_updates
from podium.streaming.serving import batch_writer, serving_view

STATUS_COLUMNS = ("athlete_id", "name", "country", "sport", "status", "updated_at", "update_count")


def latest_status(updates: DataFrame) -> DataFrame:
    """One row per athlete: the update with the latest event time and the number of updates.

    Ties on event time go to the later arrival, then the larger partition and offset.
    ``max`` over a struct is a partial aggregate, so a very active athlete is reduced
    map-side (and, in a stream, kept as one state row).
    """
    newest = F.max(
        F.struct("event_time", "kafka_timestamp", "partition", "offset", "name", "country", "sport", "status")
    ).alias("u")
    g = updates.groupBy("athlete_id").agg(newest, F.count(F.lit(1)).alias("update_count"))
    return g.select(
        "athlete_id", "u.name", "u.country", "u.sport", "u.status",
        F.col("u.event_time").alias("updated_at"), "update_count",
    )


def run_latest_status(messages: DataFrame, status_path: str, checkpoint: str, trigger=None):
    """Stream athlete updates into a serving table of current status per athlete."""
    status = latest_status(decode_profile_updates(messages))
    writer = status.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_writer(status_path)).start()


def athlete_latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "athlete_latest_status")
    query = run_latest_status(stream_topic_log(spark, root, "profile_messages"), f"{base}/status", f"{base}/checkpoint")
    query.awaitTermination()
    return serving_view(spark, f"{base}/status", ["athlete_id"]).select(*STATUS_COLUMNS)


def refresh_from_updates(athletes: DataFrame, status: DataFrame) -> DataFrame:
    """Take name and country from each athlete's latest update where those are not NULL.

    An update matches the athlete whose id, written as 'ATH' and the decimal id, equals
    its text id. Unmatched updates are ignored; other columns are unchanged.
    """
    updates = status.select(
        F.col("athlete_id").alias("_text_id"), F.col("name").alias("_name"), F.col("country").alias("_country")
    )
    keyed = athletes.withColumn("_text_id", F.concat(F.lit("ATH"), F.col("athlete_id").cast("string")))
    joined = keyed.join(updates, "_text_id", "left")
    return joined.select(
        "athlete_id",
        F.coalesce("_name", "name").alias("name"),
        "sex",
        F.coalesce("_country", "country_noc").alias("country_noc"),
        "height",
        "weight",
    )


def athlete_dim_from_updates_job(spark: SparkSession, root: str) -> DataFrame:
    status = latest_status(decode_profile_updates(read_topic_log(spark, root, "profile_messages")))
    return refresh_from_updates(read_table(spark, root, "athlete_dim"), status)
