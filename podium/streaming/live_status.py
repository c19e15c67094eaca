"""Join two live streams: each event outcome with its athlete's profile status at that time.

An outcome is answered in the micro-batch that brings it. If an update that was already in
force at its time arrives later, the answer is given again, corrected. Beside the answers,
each micro-batch stores the rows that later ones may still need: the outcomes and updates of
the last minutes, and the last update of each athlete before that. What is kept thus grows
with the number of athletes, not with the age of the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.config import STREAM_WATERMARK
from podium.session import run_dir
from podium.sources.topics import stream_topic_log
from podium.streaming.messages import decode_outcomes, decode_profile_updates
from podium.streaming.records import status_at_event
from podium.streaming.serving import serving_view

OUTCOME = ("event_time", "partition", "offset", "event_id", "athlete_id", "medal")
# In the order that decides which of two updates is in force.
UPDATE = ("event_time", "kafka_timestamp", "partition", "offset", "status", "athlete_id")


def still_needed(rows: DataFrame, delay: str = STREAM_WATERMARK) -> DataFrame:
    """The rows that may meet a row arriving up to ``delay`` late on either stream.

    ``rows`` has an ``outcome`` or an ``update`` in each row. Time is that of the stream which is
    further behind, so a stream may lag behind the other by any time; until both have
    sent something, all rows are kept.
    """
    seen = rows.agg(*(F.unix_micros(F.max(f"{kind}.event_time") - F.expr(f"INTERVAL {delay}")) for kind in ("outcome", "update"))).first()
    passed = F.lit(None if None in seen else min(seen)).cast("long")
    old = F.coalesce(F.unix_micros(F.coalesce("outcome.event_time", "update.event_time")) <= passed, F.lit(False))
    last = rows.where(old & F.col("update").isNotNull()).groupBy("update.athlete_id").agg(F.max("update").alias("update"))
    return rows.where(~old).unionByName(last.select("update"), allowMissingColumns=True)


def run_outcome_status(outcomes: DataFrame, updates: DataFrame, path: str, checkpoint: str, delay: str = STREAM_WATERMARK, trigger: str | None = None):
    """Keep each outcome's athlete status current under ``path`` as outcomes and profile updates arrive.

    An update counts for all outcomes if it arrives at most ``delay`` late. No outcome is dropped: one that
    arrives later than that is answered from the updates still known, or without a status. A micro-batch
    repeated after a failure starts from the rows kept before it and replaces its own answers.
    """
    told = outcomes.select(F.struct(*OUTCOME).alias("outcome"))
    rows = told.unionByName(updates.select(F.struct(*UPDATE).alias("update")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch
        if batch_id:
            known = batch.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/kept/batch_id={batch_id - 1}"))
        known = known.persist()
        asked = known.where("outcome IS NOT NULL").select("outcome.*")
        found = status_at_event(asked, known.where("update IS NOT NULL").select("update.*"))
        found.write.mode("overwrite").parquet(f"{path}/answers/batch_id={batch_id}")
        placed = F.col("update").isNotNull() | F.col("outcome.athlete_id").isNotNull() & F.col("outcome.event_time").isNotNull()
        still_needed(known.where(placed), delay).write.mode("overwrite").parquet(f"{path}/kept/batch_id={batch_id}")
        known.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(write).start()


def outcome_statuses(spark: SparkSession, path: str) -> DataFrame:
    """One row per outcome message with the newest answer."""
    return serving_view(spark, f"{path}/answers", ["partition", "offset"])


def live_outcome_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Consume the outcome and profile topics as streams side by side, to find results of withdrawn athletes as they come in."""
    base = run_dir(spark, "live_outcome_status")
    outcomes = decode_outcomes(stream_topic_log(spark, root, "outcome_messages"))
    updates = decode_profile_updates(stream_topic_log(spark, root, "profile_messages"))
    run_outcome_status(outcomes, updates, base, f"{base}/checkpoint").awaitTermination()
    return outcome_statuses(spark, base)
