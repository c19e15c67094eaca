"""Event outcomes in their context: record progressions, and the athlete's status at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.topics import land_stream, read_topic_log, stream_topic_log
from podium.streaming.messages import decode_outcomes, decode_profile_updates, outcome_order


def _utc_day(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 86400)


def record_progression(outcomes: DataFrame) -> DataFrame:
    """Each mark that beat all earlier marks of its event, with the record it replaced.

    Lower times and higher scores are better, compared digit by digit. Of marks made at
    the same time the best counts, and of equal ones the first by partition and offset.
    Marks are first compared within a day: only a day's own records can be records of the
    event, so an event with very many marks is not sorted in one task.
    """
    marks = outcomes.where(
        F.col("outcome_kind").isin("time", "score") & F.col("event").isNotNull() & F.col("event_time").isNotNull()
        & F.col("outcome_value").isNotNull()
    ).withColumn("cost", outcome_order(F.col("outcome_kind"), F.col("outcome_text"))).where("cost IS NOT NULL")
    best = F.min(F.struct("cost", "partition", "offset", "outcome_value", "event_id", "athlete_id")).alias("best")
    records = marks.groupBy("event", "outcome_kind", "event_time").agg(best)
    for keys in (["event", "outcome_kind", _utc_day("event_time")], ["event", "outcome_kind"]):
        earlier = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
        records = records.withColumn("to_beat", F.min("best.cost").over(earlier))
        records = records.where("to_beat IS NULL OR best.cost < to_beat")
    in_time = Window.partitionBy("event", "outcome_kind").orderBy("event_time")
    return records.select(
        "event", "outcome_kind",
        F.row_number().over(in_time).alias("record_number"),
        F.col("best.outcome_value").alias("mark"),
        F.lag("best.outcome_value").over(in_time).alias("previous_mark"),
        "best.event_id", "best.athlete_id", "event_time",
    )


def status_at_event(outcomes: DataFrame, updates: DataFrame) -> DataFrame:
    """Each outcome with the athlete's profile status in force at its event time.

    That is the update with the latest event time not after the outcome's; ties go to the
    later arrival, then the larger partition and offset. Outcomes without an athlete, a time
    or such an update have no status. Both inputs are cut by athlete and day: a day's rows
    are scanned in time order, and what was in force before comes from one row per day.
    """
    columns = ["partition", "offset", "event_id", "athlete_id", "medal", "event_time"]
    update = F.struct("event_time", "kafka_timestamp", "partition", "offset", "status").alias("update")
    changes = updates.select("athlete_id", "event_time", update)
    asked = outcomes.select("athlete_id", "event_time", F.struct("partition", "offset", "event_id", "medal").alias("outcome"))
    placed = F.col("athlete_id").isNotNull() & F.col("event_time").isNotNull()
    rows = asked.where(placed).unionByName(changes, allowMissingColumns=True).withColumn("day", _utc_day("event_time"))
    # Rows of equal time share the default frame, so an update at the outcome's own time counts.
    so_far = Window.partitionBy("athlete_id", "day").orderBy("event_time")
    today = rows.withColumn("today", F.max("update").over(so_far)).where("outcome IS NOT NULL")
    earlier_days = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("athlete_id", "day").agg(F.max("update").alias("last"))
    days = days.select("athlete_id", "day", F.max("last").over(earlier_days).alias("before"))
    found = today.join(days, ["athlete_id", "day"]).withColumn("update", F.coalesce("today", "before"))
    found = found.select("outcome.*", "athlete_id", "event_time", "update.status", F.col("update.event_time").alias("status_time"))
    others = outcomes.where(~placed).select(*columns)
    return found.unionByName(others, allowMissingColumns=True).select(*columns, "status", "status_time")


def event_record_progression_job(spark: SparkSession, root: str) -> DataFrame:
    """The record book of all events in the outcome topic."""
    return record_progression(decode_outcomes(read_topic_log(spark, root, "outcome_messages")))


def outcome_status_at_event_job(spark: SparkSession, root: str) -> DataFrame:
    """Land both topics to their end, then find each outcome's athlete status at the time."""
    base = run_dir(spark, "outcome_status")
    outcomes = land_stream(decode_outcomes(stream_topic_log(spark, root, "outcome_messages")), f"{base}/outcomes", f"{base}/outcomes_checkpoint")
    updates = land_stream(decode_profile_updates(stream_topic_log(spark, root, "profile_messages")), f"{base}/updates", f"{base}/updates_checkpoint")
    return status_at_event(outcomes, updates)
