"""Stored medal results as result-topic messages, and repeatable samples of them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.config import DEFAULT_AS_OF
from podium.functions.columns import iso_utc_timestamp
from podium.operators.ranking import global_row_number
from podium.session import run_dir
from podium.sources.tables import read_table
from podium.sources.topics import read_topic_log, stream_topic_log, write_topic_log
from podium.streaming.medal_stats import history_hot, run_medal_stats, serving_medal_stats
from podium.streaming.messages import MESSAGE_TIME_FORMAT

RESULT_TOPIC = "athlete_event_results"
# Clock of the repeatable replay: when its messages are sent, and the time of undated results.
REPLAYED_AT = datetime(2026, 7, 10, 8, tzinfo=timezone.utc)


# A sample counts rows in 2 to this power ranges of their hashes.
RANGE_BITS = 16


def qualifying_medal_rows(results: DataFrame) -> DataFrame:
    """Result rows that carry a medal (not NULL, not exactly 'nan') and an athlete."""
    return results.where(
        F.col("medal").isNotNull() & (F.col("medal") != "nan") & F.col("athlete_id").isNotNull()
    )


def replay_messages(results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One keyed JSON message per qualifying row, numbered in event-time order.

    Unreadable or missing times become ``as_of``. The sequence number comes from a
    distributed global numbering, so ordering a large table needs no single task.
    """
    rows = qualifying_medal_rows(results).select(
        "result_id",
        "athlete_id",
        "sport",
        "medal",
        F.coalesce(iso_utc_timestamp("timestamp"), F.lit(as_of)).alias("event_time"),
    )
    payload = F.struct(
        "athlete_id", "sport", "medal", F.col("event_time").alias("timestamp")
    )
    options = {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}
    messages = rows.select(
        "result_id",
        F.col("athlete_id").cast("string").alias("key"),
        F.to_json(payload, options).alias("value"),
        "athlete_id",
        "sport",
        "medal",
        "event_time",
    )
    numbered = global_row_number(messages, ["event_time", "result_id", "value"], "seq")
    return numbered.select("seq", "key", "value", "athlete_id", "sport", "medal", "event_time")


def published_messages(log: DataFrame) -> DataFrame:
    """Read replayed messages back from a topic log, as ``replay_messages`` made them."""
    kind = "athlete_id long, sport string, medal string, timestamp timestamp"
    fields = F.from_json("value", kind, {"timeZone": "UTC"}).alias("f")
    return log.select((F.col("offset") + 1).alias("seq"), "key", "value", fields).select(
        "seq", "key", "value", "f.athlete_id", "f.sport", "f.medal", F.col("f.timestamp").alias("event_time")
    )


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same for the same input, n and seed.

    The rows with the lowest seeded hash of their content are kept. Counting rows by ranges of that hash
    tells which ranges belong to the sample as a whole; only the range on the border is put in order.
    """
    scored = df.withColumn("_score", F.xxhash64(F.lit(seed), *df.columns))
    scope = F.shiftright("_score", 64 - RANGE_BITS)
    # One row for each range of hashes, so the window over all of them is bounded.
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = scored.groupBy(scope.alias("range")).agg(F.count(F.lit(1)).alias("n")).withColumn("until", F.sum("n").over(so_far))
    border = ranges.where(F.col("until") > n).orderBy("range").first()
    if border is None:
        return df
    inside = scored.where(scope < border["range"]).drop("_score")
    numbered = global_row_number(scored.where(scope == border["range"]), ["_score", *df.columns], "_seq")
    return inside.unionByName(numbered.where(F.col("_seq") <= n - border["until"] + border["n"]).drop("_score", "_seq"))


def result_replay_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every stored medal result to a new result topic and return the topic's messages."""
    topics = run_dir(spark, "result_replay")
    write_topic_log(replay_messages(read_table(spark, root, "athlete_event_results")), topics, RESULT_TOPIC, DEFAULT_AS_OF)
    return published_messages(read_topic_log(spark, topics, RESULT_TOPIC))


def medal_stats_from_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored medal results, consume the topic as a stream and serve its statistics.

    Replayed results may be of any age, so the stream runs without a watermark.
    """
    base = run_dir(spark, "medal_stats_replay")
    write_topic_log(replay_messages(read_table(spark, root, "athlete_event_results"), REPLAYED_AT), base, RESULT_TOPIC, REPLAYED_AT)
    athletes = read_table(spark, root, "athlete_dim")
    messages = stream_topic_log(spark, base, RESULT_TOPIC)
    hot = history_hot(spark, base, athletes, RESULT_TOPIC)
    run_medal_stats(messages, athletes, f"{base}/serving", f"{base}/checkpoint", trigger=None, hot=hot, watermark=None).awaitTermination()
    return serving_medal_stats(spark, f"{base}/serving").drop("processed_time")


def medal_row_sample_job(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    results = read_table(spark, root, "athlete_event_results")
    return sample_rows(results.where(F.col("medal").isNotNull() & (F.col("medal") != "nan")), n, seed)
