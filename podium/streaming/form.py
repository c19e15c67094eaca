"""How athletes perform in their events: best marks and ranks beside laps, speed and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.topics import read_topic_log
from podium.streaming.messages import decode_metrics, decode_outcomes, outcome_order


def _first_of(rows: DataFrame, key: str) -> DataFrame:
    """Each message once, as in its earliest record; replays come with a new offset."""
    others = [name for name in rows.columns if name not in ("partition", "offset", key)]
    first = F.min_by(F.struct(*others), F.struct("partition", "offset")).alias("first")
    rows = rows.groupBy(key).agg(first).select("first.*")
    return rows.where("athlete_id IS NOT NULL AND event IS NOT NULL")


def fastest_lap(splits: str) -> F.Column:
    """The smallest difference between a split time and the one before; laps next to a missing split don't count."""
    lap = F.transform(splits, lambda x, i: x - F.when(i == 0, 0.0).otherwise(F.get(F.col(splits), i - 1)))
    return F.array_min(lap)


def event_form(outcomes: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row for each athlete and event with an outcome or a measurement.

    Ranks count the athletes of the event with a strictly better best mark, compared exactly.
    """
    marks = _first_of(outcomes.select("partition", "offset", "event_id", "athlete_id", "event", "outcome_kind", "outcome_text", "outcome_value"), "event_id")
    marks = marks.withColumn("mark", F.struct(outcome_order(F.col("outcome_kind"), F.col("outcome_text")).alias("order"), F.col("outcome_value").alias("value")))
    best = [F.min(F.when((F.col("outcome_kind") == kind) & F.col("outcome_value").isNotNull(), F.col("mark"))).alias(kind) for kind in ("time", "score")]
    marks = marks.groupBy("athlete_id", "event").agg(F.count(F.lit(1)).alias("outcomes"), *best)
    for kind in ("time", "score"):
        rank = F.rank().over(Window.partitionBy("event").orderBy(F.col(f"{kind}.order").asc_nulls_last()))
        marks = marks.withColumn(f"{kind}_rank", F.when(F.col(kind).isNotNull(), rank))

    laps = _first_of(metrics.drop("event_time").withColumn("fastest_lap", fastest_lap("split_times")).drop("split_times"), "metric_id")
    means = [F.avg(name).alias(f"avg_{name}") for name in ("stroke_rate", "execution_score", "difficulty_score")]
    laps = laps.groupBy("athlete_id", "event").agg(
        F.count(F.lit(1)).alias("measurements"), F.min("fastest_lap").alias("fastest_lap"), F.max("top_speed").alias("top_speed"), *means
    )
    none = F.lit(0).cast("long")
    return marks.join(laps, ["athlete_id", "event"], "full").select(
        "athlete_id", "event", F.coalesce("outcomes", none).alias("outcomes"),
        F.col("time.value").alias("best_time"), "time_rank", F.col("score.value").alias("best_score"), "score_rank",
        F.coalesce("measurements", none).alias("measurements"), "fastest_lap", "top_speed", "avg_stroke_rate", "avg_execution_score", "avg_difficulty_score",
    )


def athlete_event_form_job(spark: SparkSession, root: str) -> DataFrame:
    """The form of all athletes in the outcome and metric topics."""
    outcomes = decode_outcomes(read_topic_log(spark, root, "outcome_messages"))
    return event_form(outcomes, decode_metrics(read_topic_log(spark, root, "metric_messages")))
