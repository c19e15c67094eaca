"""Medal tables per country from the result, ceremony and outcome topics.

The running aggregates are Structured Streaming queries with checkpointed state; the
rank over countries is applied to each emitted table (one row per country), never to
raw messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.config import DEFAULT_AS_OF, MEDALS
from podium.functions.columns import count_where
from podium.operators.ranking import global_row_number, rank_rows
from podium.session import run_dir
from podium.sources.tables import read_table
from podium.sources.lakehouse import read_back, write_table
from podium.sources.topics import read_topic_log, stream_topic_log, write_topic_log
from podium.streaming.medal_stats import enriched_medal_rows, history_hot
from podium.streaming.messages import decode_outcomes, decode_podium_rows
from podium.streaming.serving import batch_writer, last_batch, read_log, serving_view


def _ranked(table: DataFrame, ties: list[Column]) -> DataFrame:
    order = [F.col("total").desc(), F.col("gold").desc(), *ties, F.col("country").asc_nulls_last()]
    return rank_rows(table, "rank", order)


def country_medal_counts(
    rows: DataFrame, country: str = "country_noc", medal: str = "medal", by: Sequence[Column] = ()
) -> DataFrame:
    """Gold, silver, bronze (exact values) and their total per country (and ``by``); replays count again."""
    g = rows.groupBy(*by, F.col(country).alias("country")).agg(
        *[count_where(F.col(medal) == F.lit(m)).alias(m.lower()) for m in MEDALS]
    )
    return g.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def run_live_leaderboard(messages: DataFrame, athletes: DataFrame, board_path: str, checkpoint: str, trigger=None, hot: DataFrame | None = None):
    """Keep a ranked medal table of all countries current as result messages arrive.

    Complete output mode re-emits every country on each trigger; each emitted table is
    ranked and written as the newest version of the board. ``hot`` names athletes to cut into
    pieces when the athlete table is too large to broadcast.
    """
    counts = country_medal_counts(enriched_medal_rows(messages, athletes, hot))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_writer(board_path, lambda b: _ranked(b, []))).start()


def live_medal_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "live_medal_leaderboard")
    athletes = read_table(spark, root, "athlete_dim")
    query = run_live_leaderboard(
        stream_topic_log(spark, root, "medal_messages"),
        athletes,
        f"{base}/board",
        f"{base}/checkpoint",
        hot=history_hot(spark, root, athletes),
    )
    query.awaitTermination()
    return last_batch(read_log(spark, f"{base}/board")).select("country", "gold", "silver", "bronze", "total", "rank")


def rankings_by_day(daily: DataFrame) -> DataFrame:
    """The medal ranking after each day, from the medals that countries won on each ``ranking_date``.

    A country stays in the ranking from its first day on. ``rank_change`` is how many ranks it
    rose since the day before, NULL on its first.
    """
    # One row per day, so the window over all of them is small.
    days = daily.select("ranking_date").distinct()
    days = days.withColumn("day", F.row_number().over(Window.orderBy("ranking_date")))
    days = days.withColumn("last_day", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))
    of_country = Window.partitionBy("country").orderBy("day")
    until = F.coalesce(F.lead("day").over(of_country) - 1, "last_day")
    medals = [medal.lower() for medal in MEDALS]
    totals = daily.join(days, "ranking_date").select("country", "day", until.alias("until"), *[F.sum(m).over(of_country).alias(m) for m in medals])
    standing = totals.withColumn("day", F.explode(F.sequence("day", "until"))).join(days.select("day", "ranking_date"), "day")
    standing = standing.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    order = [F.col("total").desc(), F.col("gold").desc(), F.col("country").asc_nulls_last()]
    ranked = rank_rows(standing, "rank", order, by=["ranking_date"])
    ranked = ranked.withColumn("rank_change", F.lag("rank").over(of_country) - F.col("rank"))
    return ranked.select("ranking_date", "country", *medals, "total", "rank", "rank_change")


def ranking_messages(rankings: DataFrame) -> DataFrame:
    """Each ranking row as a JSON message keyed by country, in order of date and rank."""
    sent = F.concat(F.date_format(F.date_add("ranking_date", 1), "yyyy-MM-dd"), F.lit("T00:00:00Z"))
    value = F.to_json(F.struct("rank", "country", "gold", "silver", "bronze", "total", sent.alias("timestamp")), {"ignoreNullFields": "false"})
    messages = rankings.select("ranking_date", "rank", F.col("country").alias("key"), value.alias("value"))
    return global_row_number(messages, ["ranking_date", "rank"], "seq")


def country_rankings_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Count medals by day of arrival in a stream, rank countries after each day and publish the rankings."""
    base = run_dir(spark, "country_rankings")
    athletes = read_table(spark, root, "athlete_dim")
    rows = enriched_medal_rows(stream_topic_log(spark, root, "medal_messages"), athletes, history_hot(spark, root, athletes))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("kafka_timestamp") / 86400).cast("int"))
    daily = country_medal_counts(rows, by=[day.alias("ranking_date")])
    writer = daily.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(batch_writer(f"{base}/daily")).start().awaitTermination()
    write_table(rankings_by_day(serving_view(spark, f"{base}/daily", ["ranking_date", "country"])), f"{base}/rankings")
    rankings = read_back(spark, f"{base}/rankings")
    write_topic_log(ranking_messages(rankings), base, "country_rankings", DEFAULT_AS_OF)
    return rankings


def first_podium_places(podium: DataFrame) -> DataFrame:
    """Each (ceremony, place) once, with the athlete and country of its earliest record."""
    first = F.min(F.struct("partition", "offset", "athlete", "country")).alias("first")
    return podium.groupBy("ceremony_id", "place").agg(first).select(
        "ceremony_id", "place", "first.athlete", "first.country"
    )


def ceremony_table(places: DataFrame) -> DataFrame:
    """Ranked medal table from distinct ceremony places."""
    counts = country_medal_counts(
        places.withColumn("medal", F.initcap("place")), country="country", medal="medal"
    )
    return _ranked(counts, [F.col("silver").desc()])


def run_ceremony_places(messages: DataFrame, places_path: str, checkpoint: str, trigger=None):
    """Stream ceremony messages into a serving table of distinct podium places.

    The state holds one row per (ceremony, place), so a replayed ceremony updates its
    place instead of counting again.
    """
    places = first_podium_places(decode_podium_rows(messages))
    writer = places.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_writer(places_path)).start()


def ceremony_medal_table_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "ceremony_medal_table")
    query = run_ceremony_places(stream_topic_log(spark, root, "ceremony_messages"), f"{base}/places", f"{base}/checkpoint")
    query.awaitTermination()
    places = serving_view(spark, f"{base}/places", ["ceremony_id", "place"])
    return ceremony_table(places).select("country", "gold", "silver", "bronze", "total", "rank")


def outcome_table(outcomes: DataFrame) -> DataFrame:
    """Ranked medal table from event outcomes, each event id counted once (earliest record)."""
    first = outcomes.groupBy("event_id").agg(F.min(F.struct("partition", "offset", "medal", "country")).alias("f"))
    medals = first.select(F.col("f.medal").alias("medal"), F.col("f.country").alias("country")).where(
        F.col("medal").isin(*MEDALS)
    )
    return _ranked(country_medal_counts(medals, country="country"), [])


def outcome_medal_table_job(spark: SparkSession, root: str) -> DataFrame:
    return outcome_table(decode_outcomes(read_topic_log(spark, root, "outcome_messages"))).select(
        "country", "gold", "silver", "bronze", "total", "rank"
    )
