"""Announce changes of rank in the live medal table, at the message that caused each.

A micro-batch is sorted by arrival into blocks. How many medals each country had before a block
follows from small counts per block, so blocks are replayed side by side, each from its own
medal table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.config import MEDALS
from podium.operators.ranking import ordered_blocks
from podium.session import run_dir
from podium.sources.lakehouse import read_written
from podium.sources.tables import read_table
from podium.sources.topics import stream_topic_log
from podium.streaming.leaderboards import country_medal_counts
from podium.streaming.medal_stats import enriched_medal_rows, history_hot

ARRIVAL = ("kafka_timestamp", "partition", "offset")
COUNTS = tuple(medal.lower() for medal in MEDALS)
BOARD = "country string, gold long, silver long, bronze long"
CHANGES = "partition int, offset long, kafka_timestamp timestamp, country string, previous_rank int, rank int, gold long, silver long, bronze long, total long"


class MedalTable:
    """Countries in the order of their ranks: most medals, most golds, then by name with no name last."""

    def __init__(self, board: list[dict]):
        self.counts = {row["country"]: [row[c] for c in COUNTS] for row in board}
        self.order = sorted(map(self._key, self.counts))

    def _key(self, country: str | None) -> tuple:
        counts = self.counts[country]
        return -sum(counts), -counts[0], country is None, country or ""

    def add(self, country: str | None, medal: str) -> Iterator[tuple]:
        """Count a message; yields country, previous rank and rank where the rank changes."""
        before = None
        if country in self.counts:
            if medal not in MEDALS:
                return
            before = bisect_left(self.order, self._key(country))
            del self.order[before]
        else:
            self.counts[country] = [0] * len(COUNTS)
        if medal in MEDALS:
            self.counts[country][MEDALS.index(medal)] += 1
        key = self._key(country)
        now = bisect_left(self.order, key)
        self.order.insert(now, key)
        if now != before:
            yield country, None if before is None else before + 1, now + 1
            for place in range(now + 1, len(self.order) if before is None else before + 1):
                _, _, unnamed, name = self.order[place]
                yield None if unnamed else name, place, place + 1


def _replay(messages: pa.Table, board: pa.Table) -> pa.Table:
    """The changes of rank in a block of messages, starting from the table before it."""
    table, out = MedalTable(board.to_pylist()), []
    for row in messages.sort_by([(name, "ascending") for name in ARRIVAL]).to_pylist():
        for country, before, rank in table.add(row["country"], row["medal"]):
            counts = table.counts[country]
            out.append([row["partition"], row["offset"], row["kafka_timestamp"], country, before, rank, *counts, sum(counts)])
    kinds = [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 4]
    columns = zip(*out, strict=True) if out else [[]] * len(kinds)
    names = ["partition", "offset", "kafka_timestamp", "country", "previous_rank", "rank", *COUNTS, "total"]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)


def rank_changes(rows: DataFrame, board: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of rank that enriched medal rows cause, one after the other, and the medal table after them.

    ``board`` is the medal table before: ``country`` and its golds, silvers and bronzes.
    """
    blocks = ordered_blocks(rows.select(*ARRIVAL, F.col("country_noc").alias("country"), "medal"), ARRIVAL)
    # From here, a row for each block and country.
    gained = country_medal_counts(blocks, "country", by=[F.col("_block")]).select("_block", "country", *COUNTS)
    gained = board.select(F.lit(-1).alias("_block"), "country", *COUNTS).unionByName(gained).checkpoint()
    after = gained.groupBy("country").agg(*(F.sum(c).alias(c) for c in COUNTS))
    last = gained.agg(F.max("_block")).first()[0]
    of_country = Window.partitionBy("country").orderBy("_block")
    until = F.coalesce(F.lead("_block").over(of_country), F.lit(last))
    known = gained.select("country", F.col("_block").alias("since"), until.alias("until"), *(F.sum(c).over(of_country).alias(c) for c in COUNTS))
    before = known.where("since < until").withColumn("_block", F.explode(F.sequence(F.col("since") + 1, "until"))).drop("since", "until")
    changes = blocks.groupBy("_block").cogroup(before.groupBy("_block")).applyInArrow(_replay, CHANGES)
    return changes, after


def run_rank_changes(messages: DataFrame, athletes: DataFrame, path: str, checkpoint: str, trigger: str | None = None, hot: DataFrame | None = None):
    """Append the changes of rank to a log as result messages arrive.

    The medal table after each micro-batch is stored beside the changes. A micro-batch that is repeated after
    a failure starts from the table before it and replaces its own rows, so no change is lost or repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        boards = read_written(spark, f"{path}/boards")
        last = boards.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if boards else None
        board = spark.createDataFrame([], BOARD) if last is None else boards.where(F.col("batch_id") == last).drop("batch_id")
        changes, after = rank_changes(batch, board)
        changes.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
        after.write.mode("overwrite").parquet(f"{path}/boards/batch_id={batch_id}")

    writer = enriched_medal_rows(messages, athletes, hot).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(write).start()


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The changes of rank logged so far."""
    return spark.read.schema(CHANGES).parquet(f"{path}/changes").drop("batch_id")


def live_rank_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """All changes of rank in the stored result topic, consumed as a stream."""
    base = run_dir(spark, "rank_changes")
    athletes = read_table(spark, root, "athlete_dim")
    messages = stream_topic_log(spark, root, "medal_messages")
    run_rank_changes(messages, athletes, base, f"{base}/checkpoint", hot=history_hot(spark, root, athletes)).awaitTermination()
    return read_changes(spark, base)
