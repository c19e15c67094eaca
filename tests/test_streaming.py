"""Streaming jobs: restart from a checkpoint, replayed batches, late rows, and the
batch-checkable properties of the message jobs."""

import json
import os
import tempfile
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium.sources.tables import read_table
from podium.sources.topics import read_topic_log, write_topic_log
from podium.streaming import  records, replay


def _write_log_files(folder, batches):
    """Write each batch of made-up result messages as its own topic-log file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i}", "medal_messages.parquet")
        os.makedirs(os.path.dirname(path))
        table = pa.table(
            {
                "key": [str(r[0]) for r in rows],
                "value": [json.dumps({"athlete_id": r[0], "sport": "Rowing", "medal": "Gold", "timestamp": r[1]})
                          for r in rows],
                "topic": ["athlete_event_results"] * len(rows),
                "partition": pa.array([0] * len(rows), pa.int32()),
                "offset": pa.array([i * 100 + j for j in range(len(rows))], pa.int64()),
                "kafka_timestamp": pa.array([datetime(2026, 7, 10, 10, tzinfo=timezone.utc)] * len(rows),
                                            pa.timestamp("us", tz="UTC")),
            }
        )
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
        names.append(path)
    return names


def _dim(spark):
    # A made-up operational athlete table with one athlete.
    return spark.createDataFrame(
        [(1, "A", "Male", "NOC", 180.0, 80.0)],
        "athlete_id long, name string, sex string, country_noc string, height double, weight double",
    )


def _window_counts(df):
    return sorted((r.window_start.strftime("%H:%M"), r.athlete_count) for r in df.collect())


def test_replay_messages_decode_back(spark, sf001):
    messages = replay.result_replay_messages_job(spark, sf001).collect()
    seqs = [m.seq for m in messages]
    assert sorted(seqs) == list(range(1, len(messages) + 1))
    ordered = sorted(messages, key=lambda m: m.seq)
    assert all(a.event_time <= b.event_time for a, b in zip(ordered, ordered[1:]))
    for m in messages:
        body = json.loads(m.value)
        assert set(body) == {"athlete_id", "sport", "medal", "timestamp"}
        assert body["athlete_id"] == m.athlete_id and m.key == str(m.athlete_id)
        assert body["medal"] == m.medal and body["sport"] == m.sport
        parsed = datetime.strptime(body["timestamp"], "%Y-%m-%dT%H:%M:%S.%f%z")
        assert parsed == m.event_time.replace(tzinfo=timezone.utc)
    raw = read_table(spark, sf001, "athlete_event_results")
    expected = raw.where(F.col("medal").isNotNull() & (F.col("medal") != "nan") & F.col("athlete_id").isNotNull())
    assert len(messages) == expected.count()


def test_sample_is_repeatable_and_drawn_from_qualifying_rows(spark, sf001):
    a = replay.medal_row_sample_job(spark, sf001, n=50, seed=7).collect()
    b = replay.medal_row_sample_job(spark, sf001, n=50, seed=7).collect()
    c = replay.medal_row_sample_job(spark, sf001, n=50, seed=8).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr) and len(a) == 50
    assert sorted(a, key=repr) != sorted(c, key=repr)
    assert all(r.medal is not None and r.medal != "nan" for r in a)
    everything = replay.medal_row_sample_job(spark, sf001, n=10**9, seed=7).count()
    raw = read_table(spark, sf001, "athlete_event_results")
    assert everything == raw.where(F.col("medal").isNotNull() & (F.col("medal") != "nan")).count()


def test_published_results_read_back_as_they_were(spark):
    # Made-up results: repeated, undated, without a sport, and older than any watermark.
    results = spark.createDataFrame(
        [(1, 7, "Rowing", "Gold", "1912-05-06"), (1, 7, "Rowing", "Gold", "1912-05-06"), (2, 8, None, "", None), (3, None, "A", "Gold", None)],
        "result_id long, athlete_id long, sport string, medal string, timestamp string",
    )
    messages = replay.replay_messages(results)
    topics = tempfile.mkdtemp(prefix="topics-")
    write_topic_log(messages, topics, "results", datetime(2026, 7, 10, tzinfo=timezone.utc))
    found = replay.published_messages(read_topic_log(spark, topics, "results"))
    assert sorted(found.collect()) == sorted(messages.collect()) and found.count() == 3


def test_replayed_results_are_never_late(spark, tmp_path):
    # Made-up results from before 1970, where a watermark starts.
    results = "result_id long, athlete_id long, sport string, medal string, timestamp string"
    spark.createDataFrame([(1, 1, "Rowing", "Gold", "1912-05-06")], results).write.parquet(f"{tmp_path}/athlete_event_results.parquet")
    _dim(spark).write.parquet(f"{tmp_path}/athlete_dim.parquet")
    found = replay.medal_stats_from_replay_job(spark, str(tmp_path)).collect()
    assert [(row.window_start.year, row.athlete_count) for row in found] == [(1912, 1)]


def test_records_compare_exactly_and_ignore_equal_marks(spark):
    # Made-up marks of one event: text, day of the month and offset.
    marks = [("133.56", 3, 1), ("2:13.56", 4, 2), ("2:13.55", 5, 3), ("2:20", 1, 4), ("133.550", 5, 5), ("140", 1, 0)]
    rows = [("Run", "time", text, 1.0, f"e{offset}", "a", 0, offset, datetime(2026, 7, day, tzinfo=timezone.utc)) for text, day, offset in marks]
    outcomes = spark.createDataFrame(
        rows, "event string, outcome_kind string, outcome_text string, outcome_value double, event_id string,"
        " athlete_id string, partition int, offset long, event_time timestamp")
    found = records.record_progression(outcomes).orderBy("record_number").collect()
    assert [(row.record_number, row.event_id) for row in found] == [(1, "e0"), (2, "e1"), (3, "e3")]


def test_records_of_any_length(spark):
    # Made-up scores of one event, in time order: long ones are no records unless they are higher in full.
    scores = ["-1.5", "-1.25", "0", "1" + "0" * 24, "5", "7", "1" + "0" * 24 + ".0", "1" + "0" * 24 + ".01", "1" + "0" * 23 + "1", "9" * 24 + ".99"]
    rows = [("Vault", "score", text, float(text), f"e{i}", "a", 0, i, datetime(2026, 7, 1 + i, tzinfo=timezone.utc)) for i, text in enumerate(scores)]
    outcomes = spark.createDataFrame(
        rows, "event string, outcome_kind string, outcome_text string, outcome_value double, event_id string,"
        " athlete_id string, partition int, offset long, event_time timestamp")
    found = records.record_progression(outcomes).orderBy("record_number").collect()
    assert [row.event_id for row in found] == ["e0", "e1", "e2", "e3", "e7", "e8"]


def test_a_sample_orders_only_the_range_on_its_border(spark, monkeypatch):
    ordered = []
    number = replay.global_row_number
    monkeypatch.setattr(replay, "global_row_number", lambda df, *args: ordered.append(df.count()) or number(df, *args))
    rows = spark.range(20_000).select((F.col("id") % 15_000).alias("id"))  # a quarter is repeated
    sample = replay.sample_rows(rows, 5_000, 3)
    assert sample.count() == 5_000 and sum(ordered) < 50
    assert sorted(sample.collect()) == sorted(replay.sample_rows(rows.repartition(3), 5_000, 3).collect())
