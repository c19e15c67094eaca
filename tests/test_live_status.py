"""Outcomes joined to profile updates while both arrive, and medals that are sent again."""

import pytest
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.streaming import live_status


OUTCOMES = "partition int, offset long, event_id string, athlete_id string, medal string, minute long"
UPDATES = "partition int, offset long, athlete_id string, status string, minute long"


def test_late_updates_correct_answers_and_old_rows_go(spark):
    """Made-up outcomes and updates: (offset, athlete, minute) and (offset, athlete, status, minute)."""
    path = run_dir(spark, "test")

    def arrive(outcomes, updates):
        time = F.timestamp_seconds(F.col("minute") * 60)
        tables = {
            "outcomes": spark.createDataFrame([(0, o, f"e{o}", a, None, m) for o, a, m in outcomes], OUTCOMES),
            "updates": spark.createDataFrame([(0, o, a, s, m) for o, a, s, m in updates], UPDATES).withColumn("kafka_timestamp", time),
        }
        streams = []
        for name, table in tables.items():
            table = table.withColumn("event_time", time).drop("minute")
            table.coalesce(1).write.mode("append").parquet(f"{path}/{name}")
            streams.append(spark.readStream.schema(table.schema).parquet(f"{path}/{name}"))
        live_status.run_outcome_status(*streams, path, f"{path}/checkpoint", delay="10 minutes").awaitTermination()
        return {r["offset"]: r["status"] for r in live_status.outcome_statuses(spark, path).collect()}

    assert arrive([(1, "a", 100), (2, None, 100), (3, "b", None)], [(1, "a", "active", 5), (2, "b", "active", 100)]) == {1: "active", 2: None, 3: None}
    late = arrive([(4, "b", 104)], [(3, "a", "withdrawn", 95)])
    assert late == {1: "withdrawn", 2: None, 3: None, 4: "active"}
    later = arrive([(5, "a", 500), (6, "a", 90)], [(4, "b", "injured", 500), (5, "b", "retired", 501)])
    assert later == late | {5: "withdrawn", 6: "active"}
    newest = max(int(f.split("batch_id=")[1].split("/")[0]) for f in spark.read.parquet(f"{path}/kept").inputFiles())
    kept = spark.read.parquet(f"{path}/kept/batch_id={newest}")
    updates = kept.where("update IS NOT NULL").select("update.athlete_id", "update.status")
    assert sorted(map(tuple, updates.collect())) == [("a", "withdrawn"), ("b", "active"), ("b", "injured"), ("b", "retired")]
    assert [r[0] for r in kept.where("outcome IS NOT NULL").select("outcome.offset").collect()] == [5]
