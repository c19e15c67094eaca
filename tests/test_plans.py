"""Physical-plan properties that matter at scale."""

import tempfile

import pytest
from pyspark.sql import functions as F

from podium.operators.joins import hot_key_splits
from podium.plans import gold, lakehouse, silver
from podium.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(silver.silver_athletes(read_table(spark, sf001, "athlete_bio")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan
    assert plan.rfind("Exchange hashpartitioning(athlete_id") > partial


def test_result_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(gold.country_analytics_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "athlete_event_results.parquet" in line][0]
    assert "timestamp" not in scan and "season" not in scan and "PushedFilters: [IsNotNull(athlete_id)]" in scan


def test_results_are_counted_before_they_meet_athletes(spark, sf001):
    plan = gold.country_analytics_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join Inner" in line)
    assert any("Aggregate [athlete_id" in line and "sport" in line for line in plan[join:])


def test_year_filter_prunes_silver_partitions(spark, sf001):
    lake = tempfile.mkdtemp(prefix="prune-")
    lakehouse.silver_publish(read_table(spark, sf001, "athlete_bio"), read_table(spark, sf001, "athlete_event_results"), lake)
    results = spark.read.parquet(f"{lake}/silver/athlete_event_results").where(F.col("event_year") == 2020)
    plan = _plan(results)
    assert "PartitionFilters: [isnotnull(event_year" in plan and "(event_year" in plan


def test_daily_refresh_twice_gives_the_same_tables(spark, sf001):
    lake = tempfile.mkdtemp(prefix="refresh-")
    athletes = read_table(spark, sf001, "athlete_bio")
    results = read_table(spark, sf001, "athlete_event_results")
    first = sorted(lakehouse.daily_refresh(spark, athletes, results, lake).collect())
    marts = {n: sorted(spark.read.parquet(f"{lake}/gold/{n}").collect(), key=repr) for n in gold.MARTS}
    second = sorted(lakehouse.daily_refresh(spark, athletes, results, lake).collect())
    assert first == second and len(first) == 10
    for n in gold.MARTS:
        assert sorted(spark.read.parquet(f"{lake}/gold/{n}").collect(), key=repr) == marts[n]
