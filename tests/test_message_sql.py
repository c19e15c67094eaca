"""Message and publishing queries compared with their reference SQL in DuckDB."""

import pytest

from podium.plans import lakehouse, master, serving
from podium.plans.sql import reference_sql as plan_sql
from podium.streaming import  replay
from podium.streaming.sql import reference_sql as message_sql
from tests.compare import assert_same_rows, duck

PUBLISH_JOBS = {
    "bronze_ingest_athletes": lakehouse.bronze_ingest_athletes_job,
    "bronze_ingest_results": lakehouse.bronze_ingest_results_job,
    "silver_publish": lakehouse.silver_publish_job,
    "gold_publish": lakehouse.gold_publish_job,
    "gold_audit": lakehouse.gold_audit_job,
    "daily_lakehouse_refresh": lakehouse.daily_lakehouse_refresh_job,
    "landing_csv_athletes": lakehouse.landing_csv_athletes_job,
    "athlete_dim_upsert": serving.athlete_dim_upsert_job,
    "medal_stats_from_replay": replay.medal_stats_from_replay_job,
    "report_serving_reload": serving.report_serving_reload_job,
}


@pytest.mark.parametrize("name", sorted(PUBLISH_JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publish_jobs(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(PUBLISH_JOBS[name](spark, root), duck(root), plan_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_master_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sql = master.REFERENCE_SQL.format(latest_status=message_sql("athlete_latest_status"), silver_athletes=plan_sql("silver_athletes"))
    assert_same_rows(master.athlete_master_records_job(spark, root), duck(root), sql)
