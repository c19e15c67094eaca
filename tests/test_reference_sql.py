"""Batch queries compared row for row with their reference SQL run in DuckDB."""

import pytest

from podium.plans import gold, history, quality, rejects, reports, restated, silver
from podium.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "silver_athletes": silver.silver_athletes_job,
    "silver_results": silver.silver_results_job,
    "silver_quality_gate": silver.silver_quality_gate_job,
    "bronze_validation": quality.bronze_validation_job,
    "duplicate_athlete_keys": quality.duplicate_athlete_keys_job,
    "duplicate_result_ids": quality.duplicate_result_ids_job,
    "medal_value_distribution": quality.medal_value_distribution_job,
    "bronze_medal_distribution": quality.bronze_medal_distribution_job,
    "athlete_column_completeness": quality.athlete_column_completeness_job,
    "result_column_completeness": quality.result_column_completeness_job,
    "latest_athlete_rows": quality.latest_athlete_rows_job,
    "athlete_reload_changes": history.athlete_reload_changes_job,
    "athlete_history": history.athlete_history_job,
    "silver_rejects": rejects.silver_rejects_job,
    "orphan_results": quality.orphan_results_job,
    "athletes_without_results": quality.athletes_without_results_job,
    "report_medal_counts": reports.report_medal_counts_job,
    "report_country_summary": reports.report_country_summary_job,
    "report_sport_summary": reports.report_sport_summary_job,
    "report_top_performers": reports.report_top_performers_job,
    "report_top_countries": reports.report_top_countries_job,
    "report_medals_by_type": reports.report_medals_by_type_job,
    "report_athletes_by_sport": reports.report_athletes_by_sport_job,
    "report_medal_winners": reports.report_medal_winners_job,
    "report_medal_table": reports.report_medal_table_job,
    "report_recent_results": reports.report_recent_results_job,
    "report_sport_participation": reports.report_sport_participation_job,
    "medal_rank_positions": reports.medal_rank_positions_job,
    "report_athletes_enriched": reports.report_athletes_enriched_job,
    "report_events_enriched": reports.report_events_enriched_job,
    "report_orphan_events": reports.report_orphan_events_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(JOBS[name](spark, root), duck(root), reference_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_restated_medals_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(restated.country_medals_restated_job(spark, root), duck(root), reference_sql("country_medals_restated"))


@pytest.mark.parametrize("name", ["country_analytics", "medal_trends", "athlete_performance_summary"])
def test_marts_on_odd_tables(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same_rows(getattr(gold, f"{name}_job")(spark, root), duck(root), reference_sql(name))
