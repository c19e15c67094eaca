"""Quality checks over the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import config
from podium.operators.dedup import dedup_any, dedup_latest
from podium.operators.joins import childless_rows, orphan_rows
from podium.operators.quality import column_completeness, duplicate_keys, key_profile, value_distribution
from podium.plans.silver import load_silver, silver_results
from podium.sources.tables import read_table


def bronze_validation(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Row counts, rows lacking an athlete id and distinct ids of both bronze tables; warns only."""
    return key_profile(athletes, "athlete_bio", "athlete_id").unionByName(
        key_profile(results, "athlete_event_results", "athlete_id")
    )


def bronze_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return bronze_validation(
        read_table(spark, root, "athlete_bio", ["athlete_id"]),
        read_table(spark, root, "athlete_event_results", ["athlete_id"]),
    )


def duplicate_athlete_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Athlete ids held by several bronze rows, with distinct rows and loads among them."""
    bronze = read_table(spark, root, "athlete_bio")
    return duplicate_keys(bronze, "athlete_id", [F.count_distinct("ingestion_timestamp").alias("loads")])


def duplicate_result_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Result ids held by several bronze rows; ``exact_repeat`` when the copies are identical."""
    bronze = read_table(spark, root, "athlete_event_results")
    return duplicate_keys(bronze, "result_id").withColumn("exact_repeat", F.col("distinct_rows") == 1)


def medal_value_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per cleaned medal value in silver results; no medal is labelled 'No Medal'."""
    silver = silver_results(read_table(spark, root, "athlete_event_results"))
    return value_distribution(silver, "medal", null_label="No Medal", label="medal_label")


def bronze_medal_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw medal value in bronze results, before any cleaning."""
    return value_distribution(read_table(spark, root, "athlete_event_results", ["medal"]), "medal")


def athlete_column_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return column_completeness(read_table(spark, root, "athlete_bio"), config.COMPLETENESS_THRESHOLD)


def result_column_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return column_completeness(read_table(spark, root, "athlete_event_results"), config.COMPLETENESS_THRESHOLD)


def latest_athlete_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest raw row per non-NULL athlete id, ties broken by the athlete tie order."""
    bronze = read_table(spark, root, "athlete_bio").where(F.col("athlete_id").isNotNull())
    return dedup_latest(bronze, ["athlete_id"], ["ingestion_timestamp"], config.ATHLETE_TIE_ORDER)


def any_athlete_row_job(spark: SparkSession, root: str) -> DataFrame:
    """One whole raw row per athlete id (NULL being one id), for loads without a load time."""
    return dedup_any(read_table(spark, root, "athlete_bio"), ["athlete_id"])


def orphan_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver results naming no silver athlete."""
    athletes, results = load_silver(spark, root)
    bound = read_table(spark, root, "athlete_bio", ["athlete_id"]).count()
    orphans = orphan_rows(results, athletes, "athlete_id", parent_rows_bound=bound)
    return orphans.select("result_id", "athlete_id", "sport", "medal", "timestamp")


def athletes_without_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver athletes that no silver result names."""
    athletes, results = load_silver(spark, root)
    return childless_rows(athletes, results, "athlete_id").select("athlete_id", "name", "country_noc", "sport")
