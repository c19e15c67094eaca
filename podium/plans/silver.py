"""Silver layer: cleaned athletes (one row per athlete) and cleaned results.

The order of the steps is part of the meaning: athletes are deduplicated before the
required-column filter, so an athlete whose newest row is unusable is removed rather
than falling back to an older row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium import config
from podium.operators.cleaning import (
    clean_text_columns,
    default_event_year,
    default_timestamp,
    flag_medalist,
    null_out_of_range,
    quality_score,
    recode_columns,
    require_columns,
    stamp_layer,
)
from podium.operators.dedup import dedup_any, dedup_latest
from podium.sources.tables import read_table

ATHLETE_COLUMNS = (
    "athlete_id", "name", "sex", "country_noc", "height", "weight", "sport", "age",
    "ingestion_timestamp", "source_file", "data_quality_score", "processed_timestamp", "data_layer",
)
RESULT_COLUMNS = (
    "result_id", "athlete_id", "sport", "medal", "timestamp", "event_year", "season",
    "ingestion_timestamp", "source_file", "is_medalist", "processed_timestamp", "data_layer",
)


def clean_athletes(bronze: DataFrame) -> DataFrame:
    """Bronze athlete rows with clean text, recoded sex and plausible measurements; every row stays."""
    return (
        bronze.transform(clean_text_columns, config.ATHLETE_TEXT_COLUMNS)
        .transform(recode_columns, {"sex": config.SEX_CODES})
        .transform(null_out_of_range, config.ATHLETE_RANGES)
    )


def silver_athletes(bronze: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean, deduplicate and score bronze athlete rows: one row per athlete id."""
    df = clean_athletes(bronze)
    if "ingestion_timestamp" in df.columns:
        ties = [c for c in config.ATHLETE_TIE_ORDER if c in df.columns]
        df = dedup_latest(df, ["athlete_id"], ["ingestion_timestamp"], ties)
    else:
        df = dedup_any(df, ["athlete_id"])
    df = (
        df.transform(require_columns, config.ATHLETE_REQUIRED)
        .transform(quality_score)
        .transform(stamp_layer, "silver", as_of)
    )
    return df.select(*[c for c in ATHLETE_COLUMNS if c in df.columns])


def silver_results(bronze: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean bronze result rows; results are not deduplicated."""
    df = (
        bronze.transform(clean_text_columns, config.RESULT_TEXT_COLUMNS)
        .transform(recode_columns, {"medal": config.MEDAL_CODES})
        .transform(require_columns, config.RESULT_REQUIRED)
        .transform(default_timestamp, "timestamp", as_of)
        .transform(default_event_year, as_of, config.EVENT_YEAR_RANGE)
        .transform(flag_medalist)
        .transform(stamp_layer, "silver", as_of)
    )
    return df.select(*[c for c in RESULT_COLUMNS if c in df.columns])


def load_silver(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Silver athletes and results built from the bronze tables under ``root``."""
    athletes = silver_athletes(read_table(spark, root, "athlete_bio"), as_of)
    results = silver_results(read_table(spark, root, "athlete_event_results"), as_of)
    return athletes, results


def silver_athletes_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver athlete table from ``<root>/athlete_bio.parquet``."""
    return silver_athletes(read_table(spark, root, "athlete_bio"))


def silver_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver result table from ``<root>/athlete_event_results.parquet``."""
    return silver_results(read_table(spark, root, "athlete_event_results"))


def quality_gate(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Measure both silver tables; ``passed`` only when each has at least one complete row.

    One aggregate per table; the caller decides whether to raise.
    """
    a = athletes.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("athlete_id").isNotNull() & F.col("name").isNotNull() & F.col("sex").isNotNull()).alias(
            "complete_rows"
        ),
        F.avg("data_quality_score").alias("avg_quality_score"),
    ).select(F.lit("athlete_bio").alias("table_name"), "*")
    r = results.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull()).alias("complete_rows"),
        F.lit(None).cast("double").alias("avg_quality_score"),
    ).select(F.lit("athlete_event_results").alias("table_name"), "*")
    both = a.unionByName(r)
    # The union has exactly two rows, so a window over all of it is cheap.
    passed = F.min("complete_rows").over(Window.partitionBy()) > 0
    return both.withColumn("passed", passed)


def silver_quality_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality gate over the silver tables built from ``root``."""
    athletes, results = load_silver(spark, root)
    return quality_gate(athletes, results)
