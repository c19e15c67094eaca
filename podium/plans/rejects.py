"""Quarantine of the bronze rows that the silver layer leaves out, each with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium import config
from podium.functions.columns import nulls_last
from podium.operators.cleaning import clean_text_columns
from podium.operators.repeat import repeat_rows
from podium.plans.silver import clean_athletes
from podium.session import run_dir
from podium.sources.lakehouse import read_back, write_table
from podium.sources.tables import read_table

COLUMNS = ("table_name", "result_id", "athlete_id", "reason", "ingestion_timestamp", "source_file")


def athlete_rejects(bronze: DataFrame) -> DataFrame:
    """Athlete rows without an id, superseded by another row of their athlete, or without a name or sex.

    Rows are counted per athlete, load and file before they are compared, so an athlete
    loaded very often is one row per load from then on.
    """
    no_id = bronze.where("athlete_id IS NULL").select("athlete_id", F.lit("no athlete_id").alias("reason"), "ingestion_timestamp", "source_file")
    cleaned = clean_athletes(bronze).where("athlete_id IS NOT NULL")
    ties = [c for c in config.ATHLETE_TIE_ORDER if c != "source_file"]
    loads = cleaned.groupBy("athlete_id", "ingestion_timestamp", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min(nulls_last(*ties)).alias("best")
    )
    order = [F.col("ingestion_timestamp").desc(), F.col("best").asc(), F.col("source_file").asc_nulls_last()]
    newest = F.row_number().over(Window.partitionBy("athlete_id").orderBy(*order)) == 1
    loads = loads.withColumn("newest", newest)
    older = loads.withColumn("n", F.col("n") - F.col("newest").cast("int")).withColumn("reason", F.lit("superseded"))
    lacking = F.when(F.col("best.name").isNull(), "no name").when(F.col("best.sex").isNull(), "no sex")
    unusable = loads.where("newest").withColumn("n", F.lit(1).cast("long")).withColumn("reason", lacking).where("reason IS NOT NULL")
    names = ["athlete_id", "reason", "ingestion_timestamp", "source_file"]
    return no_id.unionByName(repeat_rows(older.unionByName(unusable).select(*names, "n"), "n"))


def result_rejects(bronze: DataFrame) -> DataFrame:
    """Result rows without an athlete id or, after cleaning, without a sport."""
    reason = F.when(F.col("athlete_id").isNull(), "no athlete_id").when(F.col("sport").isNull(), "no sport")
    return clean_text_columns(bronze, ["sport"]).withColumn("reason", reason).where("reason IS NOT NULL")


def silver_rejects(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """All bronze rows that the silver tables leave out; with these, each table's rows add up to its bronze rows."""
    left_out = athlete_rejects(athletes).withColumns({"table_name": F.lit("athlete_bio"), "result_id": F.lit(None).cast("long")})
    return left_out.select(*COLUMNS).unionByName(
        result_rejects(results).withColumn("table_name", F.lit("athlete_event_results")).select(*COLUMNS)
    )


def silver_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of both bronze tables and read it back."""
    path = f"{run_dir(spark, 'silver_rejects')}/quarantine"
    write_table(silver_rejects(read_table(spark, root, "athlete_bio"), read_table(spark, root, "athlete_event_results")), path)
    return read_back(spark, path)
