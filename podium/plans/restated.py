"""Medal table per country before and after corrections to results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.config import MEDALS
from podium.functions.columns import count_where
from podium.operators.ranking import rank_rows
from podium.plans.silver import load_silver

PLACES = tuple(medal.lower() for medal in MEDALS)


def latest_versions(results: DataFrame) -> DataFrame:
    """``athlete_id`` and ``medal`` of each result as last sent; ties go to the smallest athlete, then medal."""
    newest = F.struct(-F.unix_micros("ingestion_timestamp"), "athlete_id", F.col("medal").isNull(), "medal")
    return results.groupBy("result_id").agg(F.min(newest).alias("v")).select("v.athlete_id", "v.medal")


def _medals_by_athlete(results: DataFrame, prefix: str = "") -> DataFrame:
    counts = [count_where(F.col("medal") == medal).alias(prefix + medal.lower()) for medal in MEDALS]
    return results.groupBy("athlete_id").agg(*counts)


def country_medals_restated(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Medals per country as published, repeats included, and with each result counted once.

    Results are counted per athlete before the join, so it has one row per athlete on
    either side. Both halves have a rank over all countries.
    """
    counted = _medals_by_athlete(results, "published_").join(_medals_by_athlete(latest_versions(results)), "athlete_id", "left")
    names = [prefix + place for prefix in ("published_", "") for place in PLACES]
    table = counted.join(athletes.select("athlete_id", "country_noc"), "athlete_id").groupBy("country_noc")
    table = table.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
    for prefix in ("published_", ""):
        gold, silver, bronze = (F.col(prefix + place) for place in PLACES)
        table = table.withColumn(f"{prefix}total", gold + silver + bronze)
        order = [F.col(f"{prefix}total").desc(), gold.desc(), F.col("country_noc").asc_nulls_last()]
        table = rank_rows(table, f"{prefix}rank", order)
    columns = [f"{prefix}{x}" for prefix in ("published_", "") for x in (*PLACES, "total", "rank")]
    return table.select("country_noc", *columns)


def country_medals_restated_job(spark: SparkSession, root: str) -> DataFrame:
    """How corrections and repeated deliveries change the medal table."""
    athletes, results = load_silver(spark, root)
    return country_medals_restated(results, athletes)
