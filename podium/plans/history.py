"""What an athlete's profile was, load by load: profile versions, and changes between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium import config
from podium.functions.columns import nulls_last
from podium.plans.silver import clean_athletes
from podium.sources.tables import read_table

PROFILE_FIELDS = ("name", "sex", "country_noc", "height", "weight", "sport", "age")


def profiles_by_load(athletes: DataFrame) -> DataFrame:
    """``athlete_id``, ``ingestion_timestamp`` and ``profile``: what each load says of an athlete.

    Of several rows in one load, the first in the athlete tie order speaks for it. Rows
    without an id are left out.
    """
    first = F.min(nulls_last(*config.ATHLETE_TIE_ORDER)).alias("first")
    loads = athletes.where("athlete_id IS NOT NULL").groupBy("athlete_id", "ingestion_timestamp").agg(first)
    profile = F.struct(*[F.col(f"first.{name}").alias(name) for name in PROFILE_FIELDS])
    return loads.select("athlete_id", "ingestion_timestamp", profile.alias("profile"))


def athlete_history(bronze: DataFrame) -> DataFrame:
    """One row per athlete and profile version, with the time from which and until which it held.

    A version lasts over successive loads that say the same, NULL being equal to NULL. A
    profile that returns after a change is a new version.
    """
    in_time = Window.partitionBy("athlete_id").orderBy("ingestion_timestamp")
    loads = profiles_by_load(clean_athletes(bronze))
    changes = loads.withColumn("before", F.lag("profile").over(in_time)).where(~F.col("profile").eqNullSafe(F.col("before")))
    ends = F.lead("ingestion_timestamp").over(in_time)
    return changes.select(
        "athlete_id", F.row_number().over(in_time).alias("version"), "profile.*",
        F.col("ingestion_timestamp").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"),
    )


def reload_changes(bronze: DataFrame) -> DataFrame:
    """Athletes loaded more than once, and the raw profile fields that differ between first and last load."""
    loads = profiles_by_load(bronze).groupBy("athlete_id").agg(
        F.count("ingestion_timestamp").alias("loads"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
        F.min_by("profile", "ingestion_timestamp").alias("first"),
        F.max_by("profile", "ingestion_timestamp").alias("last"),
    )
    differs = [F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in PROFILE_FIELDS]
    changed = F.array_compact(F.array(*differs))
    return loads.where("loads >= 2").select(
        "athlete_id", "loads", "first_loaded", "last_loaded", changed.alias("changed_fields"), F.size(changed).alias("changed_count")
    )


def athlete_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every athlete's profile, from all bronze loads."""
    return athlete_history(read_table(spark, root, "athlete_bio"))


def athlete_reload_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Athletes whose re-sent loads changed their profile."""
    return reload_changes(read_table(spark, root, "athlete_bio"))
