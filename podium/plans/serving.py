"""Serving tables for applications: a consistent reload of the report tables and the
operational athlete table kept in step with silver.

Serving tables are stored as numbered snapshots under ``<serving>/snapshot=<n>/<table>``.
A reload writes every table of a new snapshot (parents before children) and then
appends one commit record to ``<serving>/_commits``; readers always open the newest
committed snapshot. Readers therefore see the old tables or the new ones, never a mix,
and a reload that fails before its commit leaves the served content unchanged.

The operational athlete table is stored in buckets, of which a merge rewrites only those
with changed athletes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import config
from podium.operators.cleaning import require_columns
from podium.operators.dedup import dedup_latest
from podium.operators.ranking import global_row_number
from podium.plans.reports import medal_counts, medal_rank_positions
from podium.plans.silver import clean_athletes, silver_athletes
from podium.session import ensure_checkpoint_dir, run_dir
from podium.sources.buckets import Buckets, merge, newest
from podium.sources.lakehouse import read_written
from podium.sources.tables import read_table
from podium.sources.topics import write_topic_log
from podium.streaming.messages import MESSAGE_TIME_FORMAT

COMMITS = "_commits"
DIM = "athlete_dim"
UPDATES_TOPIC = "athlete_updates"
DIM_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        *(T.StructField(name, T.StringType()) for name in ("name", "sex", "country_noc")),
        *(T.StructField(name, T.DoubleType()) for name in ("height", "weight")),
    ]
)
DIM_COLUMNS = DIM_SCHEMA.names
# Athletes for each bucket of the operational table.
BUCKET_ROWS = 1_000_000


def current_snapshot(spark: SparkSession, serving: str) -> int | None:
    """Number of the newest committed snapshot, or None before the first commit."""
    commits = read_written(spark, f"{serving}/{COMMITS}")
    return commits.agg(F.max("snapshot")).first()[0] if commits else None


def read_serving(spark: SparkSession, serving: str, table: str, snapshot: int | None = None) -> DataFrame:
    """A serving table as of the newest (or the given) committed snapshot."""
    n = snapshot if snapshot is not None else current_snapshot(spark, serving)
    if n is None:
        raise ValueError(f"no committed snapshot under {serving}")
    return spark.read.parquet(f"{serving}/snapshot={n}/{table}")


def commit_snapshot(spark: SparkSession, serving: str, tables: Mapping[str, DataFrame], as_of: datetime) -> int:
    """Write all ``tables`` (in the given order) as a new snapshot, then commit it at once."""
    previous = current_snapshot(spark, serving)
    n = 1 if previous is None else previous + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{serving}/snapshot={n}/{name}")
    record = spark.createDataFrame([(n, as_of)], "snapshot int, committed_as_of timestamp")
    record.write.mode("append").parquet(f"{serving}/{COMMITS}")
    return n


def serving_reload(
    roster: DataFrame, events: DataFrame, serving: str, as_of: datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Replace the served athletes, results and medal summary together.

    Results whose athlete is missing from the roster are left out so the served tables
    keep their foreign key; the summary ranks countries within each medal value.
    Returns the row count of each served table, read back after the commit.
    """
    spark = roster.sparkSession
    known = F.col("athlete_id").isNull()
    loadable = events.where(known).unionByName(events.join(roster.select("athlete_id"), "athlete_id", "left_semi").select(*events.columns))
    summary = medal_rank_positions(medal_counts(events)).withColumn("created_at", F.lit(as_of))
    tables = {"athlete_bio": roster, "athlete_events": loadable, "medal_summary": summary}
    n = commit_snapshot(spark, serving, tables, as_of)
    parts = [
        read_serving(spark, serving, name, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def store_athlete_dim(spark: SparkSession, path: str, athletes: DataFrame) -> Buckets:
    """Store an operational athlete table in buckets of about ``BUCKET_ROWS`` athletes, as version 0."""
    buckets = Buckets(path, 1 + athletes.count() // BUCKET_ROWS)
    buckets.write(athletes.select(*DIM_COLUMNS).withColumn("bucket", buckets.of("athlete_id")), DIM, 0)
    buckets.commit(spark, 0, range(buckets.number))
    return buckets


def read_athlete_dim(spark: SparkSession, buckets: Buckets) -> DataFrame:
    return buckets.read(spark, DIM, DIM_SCHEMA, buckets.versions(spark))


def athlete_versions(bronze: DataFrame) -> DataFrame:
    """Each load cleaned on its own: at most one row per load and athlete, by the rules of the silver athletes."""
    newest = dedup_latest(clean_athletes(bronze), ["ingestion_timestamp", "athlete_id"], [], config.ATHLETE_TIE_ORDER)
    return newest.transform(require_columns, config.ATHLETE_REQUIRED)


def merge_loads(spark: SparkSession, buckets: Buckets, loads: DataFrame, version: int) -> DataFrame:
    """Merge cleaned loads into the stored athlete table in time order; returns what each inserted or changed.

    ``loads`` may be the newest load or a backlog of several: every athlete's rows are compared
    with the stored row and with each other, so the work doesn't grow with the number of
    loads. Only buckets that hold a changed athlete are written. An athlete's newest row then is the stored one.
    """
    ensure_checkpoint_dir(spark)
    held = F.struct(*DIM_COLUMNS[1:]).alias("held")
    stored = buckets.read(spark, DIM, DIM_SCHEMA, newest(buckets.log(spark), before=version), buckets.touched(loads.select("athlete_id")))
    rows = loads.select("athlete_id", F.col("ingestion_timestamp").alias("load_time"), "sport", held)
    known = stored.select("athlete_id", held).join(loads.select("athlete_id").distinct(), "athlete_id", "left_semi")
    in_time = Window.partitionBy("athlete_id").orderBy(F.col("load_time").asc_nulls_first())
    before = rows.unionByName(known, allowMissingColumns=True).withColumns({"before": F.lag("held").over(in_time)})
    changed = before.where("load_time IS NOT NULL AND NOT held <=> before")
    status = F.when(F.col("before").isNull(), "registered").otherwise("updated_profile").alias("status")
    changes = changed.select("load_time", "athlete_id", status, "held.*", "sport").checkpoint()
    last = F.max_by(F.struct(*DIM_COLUMNS[1:]), "load_time").alias("held")
    merge(spark, buckets, DIM, changes.groupBy("athlete_id").agg(last).select("athlete_id", "held.*"), "athlete_id", version)
    return changes


def change_messages(changes: DataFrame) -> DataFrame:
    """Changed athletes as messages of the athlete-updates topic, keyed by the athlete's text id."""
    key = F.concat(F.lit("ATH"), F.col("athlete_id").cast("string"))
    sent = F.col("load_time").alias("timestamp")
    fields = F.struct(key.alias("athlete_id"), "name", F.col("country_noc").alias("country"), "sport", "status", sent)
    value = F.to_json(fields, {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"})
    return global_row_number(changes.select("load_time", "athlete_id", key.alias("key"), value.alias("value")), ["load_time", "athlete_id"], "seq")


def report_serving_reload_job(spark: SparkSession, root: str) -> DataFrame:
    serving = run_dir(spark, "report_serving")
    return serving_reload(read_table(spark, root, "athlete_roster"), read_table(spark, root, "athlete_events"), serving)


def athlete_dim_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge silver athletes into the stored athlete table and serve the merged table."""
    buckets = store_athlete_dim(spark, run_dir(spark, "athlete_dim"), read_table(spark, root, DIM))
    merge(spark, buckets, DIM, silver_athletes(read_table(spark, root, "athlete_bio")).select(*DIM_COLUMNS), "athlete_id", 1)
    return read_athlete_dim(spark, buckets)


def athlete_dim_change_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all athlete loads into the stored athlete table and publish what each of them changed."""
    base = run_dir(spark, "athlete_changes")
    buckets = store_athlete_dim(spark, f"{base}/serving", read_table(spark, root, DIM))
    changes = merge_loads(spark, buckets, athlete_versions(read_table(spark, root, "athlete_bio")), 1)
    write_topic_log(change_messages(changes), base, UPDATES_TOPIC, config.DEFAULT_AS_OF)
    return changes
