"""The batch lakehouse: bronze landing, silver and gold publishing, audits and the
daily refresh that runs them in order.

Tables live in ``<lake>/<layer>/<table>`` folders of Snappy Parquet. Every write
overwrites its table, so running a job twice with the same inputs and ``as_of`` gives
the same tables. Row counts are measured while writing, not by re-reading.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import config
from podium.plans import gold
from podium.plans.quality import bronze_validation
from podium.plans.silver import quality_gate, silver_athletes, silver_results
from podium.session import run_dir
from podium.sources.csv import ATHLETE_LANDING_SCHEMA, CSV_OPTIONS, RESULT_LANDING_SCHEMA, read_csv, write_csv
from podium.sources.lakehouse import read_back, write_observed, write_table
from podium.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

BRONZE_SCHEMAS = {"athlete_bio": ATHLETE_LANDING_SCHEMA, "athlete_event_results": RESULT_LANDING_SCHEMA}


class QualityGateError(RuntimeError):
    """The silver tables failed the quality gate; nothing was written."""


def layer_path(lake: str, layer: str, table: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{table}"


def land_bronze(landing: DataFrame, schema: T.StructType, as_of: datetime, source_name: str) -> DataFrame:
    """Raw landing rows plus ``ingestion_timestamp`` and ``source_file``; nothing is cleaned.

    Fails before anything is written when a landing column is missing.
    """
    missing = [f.name for f in schema.fields if f.name not in landing.columns]
    if missing:
        raise ValueError(f"landing rows lack required columns: {missing}")
    typed = landing.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return typed.withColumns({"ingestion_timestamp": F.lit(as_of), "source_file": F.lit(source_name)})


def bronze_ingest(
    landing: DataFrame, lake: str, table: str, as_of: datetime = config.DEFAULT_AS_OF, source_name: str | None = None
) -> int:
    """Land one load into ``<lake>/bronze/<table>``, replacing it; returns the row count."""
    rows = land_bronze(landing, BRONZE_SCHEMAS[table], as_of, source_name or table)
    return write_observed(rows, layer_path(lake, "bronze", table))


def warn_of_missing_ids(profile: DataFrame) -> list:
    """Log the bronze tables that hold rows without an athlete id; returns the profile's rows."""
    rows = profile.collect()
    for row in rows:
        if row["null_athlete_ids"]:
            log.warning("%s: %d rows without athlete_id", row["table_name"], row["null_athlete_ids"])
    return rows


def landing_to_bronze(spark: SparkSession, landing: str, lake: str, as_of: datetime = config.DEFAULT_AS_OF) -> list:
    """Land ``<landing>/<table>.csv`` of both bronze tables, then validate them (warnings only).

    The headers of both files are checked first, so a missing column leaves both tables
    as they were. Columns may stand in any order, and others are ignored. Returns the
    validation's rows.
    """
    files = {}
    for table, schema in BRONZE_SCHEMAS.items():
        path = f"{landing.rstrip('/')}/{table}.csv"
        found = spark.read.options(**CSV_OPTIONS).csv(path).columns
        missing = set(schema.names) - set(found)
        if missing:
            raise ValueError(f"{path} lacks required columns: {sorted(missing)}")
        in_file = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in found]
        files[table] = read_csv(spark, path, T.StructType(in_file))
    for table, rows in files.items():
        bronze_ingest(rows, lake, table, as_of, f"{table}.csv")
    return warn_of_missing_ids(bronze_validation(*[read_back(spark, layer_path(lake, "bronze", t)) for t in files]))


def silver_publish(
    athletes_bronze: DataFrame,
    results_bronze: DataFrame,
    lake: str,
    as_of: datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Clean both bronze tables, gate them, then overwrite both silver tables.

    The gate is one aggregate per table, and a failed one raises before either write. For
    results it scans two columns, so they are not kept for the write; athletes are, since
    they cost a shuffle. Results are written one folder per event year, NULL years included.
    """
    spark = athletes_bronze.sparkSession
    athletes = silver_athletes(athletes_bronze, as_of).persist()
    results = silver_results(results_bronze, as_of)
    try:
        gate = quality_gate(athletes, results).collect()
        if not all(r["passed"] for r in gate):
            raise QualityGateError(f"silver quality gate failed: {[r.asDict() for r in gate]}")
        a_path = layer_path(lake, "silver", "athlete_bio")
        r_path = layer_path(lake, "silver", "athlete_event_results")
        a_rows = write_observed(athletes, a_path)
        # Rebalance on the partition column so each year's folder gets a few large files
        # (a dominant year is still split across tasks) instead of one file per task.
        r_rows = write_observed(results.hint("rebalance", "event_year"), r_path, partition_by=["event_year"])
    finally:
        athletes.unpersist()
    years = read_back(spark, r_path).select("event_year").distinct().count()
    schema = "table_name string, row_count bigint, partitions bigint"
    return spark.createDataFrame([("athlete_bio", a_rows, 0), ("athlete_event_results", r_rows, years)], schema)


def gold_publish(
    athletes: DataFrame, results: DataFrame, lake: str, as_of: datetime = config.DEFAULT_AS_OF,
    skip_empty: bool = False,
) -> DataFrame:
    """Build the six marts from silver tables and overwrite each gold table.

    The counted results feed all six marts, so they are persisted once. Empty marts are
    written with their full schema unless ``skip_empty``.
    """
    spark = athletes.sparkSession
    joined = gold.counted_results_with_athletes(results, athletes).persist()

    def publish(name: str) -> tuple[str, int]:
        mart = gold.MARTS[name](joined, as_of)
        if skip_empty and mart.isEmpty():
            return name, 0
        return name, write_observed(mart, layer_path(lake, "gold", name))

    try:
        # The marts are independent jobs over the same persisted rows; submitting them
        # together lets the scheduler overlap them instead of running six in a row.
        with ThreadPoolExecutor(max_workers=len(gold.MARTS)) as pool:
            counts = list(pool.map(publish, gold.MARTS))
    finally:
        joined.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def gold_audit(spark: SparkSession, lake: str, names: Sequence[str] = config.GOLD_TABLES) -> DataFrame:
    """Read every gold table back: ``readable`` and its ``row_count`` (NULL when unreadable).

    Each table is opened and counted as its own small job; the jobs run concurrently and
    only one row per table reaches the driver.
    """

    def audit(name: str) -> tuple[str, bool, int | None]:
        try:
            table = read_back(spark, layer_path(lake, "gold", name))
            return name, True, table.agg(F.count(F.lit(1))).first()[0]
        except (PySparkException, Py4JJavaError):  # missing, or damaged files
            return name, False, None

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        rows = list(pool.map(audit, names))
    return spark.createDataFrame(rows, "table_name string, readable boolean, row_count bigint")


def register_views(spark: SparkSession, lake: str, layer: str = "gold", names: Sequence[str] = config.GOLD_TABLES) -> None:
    """Register each written table of a layer as a temporary view for ``spark.sql``.

    For example, after publishing gold:
    ``spark.sql("SELECT country_noc, total_medals FROM country_analytics WHERE medal_rank <= 10")``.
    """
    for name in names:
        read_back(spark, layer_path(lake, layer, name)).createOrReplaceTempView(name)


def daily_refresh(
    spark: SparkSession, athletes_bronze: DataFrame, results_bronze: DataFrame, lake: str,
    as_of: datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Validate bronze (warn only), publish silver, publish gold, audit gold; in that order.

    A failing step raises and later layers are left untouched. Returns one row per table
    with its layer and row count. Streaming checkpoints are never touched.
    """
    profile = warn_of_missing_ids(bronze_validation(athletes_bronze, results_bronze))
    silver = silver_publish(athletes_bronze, results_bronze, lake, as_of).collect()
    silver_athletes_table = read_back(spark, layer_path(lake, "silver", "athlete_bio"))
    silver_results_table = read_back(spark, layer_path(lake, "silver", "athlete_event_results"))
    gold_counts = gold_publish(silver_athletes_table, silver_results_table, lake, as_of).collect()
    audit = gold_audit(spark, lake).collect()
    unreadable = [r["table_name"] for r in audit if not r["readable"]]
    if unreadable:
        raise RuntimeError(f"gold tables not readable after publishing: {unreadable}")
    rows = [("bronze", r["table_name"], r["row_count"]) for r in profile]
    rows += [("silver", r["table_name"], r["row_count"]) for r in silver]
    rows += [("gold", r["table_name"], r["row_count"]) for r in gold_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def layer_storage(spark: SparkSession, lake: str, refresh: DataFrame) -> DataFrame:
    """Tables, data files, bytes and rows per layer.

    Files are listed by Spark's ``binaryFile`` source reading only ``path`` and
    ``length`` (never the content); only Parquet data files count, not markers or
    metadata. Tables and rows come from the refresh report.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(lake)
        .select("path", "length")
    )
    # The last such folder is the layer; the lake itself may lie below one of that name.
    layer = F.regexp_extract("path", r"^.*/(bronze|silver|gold)/", 1)
    per_layer = files.groupBy(layer.alias("layer")).agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("length").alias("bytes")
    )
    tables = refresh.groupBy("layer").agg(F.count(F.lit(1)).alias("tables"), F.sum("row_count").alias("rows"))
    joined = tables.join(per_layer, "layer", "left")
    return joined.select(
        "layer", "tables",
        F.coalesce("data_files", F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.col("rows").cast("bigint").alias("rows"),
    )


# Jobs over a folder of stored tables; each run writes under a fresh folder of the
# session's shared checkpoint folder.


def _land_stored_table(spark: SparkSession, root: str, table: str, purpose: str) -> DataFrame:
    """Land a stored table as one bronze load and read the bronze table back.

    The stored file's own columns are checked against the landing schema (an explicit
    read schema alone would fill a missing column with NULLs), then cast to it.
    """
    lake = run_dir(spark, purpose)
    landing = spark.read.parquet(table_path(root, table))
    bronze_ingest(landing, lake, table, source_name=f"{table}.parquet")
    return read_back(spark, layer_path(lake, "bronze", table))


def bronze_ingest_athletes_job(spark: SparkSession, root: str) -> DataFrame:
    return _land_stored_table(spark, root, "athlete_bio", "bronze_ingest_athletes")


def bronze_ingest_results_job(spark: SparkSession, root: str) -> DataFrame:
    return _land_stored_table(spark, root, "athlete_event_results", "bronze_ingest_results")


def landing_csv_athletes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the athlete landing columns as CSV and read them back under the explicit schema."""
    folder = run_dir(spark, "landing_csv_athletes")
    write_csv(read_table(spark, root, "athlete_bio", [f.name for f in ATHLETE_LANDING_SCHEMA.fields]), folder)
    return read_csv(spark, folder, ATHLETE_LANDING_SCHEMA)


def silver_publish_job(spark: SparkSession, root: str) -> DataFrame:
    lake = run_dir(spark, "silver_publish")
    return silver_publish(read_table(spark, root, "athlete_bio"), read_table(spark, root, "athlete_event_results"), lake)


def _gold_from_root(spark: SparkSession, root: str, lake: str) -> DataFrame:
    athletes = silver_athletes(read_table(spark, root, "athlete_bio"))
    results = silver_results(read_table(spark, root, "athlete_event_results"))
    return gold_publish(athletes, results, lake)


def gold_publish_job(spark: SparkSession, root: str) -> DataFrame:
    return _gold_from_root(spark, root, run_dir(spark, "gold_publish"))


def gold_audit_job(spark: SparkSession, root: str) -> DataFrame:
    lake = run_dir(spark, "gold_audit")
    _gold_from_root(spark, root, lake).collect()
    return gold_audit(spark, lake)


def daily_lakehouse_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    lake = run_dir(spark, "daily_lakehouse_refresh")
    return daily_refresh(
        spark, read_table(spark, root, "athlete_bio"), read_table(spark, root, "athlete_event_results"), lake
    )


def layer_storage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the two tables as the bronze layer, refresh silver and gold, and measure storage."""
    lake = run_dir(spark, "layer_storage_report")
    for table in ("athlete_bio", "athlete_event_results"):
        write_table(read_table(spark, root, table), layer_path(lake, "bronze", table))
    refresh = daily_refresh(
        spark,
        read_back(spark, layer_path(lake, "bronze", "athlete_bio")),
        read_back(spark, layer_path(lake, "bronze", "athlete_event_results")),
        lake,
    )
    return layer_storage(spark, lake, refresh)
