"""One master record per athlete, merged from all places that know athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import conform_columns
from podium.plans.silver import clean_athletes, silver_athletes
from podium.sources.tables import read_table
from podium.sources.topics import read_topic_log
from podium.streaming.messages import decode_profile_updates
from podium.streaming.profiles import latest_status

TYPES = {
    "athlete_id": "string", "name": "string", "sex": "string", "country": "string", "sport": "string",
    "height": "double", "weight": "double", "age": "int", "status": "string",
}
# Which column of each source gives which of the record's, the most trusted source first.
SOURCES = {
    "profile updates": {"country": "country", "status": "status"},
    "silver": {"country": "country_noc"},
    "operational table": {"country": "country_noc"},
    "roster": {"country": "country", "sex": "gender"},
}
COMPARED = ("name", "sex", "country", "sport")

# What ``master_records`` returns, over the queries that give the current status and the silver athletes.
REFERENCE_SQL = """
WITH status AS ({latest_status}),
silver AS ({silver_athletes}),
sources AS (
    SELECT 1 AS source, athlete_id, name, NULL AS sex, country, sport, NULL::DOUBLE AS height, NULL::DOUBLE AS weight, NULL::INTEGER AS age, status FROM status
    UNION ALL SELECT 2, 'ATH' || athlete_id, name, sex, country_noc, sport, height, weight, age, NULL FROM silver
    UNION ALL SELECT 3, 'ATH' || athlete_id, name, sex, country_noc, NULL, height, weight, NULL, NULL FROM athlete_dim WHERE athlete_id IS NOT NULL
    UNION ALL SELECT 4, athlete_id, name, gender, country, sport, height, weight, age, NULL FROM athlete_roster
),
trimmed AS (
    SELECT source, athlete_id, status, nullif(nullif(trim(name, ' '), ''), 'nan') AS name, nullif(nullif(trim(sex, ' '), ''), 'nan') AS sex,
           nullif(nullif(trim(country, ' '), ''), 'nan') AS country, nullif(nullif(trim(sport, ' '), ''), 'nan') AS sport,
           CASE WHEN height BETWEEN 100 AND 250 AND NOT isnan(height) THEN height END AS height,
           CASE WHEN weight BETWEEN 30 AND 200 AND NOT isnan(weight) THEN weight END AS weight,
           CASE WHEN age BETWEEN 12 AND 50 THEN age END AS age
    FROM sources
),
clean AS (
    SELECT * REPLACE (CASE WHEN sex IN ('M', 'male') THEN 'Male' WHEN sex IN ('F', 'female') THEN 'Female' ELSE sex END AS sex) FROM trimmed
)
SELECT athlete_id, arg_min(name, source) AS name, arg_min(sex, source) AS sex, arg_min(country, source) AS country, arg_min(sport, source) AS sport,
       arg_min(height, source) AS height, arg_min(weight, source) AS weight, arg_min(age, source) AS age, arg_min(status, source) AS status,
       count(DISTINCT source)::INTEGER AS source_count,
       ((count(DISTINCT name) > 1)::INTEGER + (count(DISTINCT sex) > 1)::INTEGER
        + (count(DISTINCT country) > 1)::INTEGER + (count(DISTINCT sport) > 1)::INTEGER)::INTEGER AS conflicts
FROM clean GROUP BY athlete_id
"""


def _text_id(df: DataFrame) -> DataFrame:
    """Numeric ids as 'ATH' and their digits, as messages and reports write them."""
    return df.withColumn("athlete_id", F.concat(F.lit("ATH"), F.col("athlete_id").cast("string")))


def master_records(status: DataFrame, silver: DataFrame, operational: DataFrame, roster: DataFrame) -> DataFrame:
    """One row for each athlete in any source; every field takes the first value in the order of trust.

    ``source_count`` is the number of sources that hold the athlete, ``conflicts`` that of the text fields in which
    they contradict each other after cleaning. Every source is cut to the same columns, so
    all are merged by one aggregate, which combines rows before they are shuffled.
    """
    rows = None
    for trust, (df, renamed) in enumerate(zip((status, _text_id(silver), _text_id(operational), roster), SOURCES.values(), strict=True)):
        spec = {name: (renamed.get(name, name), kind) for name, kind in TYPES.items() if renamed.get(name, name) in df.columns}
        own = conform_columns(df, spec).withColumnRenamed("country", "country_noc").transform(clean_athletes)
        own = own.withColumnRenamed("country_noc", "country").withColumn("trust", F.lit(trust))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("trust", c)))[c].alias(c) for c in list(TYPES)[1:]]
    sources = F.expr("CAST(bit_count(bit_or(shiftleft(1, trust))) AS INT)").alias("source_count")
    conflicts = sum(F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in COMPARED).alias("conflicts")
    return rows.where("athlete_id IS NOT NULL").groupBy("athlete_id").agg(*first, sources, conflicts)


def athlete_master_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Master records of all athletes in the stored tables and the profile topic."""
    status = latest_status(decode_profile_updates(read_topic_log(spark, root, "profile_messages")))
    silver = silver_athletes(read_table(spark, root, "athlete_bio"))
    return master_records(status, silver, read_table(spark, root, "athlete_dim"), read_table(spark, root, "athlete_roster"))
