"""Gold layer: the joined result table and the six marts built from it.

Results are counted per athlete, sport, medal and year before they are joined to athletes,
so an athlete with very many results is few rows by then. Every mart is one
``groupBy().agg()`` over these counted rows, or over single joined ones. Distinct
counts are exact; ``approx_*`` variants use mergeable sketches for very large inputs.
Ratios are rounded on exact decimals, and the only unpartitioned window (the country
rank) runs on the aggregated rows, one per country.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import config
from podium.functions.columns import bmi, classify, exact_ratio, sql_text
from podium.operators.joins import join_dimension
from podium.operators.ranking import period_growth, rank_rows
from podium.plans.silver import load_silver
from podium.sources.tables import read_table

JOINED_COLUMNS = (
    "result_id", "athlete_id", "sport", "medal", "timestamp", "event_year", "season", "is_medalist",
    "name", "sex", "country_noc", "height", "weight", "age", "athlete_sport", "data_quality_score",
)

# performance_category thresholds, checked in order.
ELITE_GOLDS = 3
TIERS = ((3, "High Performer"), (1, "Medalist"))
HEIGHT_BANDS = ((180, "Tall"), (170, "Medium"))
WEIGHT_BANDS = ((80, "Heavy"), (65, "Medium"))
# Sketch size for approximate distinct counts: exact below 2^14 values, about 0.8% error above.
THETA_LG_ENTRIES = 14


def results_with_athletes(results: DataFrame, athletes: DataFrame, athlete_rows_bound: int | None = None) -> DataFrame:
    """Inner join of silver results to silver athletes on ``athlete_id``.

    ``sport`` is the result's sport, ``athlete_sport`` the athlete's. Silver athletes
    are at most as many as bronze athlete rows; pass that count as
    ``athlete_rows_bound`` to broadcast them when it is small. Otherwise hot athletes
    are cut into pieces (see ``skew_join``).
    """
    dim = athletes.select(
        "athlete_id", "name", "sex", "country_noc", "height", "weight", "age",
        F.col("sport").alias("athlete_sport"), "data_quality_score",
    )
    facts = results.select("result_id", "athlete_id", "sport", "medal", "timestamp", "event_year", "season", "is_medalist")
    joined = join_dimension(facts, dim, "athlete_id", dim_rows_bound=athlete_rows_bound, salt_columns=["result_id"])
    return joined.select(*JOINED_COLUMNS)


def counted_results_with_athletes(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """What the marts need of ``results_with_athletes``: equal rows once, with their number in ``results``."""
    counted = results.groupBy("athlete_id", "sport", "medal", "event_year", "is_medalist").agg(F.count(F.lit(1)).alias("results"))
    dim = athletes.select("athlete_id", "name", "sex", "country_noc", "height", "weight", "data_quality_score")
    return counted.join(dim, "athlete_id")


def _counted(joined: DataFrame) -> DataFrame:
    return joined if "results" in joined.columns else joined.withColumn("results", F.lit(1).cast("long"))


def _events(condition: str = "true") -> F.Column:
    """Results that meet a condition, over counted rows; 0 for none."""
    return F.expr(f"coalesce(sum(CASE WHEN {condition} THEN results ELSE 0L END), 0L)")


def _mean(column: str) -> F.Column:
    """Mean over results that have the value; NULL if none has.

    Values are added up as decimals, so the mean doesn't depend on how rows are partitioned.
    """
    total = F.sum(F.col(column).cast("decimal(20,9)") * F.col("results").cast("decimal(17,0)"))
    return F.try_divide(total.cast("double"), F.sum(F.when(F.col(column).isNotNull(), F.col("results"))))


def _medal_tally() -> list[F.Column]:
    """gold, silver, bronze and total medals."""
    tally = [_events(f"medal = {sql_text(medal)}").alias(f"{medal.lower()}_medals") for medal in config.MEDALS]
    return [*tally, _events("is_medalist").alias("total_medals")]


def athlete_performance_summary(joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per athlete: medal tally, distinct sports, mean measurements, efficiency and tier."""
    g = _counted(joined).groupBy("athlete_id", "name", "sex", "country_noc").agg(
        _events().alias("total_events"),
        F.count_distinct("sport").alias("sports_participated"),
        *_medal_tally(),
        _mean("height").alias("height"),
        _mean("weight").alias("weight"),
        F.max("data_quality_score").alias("data_quality_score"),
    )
    tier = F.when(F.col("gold_medals") >= ELITE_GOLDS, F.lit("Elite")).otherwise(
        classify("total_medals", TIERS, "Participant")
    )
    return g.withColumns(
        {
            "created_at": F.lit(as_of),
            "medal_efficiency": exact_ratio("total_medals", "total_events", 3),
            "performance_category": tier,
        }
    )


def country_analytics(joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per country: reach, tally, mean measurements, ratios and a total medal rank."""
    g = _counted(joined).groupBy("country_noc").agg(
        F.count_distinct("athlete_id").alias("total_athletes"),
        F.count_distinct("sport").alias("sports_represented"),
        _events().alias("total_events"),
        *_medal_tally(),
        _mean("height").alias("avg_height"),
        _mean("weight").alias("avg_weight"),
    )
    return ranked_countries(g, as_of)


def ranked_countries(countries: DataFrame, as_of: datetime) -> DataFrame:
    """Countries with their reach, tally and means, plus the ratios and the rank."""
    g = countries.withColumns(
        {
            "created_at": F.lit(as_of),
            "medals_per_athlete": exact_ratio("total_medals", "total_athletes", 2),
            "gold_medal_ratio": exact_ratio("gold_medals", "total_medals + 1", 3),
        }
    )
    order = [F.col("total_medals").desc(), F.col("gold_medals").desc(), F.col("country_noc").asc_nulls_last()]
    return rank_rows(g, "medal_rank", order)


def sport_analytics(joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per result sport: reach, rows by sex, medals and competitiveness."""
    g = _counted(joined).groupBy("sport").agg(
        F.count_distinct("athlete_id").alias("total_athletes"),
        F.count_distinct("country_noc").alias("countries_represented"),
        _events().alias("total_events"),
        _events("sex = 'Male'").alias("male_participants"),
        _events("sex = 'Female'").alias("female_participants"),
        _events("is_medalist").alias("total_medals"),
        _mean("height").alias("avg_height"),
        _mean("weight").alias("avg_weight"),
    )
    return rated_sports(g, as_of)


def rated_sports(sports: DataFrame, as_of: datetime) -> DataFrame:
    """Sports with their reach, tally and means, plus the ratios."""
    return sports.withColumns(
        {
            "created_at": F.lit(as_of),
            "gender_ratio_male": exact_ratio("male_participants", "total_athletes", 2),
            "gender_ratio_female": exact_ratio("female_participants", "total_athletes", 2),
            "competitiveness_score": exact_ratio("countries_represented", "total_athletes", 1, scale=100),
        }
    )


def medal_trends(joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per games year and country: tally, athletes and change against the previous year."""
    if "event_year" not in joined.columns:
        joined = joined.withColumn("event_year", F.lit(None).cast("int"))
    g = (
        _counted(joined)
        .where(F.col("event_year").isNotNull())
        .groupBy("event_year", "country_noc")
        .agg(*_medal_tally(), F.count_distinct("athlete_id").alias("athletes_count"))
    )
    return with_growth(g, as_of)


def with_growth(years: DataFrame, as_of: datetime) -> DataFrame:
    """Years and countries with their tally, plus the change against the country's previous year."""
    g = years.withColumn("created_at", F.lit(as_of))
    return period_growth(g, ["country_noc"], "event_year", "total_medals", "prev_year_medals", "medal_growth", 1)


def physical_attributes_analysis(joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per sport, medal and sex: height and weight statistics, BMI of the means and bands."""
    measured = _counted(joined).where(F.col("height").isNotNull() & F.col("weight").isNotNull())
    return described_bodies(measured.groupBy("sport", "medal", "sex").agg(*body_sums()), as_of)


def body_sums() -> list[Column]:
    """Number, sums, sums of squares and range of heights and weights; those of parts of the rows add up.

    Counted rows weigh as many results as they stand for. Sums are exact decimals.
    """
    sums = [_events().alias("athlete_count")]
    for name in ("height", "weight"):
        value, results = f"CAST({name} AS DECIMAL(13,9))", "CAST(results AS DECIMAL(10,0))"
        sums += [F.expr(f"sum({value} * {results})").alias(f"{name}_sum"), F.expr(f"sum({value} * {value} * {results})").alias(f"{name}_squares")]
        sums += [F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}")]
    return sums


def _deviation(name: str) -> Column:
    """Sample standard deviation from ``body_sums``; NULL for a single result.

    Squares are taken around a value near the mean while all sums are still exact decimals, so
    nothing is lost where values differ little.
    """
    near = f"CAST({name}_sum / athlete_count AS DECIMAL(7,3))"
    total, number = f"CAST({name}_sum AS DECIMAL(27,9))", "CAST(athlete_count AS DECIMAL(18,0))"
    around = f"CAST({name}_squares - {near} * {total} * 2 + {near} * {near} * {number} AS DOUBLE)"
    off = f"(CAST({total} - {near} * {number} AS DOUBLE) / athlete_count)"
    return F.expr(f"CASE WHEN athlete_count > 1 THEN sqrt(greatest({around} - athlete_count * {off} * {off}, 0D) / (athlete_count - 1)) END")


def described_bodies(bodies: DataFrame, as_of: datetime) -> DataFrame:
    """Groups with their ``body_sums`` as means, deviations, ranges, BMI and bands."""
    columns = []
    for name in ("height", "weight"):
        mean = F.col(f"{name}_sum").cast("double") / F.col("athlete_count")
        columns += [mean.alias(f"avg_{name}"), _deviation(name).alias(f"stddev_{name}")]
    ranges = ("min_height", "max_height", "min_weight", "max_weight")
    return bodies.select("sport", "medal", "sex", "athlete_count", *columns, *ranges).withColumns(
        {
            "created_at": F.lit(as_of),
            "avg_bmi": F.round(bmi("avg_weight", "avg_height"), 1),
            "height_category": classify("avg_height", HEIGHT_BANDS, "Short"),
            "weight_category": classify("avg_weight", WEIGHT_BANDS, "Light"),
        }
    )


def overall_summary(
    joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF, dataset_name: str = config.DATASET_NAME
) -> DataFrame:
    """Exactly one row of totals, also on empty input."""
    return _counted(joined).agg(
        F.count_distinct("athlete_id").alias("total_unique_athletes"),
        F.count_distinct("country_noc").alias("total_countries"),
        F.count_distinct("sport").alias("total_sports"),
        _events().alias("total_events"),
        _events("is_medalist").alias("total_medal_events"),
    ).withColumns({"created_at": F.lit(as_of), "dataset_name": F.lit(dataset_name)})


def _approx_distinct(column: str) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, THETA_LG_ENTRIES))


def approx_overall_summary(
    joined: DataFrame, as_of: datetime = config.DEFAULT_AS_OF, dataset_name: str = config.DATASET_NAME
) -> DataFrame:
    """``overall_summary`` with sketch-based distinct counts.

    Theta sketches merge map-side like sums, so no per-value shuffle or row expansion is
    needed; below 2^14 distinct values the sketch is exact.
    """
    return _counted(joined).agg(
        _approx_distinct("athlete_id").alias("total_unique_athletes"),
        _approx_distinct("country_noc").alias("total_countries"),
        _approx_distinct("sport").alias("total_sports"),
        _events().alias("total_events"),
        _events("is_medalist").alias("total_medal_events"),
    ).withColumns({"created_at": F.lit(as_of), "dataset_name": F.lit(dataset_name)})


def approx_country_reach(joined: DataFrame) -> DataFrame:
    """Per country: sketch-based distinct athletes and sports, exact events and medals."""
    return _counted(joined).groupBy("country_noc").agg(
        _approx_distinct("athlete_id").alias("total_athletes"),
        _approx_distinct("sport").alias("sports_represented"),
        _events().alias("total_events"),
        _events("is_medalist").alias("total_medals"),
    )


def country_leaders(countries: DataFrame, k: int = 10) -> DataFrame:
    """The countries ranked 1..k in the country mart."""
    return countries.where(F.col("medal_rank") <= k).select("country_noc", "total_medals", "medal_rank")


def tier_distribution(athlete_summary: DataFrame) -> DataFrame:
    """Athletes per performance tier of the athlete mart."""
    return athlete_summary.groupBy("performance_category").agg(F.count(F.lit(1)).alias("athlete_count"))


MARTS = {
    "athlete_performance_summary": athlete_performance_summary,
    "country_analytics": country_analytics,
    "sport_analytics": sport_analytics,
    "medal_trends": medal_trends,
    "physical_attributes_analysis": physical_attributes_analysis,
    "overall_summary": overall_summary,
}


def joined_from_root(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Joined silver rows built from the bronze tables under ``root``."""
    athletes, results = load_silver(spark, root, as_of)
    bound = read_table(spark, root, "athlete_bio", ["athlete_id"]).count()
    return results_with_athletes(results, athletes, bound)


def _mart_rows(spark: SparkSession, root: str) -> DataFrame:
    athletes, results = load_silver(spark, root)
    return counted_results_with_athletes(results, athletes)


# Jobs over a folder of bronze tables (``athlete_bio``, ``athlete_event_results``).


def results_with_athletes_job(spark: SparkSession, root: str) -> DataFrame:
    return joined_from_root(spark, root)


def athlete_performance_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return athlete_performance_summary(_mart_rows(spark, root))


def country_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    return country_analytics(_mart_rows(spark, root))


def sport_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    return sport_analytics(_mart_rows(spark, root))


def medal_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return medal_trends(_mart_rows(spark, root))


def physical_attributes_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return physical_attributes_analysis(_mart_rows(spark, root))


def overall_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return overall_summary(_mart_rows(spark, root))


def approx_overall_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_overall_summary(_mart_rows(spark, root))


def approx_country_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_country_reach(_mart_rows(spark, root))


def country_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return country_leaders(country_analytics(_mart_rows(spark, root)))


def tier_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_distribution(athlete_performance_summary(_mart_rows(spark, root)))
