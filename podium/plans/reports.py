"""Performance reports over the report tables (``athlete_roster``, ``athlete_events``).

Here a medal is any non-NULL medal value, the athlete key is text (``ATH<id>``), and
country is the result's own unless stated. Where a report joins results to the roster
it first aggregates results per athlete, so the join sees one row per athlete and a
prolific athlete cannot overload one task; counts stay exact because event ids are
unique and roster ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import drop_incomplete
from podium.operators.joins import join_dimension, orphan_rows
from podium.operators.ranking import rank_rows, top_k
from podium.sources.tables import read_table


def _mean_half_even(total: str, count: str, digits: int = 2) -> F.Column:
    """Exact decimal mean ``total / count`` rounded half to even; NULL when the count is 0."""
    q = F.try_divide(F.col(total), F.col(count).cast("decimal(20,0)"))
    return F.when(F.col(count) > 0, F.bround(q, digits).cast("double"))


def medal_counts(events: DataFrame) -> DataFrame:
    """Medal rows per result country and exact medal value."""
    return events.where(F.col("medal").isNotNull()).groupBy("country", "medal").agg(F.count(F.lit(1)).alias("count"))


def country_summary(events: DataFrame) -> DataFrame:
    """Per result country: distinct athletes, events, mean result (2 dp, half even), medals."""
    g = events.groupBy("country").agg(
        F.count_distinct("athlete_id").alias("total_athletes"),
        F.count("event_id").alias("total_events"),
        F.sum("result").alias("_sum"),
        F.count("result").alias("_n"),
        F.count("medal").alias("total_medals"),
    )
    return g.select(
        "country", "total_athletes", "total_events", _mean_half_even("_sum", "_n").alias("avg_performance"), "total_medals"
    )


def _per_athlete(events: DataFrame) -> DataFrame:
    """Result aggregates per athlete id: rows, events, medals and result statistics."""
    return events.groupBy("athlete_id").agg(
        F.count("event_id").alias("events"),
        F.count("medal").alias("medals"),
        F.sum("result").alias("result_sum"),
        F.count("result").alias("result_n"),
        F.min("result").alias("result_min"),
        F.max("result").alias("result_max"),
    )


def sport_summary(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster sport: athletes with results, mean, best (lowest) and worst result, medals."""
    joined = _per_athlete(events).join(roster.select("athlete_id", "sport"), "athlete_id")
    g = joined.groupBy("sport").agg(
        F.count(F.lit(1)).alias("total_athletes"),
        F.sum("result_sum").alias("_sum"),
        F.sum("result_n").alias("_n"),
        F.min("result_min").alias("best_result"),
        F.max("result_max").alias("worst_result"),
        F.sum("medals").alias("total_medals"),
    )
    return g.select(
        "sport",
        "total_athletes",
        _mean_half_even("_sum", "_n").alias("avg_result"),
        "best_result",
        "worst_result",
        "total_medals",
    )


def top_performers(events: DataFrame, roster: DataFrame, k: int = 20) -> DataFrame:
    """The k (athlete, result country) groups with most medal rows, with roster name and sport."""
    per_group = (
        events.where(F.col("medal").isNotNull())
        .groupBy("athlete_id", "country")
        .agg(F.count(F.lit(1)).alias("medal_count"))
    )
    joined = per_group.join(roster.select("athlete_id", "name", "sport"), "athlete_id")
    order = [F.col("medal_count").desc(), F.col("athlete_id").asc(), F.col("country").asc_nulls_last()]
    return top_k(joined, order, k).select("athlete_id", "name", "sport", "country", "medal_count")


def top_countries(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k result countries with most medal rows (from ``medal_counts``)."""
    totals = counts.groupBy("country").agg(F.sum("count").alias("total_medals"))
    return top_k(totals, [F.col("total_medals").desc(), F.col("country").asc_nulls_last()], k)


def medals_by_type(counts: DataFrame) -> DataFrame:
    """Medal rows per medal value over all countries."""
    return counts.groupBy("medal").agg(F.sum("count").alias("total"))


def athletes_by_sport(roster: DataFrame) -> DataFrame:
    """Roster athletes per sport."""
    return roster.groupBy("sport").agg(F.count(F.lit(1)).alias("athlete_count"))


def medal_winners(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Every roster athlete with at least one medal row, with roster details and medal count."""
    medals = (
        events.where(F.col("medal").isNotNull())
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("medal_count"))
    )
    return roster.select("athlete_id", "name", "country", "sport").join(medals, "athlete_id")


def medal_table(counts: DataFrame) -> DataFrame:
    """Gold, silver, bronze (exact values, 0 if absent) and total of every value per country.

    Conditional sums in one aggregate rather than a three-value pivot, so other medal
    spellings still count in the total.
    """
    def only(value: str) -> F.Column:
        return F.sum(F.when(F.col("medal") == value, F.col("count")).otherwise(F.lit(0)))

    return counts.groupBy("country").agg(
        only("Gold").alias("gold"),
        only("Silver").alias("silver"),
        only("Bronze").alias("bronze"),
        F.sum("count").alias("total"),
    )


def recent_results(events: DataFrame, roster: DataFrame, k: int = 10, roster_rows: int | None = None) -> DataFrame:
    """The k latest results of roster athletes (NULL dates last, ties by event id descending).

    ``roster_rows`` (the roster's row count) lets a small roster be broadcast; otherwise
    prolific athletes are cut into pieces for the join.
    """
    joined = join_dimension(
        events.select("event_id", "athlete_id", "event_name", "result", "medal", "event_date"),
        roster.select("athlete_id", "name", "country"),
        "athlete_id",
        dim_rows_bound=roster_rows,
        salt_columns=["event_id"],
    )
    order = [F.col("event_date").desc_nulls_last(), F.col("event_id").desc()]
    return top_k(joined, order, k).select("event_id", "event_name", "name", "country", "result", "medal", "event_date")


def sport_participation(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Per roster sport: athletes (with or without results), their events and their medals."""
    per_athlete = _per_athlete(events).select("athlete_id", "events", "medals")
    joined = roster.select("athlete_id", "sport").join(per_athlete, "athlete_id", "left")
    return joined.groupBy("sport").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("medals"), F.lit(0)).cast("bigint").alias("medals"),
    )


def medal_rank_positions(counts: DataFrame) -> DataFrame:
    """Position of each country within its medal value, by medal rows then country."""
    order = [F.col("count").desc(), F.col("country").asc_nulls_last()]
    return rank_rows(counts, "rank_position", order, by=["medal"])


def athletes_enriched(roster: DataFrame) -> DataFrame:
    """Complete roster rows, upper-cased name and country, with BMI (1 dp, half even)."""
    complete = drop_incomplete(roster)
    h = F.col("height").cast("decimal(20,0)")
    ratio = F.try_divide(F.col("weight").cast("decimal(20,0)") * F.lit(10000), h * h)
    return complete.withColumns(
        {
            "name": F.upper("name"),
            "country": F.upper("country"),
            "bmi": F.when(F.col("height") != 0, F.bround(ratio, 1).cast("double")),
        }
    )


def events_enriched(events: DataFrame) -> DataFrame:
    """Complete result rows (medal may be NULL), upper-cased event name and country, year and month."""
    complete = drop_incomplete(events, exempt=["medal"])
    return complete.withColumns(
        {
            "event_name": F.upper("event_name"),
            "country": F.upper("country"),
            "year": F.year("event_date"),
            "month": F.month("event_date"),
        }
    )


def orphan_events(events: DataFrame, roster: DataFrame, roster_rows: int | None = None) -> DataFrame:
    """Results whose athlete id is missing from the roster (exact text match)."""
    orphans = orphan_rows(events, roster, "athlete_id", parent_rows_bound=roster_rows)
    return orphans.select("event_id", "athlete_id", "event_name", "event_date")


# Jobs over a folder holding ``athlete_roster`` and ``athlete_events``.


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "athlete_events")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "athlete_roster")


def report_medal_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return medal_counts(_events(spark, root))


def report_country_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return country_summary(_events(spark, root))


def report_sport_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sport_summary(_events(spark, root), _roster(spark, root))


def report_top_performers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_performers(_events(spark, root), _roster(spark, root))


def report_top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(medal_counts(_events(spark, root)))


def report_medals_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return medals_by_type(medal_counts(_events(spark, root)))


def report_athletes_by_sport_job(spark: SparkSession, root: str) -> DataFrame:
    return athletes_by_sport(_roster(spark, root))


def report_medal_winners_job(spark: SparkSession, root: str) -> DataFrame:
    return medal_winners(_roster(spark, root), _events(spark, root))


def report_medal_table_job(spark: SparkSession, root: str) -> DataFrame:
    return medal_table(medal_counts(_events(spark, root)))


def report_recent_results_job(spark: SparkSession, root: str) -> DataFrame:
    roster = _roster(spark, root)
    return recent_results(_events(spark, root), roster, roster_rows=roster.count())


def report_sport_participation_job(spark: SparkSession, root: str) -> DataFrame:
    return sport_participation(_roster(spark, root), _events(spark, root))


def medal_rank_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return medal_rank_positions(medal_counts(_events(spark, root)))


def report_athletes_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    return athletes_enriched(_roster(spark, root))


def report_events_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    return events_enriched(_events(spark, root))


def report_orphan_events_job(spark: SparkSession, root: str) -> DataFrame:
    roster = _roster(spark, root)
    return orphan_events(_events(spark, root), roster, roster_rows=roster.count())


def report_tables(roster: DataFrame, events: DataFrame, folder: str) -> DataFrame:
    """The report job: enrich both tables, build four reports from them and write all six as CSV.

    Incomplete rows are dropped (a missing medal only means no medal), text is
    upper-cased, athletes gain BMI and results year and month. Returns each written
    table's name and row count.
    """
    from podium.sources.csv import write_csv_observed

    spark = roster.sparkSession
    athletes = athletes_enriched(roster)
    results = events_enriched(events)
    tables = {
        "athletes_enriched": athletes,
        "events_enriched": results,
        "medal_counts": medal_counts(results),
        "country_summary": country_summary(results),
        "sport_summary": sport_summary(results, athletes),
        "top_performers": top_performers(results, athletes),
    }
    counts = [(name, write_csv_observed(df, f"{folder.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    from podium.session import run_dir

    return report_tables(_roster(spark, root), _events(spark, root), run_dir(spark, "report_tables"))
