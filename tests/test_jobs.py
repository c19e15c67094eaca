"""Laws of the batch jobs: totals agree across marts, approximations stay within bounds,
upserts and reloads are idempotent, and the quality gate blocks bad input."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from podium.operators.repeat import repeat_rows
from podium.plans import gold, lakehouse, quality, rejects, serving, silver
from podium.session import run_dir
from podium.sources.tables import read_table


def test_mart_totals_agree(spark, sf01):
    joined = gold.joined_from_root(spark, sf01)
    total = joined.count()
    medals = joined.where("is_medalist").count()
    for mart in (gold.athlete_performance_summary, gold.country_analytics, gold.sport_analytics):
        row = mart(joined).agg(F.sum("total_events"), F.sum("total_medals")).first()
        assert tuple(row) == (total, medals)
    athletes = gold.athlete_performance_summary(joined)
    assert athletes.where("gold_medals + silver_medals + bronze_medals != total_medals").count() == 0
    assert gold.tier_distribution(athletes).agg(F.sum("athlete_count")).first()[0] == athletes.count()


def test_approximations_within_bounds(spark, sf01):
    joined = gold.joined_from_root(spark, sf01)
    exact = gold.overall_summary(joined).first()
    approx = gold.approx_overall_summary(joined).first()
    for c in ("total_unique_athletes", "total_countries", "total_sports"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
        if exact[c] < 100:
            assert approx[c] == exact[c]
    assert (approx.total_events, approx.total_medal_events) == (exact.total_events, exact.total_medal_events)
    countries = {r.country_noc: r for r in gold.country_analytics(joined).collect()}
    for r in gold.approx_country_reach(joined).collect():
        e = countries[r.country_noc]
        assert (r.total_events, r.total_medals) == (e.total_events, e.total_medals)
        for c in ("total_athletes", "sports_represented"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c] and (e[c] >= 100 or r[c] == e[c])


def test_joined_plus_orphans_equal_silver_results(spark, sf01):
    athletes, results = silver.load_silver(spark, sf01)
    joined = gold.results_with_athletes(results, athletes)
    orphans = quality.orphan_results_job(spark, sf01)
    assert joined.count() + orphans.count() == results.count()


def test_upsert_is_idempotent(spark, sf001):
    target = read_table(spark, sf001, "athlete_dim")
    updates = silver.silver_athletes(read_table(spark, sf001, "athlete_bio")).select(*serving.DIM_COLUMNS)
    buckets = serving.store_athlete_dim(spark, run_dir(spark, "test"), target)
    serving.merge(spark, buckets, serving.DIM, updates, "athlete_id", 1)
    once = serving.read_athlete_dim(spark, buckets)
    serving.merge(spark, buckets, serving.DIM, updates, "athlete_id", 2)
    twice = serving.read_athlete_dim(spark, buckets)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    new_ids = updates.select("athlete_id").subtract(target.select("athlete_id")).count()
    assert once.count() == target.count() + new_ids
    assert once.groupBy("athlete_id").count().where("count > 1").count() == 0


def test_serving_reload_twice_and_readers_see_committed_snapshots(spark, sf001):
    folder = tempfile.mkdtemp(prefix="serving-")
    roster = read_table(spark, sf001, "athlete_roster")
    events = read_table(spark, sf001, "athlete_events")
    first = sorted(serving.serving_reload(roster, events, folder).collect())
    second = sorted(serving.serving_reload(roster, events, folder).collect())
    assert first == second
    assert serving.current_snapshot(spark, folder) == 2
    a = serving.read_serving(spark, folder, "athlete_events", 1).collect()
    b = serving.read_serving(spark, folder, "athlete_events").collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_quality_gate_blocks_both_writes(spark):
    lake = tempfile.mkdtemp(prefix="gate-")
    # Made-up bronze rows: no athlete has a name, so no silver athlete is complete.
    athletes = spark.createDataFrame(
        [(1, None, "M", "X", 180.0, 80.0, "Rowing", 20)],
        "athlete_id long, name string, sex string, country_noc string, height double, weight double,"
        " sport string, age int",
    )
    results = spark.createDataFrame(
        [(1, 1, "Rowing", "Gold", "2020-01-01", 2020, "Summer")],
        "result_id long, athlete_id long, sport string, medal string, timestamp string, event_year int,"
        " season string",
    )
    with pytest.raises(lakehouse.QualityGateError):
        lakehouse.silver_publish(athletes, results, lake)
    assert not spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lake).take(1)


def test_bronze_ingest_requires_landing_columns(spark):
    lake = tempfile.mkdtemp(prefix="bronze-")
    partial = spark.createDataFrame([(1, "x")], "athlete_id long, name string")
    with pytest.raises(ValueError):
        lakehouse.bronze_ingest(partial, lake, "athlete_bio")


def test_silver_publish_round_trip_and_rerun(spark, sf001):
    lake = tempfile.mkdtemp(prefix="silver-")
    bronze_a = read_table(spark, sf001, "athlete_bio")
    bronze_r = read_table(spark, sf001, "athlete_event_results")
    lakehouse.silver_publish(bronze_a, bronze_r, lake).collect()
    lakehouse.silver_publish(bronze_a, bronze_r, lake).collect()
    written = spark.read.parquet(f"{lake}/silver/athlete_event_results")
    expected = silver.silver_results(bronze_r)
    assert sorted(written.select(*expected.columns).collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert written.where(F.col("event_year").isNull()).count() == expected.where(F.col("event_year").isNull()).count()


def test_gold_audit_flags_missing_tables(spark):
    lake = tempfile.mkdtemp(prefix="audit-")
    rows = {r.table_name: r for r in lakehouse.gold_audit(spark, lake).collect()}
    assert set(rows) == set(gold.MARTS) and not any(r.readable for r in rows.values())
    assert all(r.row_count is None for r in rows.values())


def test_a_missing_landing_column_leaves_both_bronze_tables(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    Path(base, "athlete_bio.csv").write_text('sport,athlete_id,name,sex,country_noc,height,weight,age,note\n"a ""b"",\nc",1,x,F,PER,NaN,60,30,n\n')
    header = "result_id,athlete_id,sport,medal,timestamp,event_year,season"
    Path(base, "athlete_event_results.csv").write_text(header.replace(",medal", "") + "\n")
    with pytest.raises(ValueError, match="medal"):
        lakehouse.landing_to_bronze(spark, base, f"{base}/lake")
    assert not Path(base, "lake").exists()
    Path(base, "results").mkdir()
    Path(base, "results", "athlete_bio.csv").write_text(Path(base, "athlete_bio.csv").read_text())
    Path(base, "results", "athlete_event_results.csv").write_text(header + "\n7,,Judo,nan,bad,2020,\n")
    rows = lakehouse.landing_to_bronze(spark, f"{base}/results", f"{base}/lake")
    assert [r["null_athlete_ids"] for r in rows] == [0, 1]
    assert spark.read.parquet(f"{base}/lake/bronze/athlete_bio").first()["sport"] == 'a "b",\nc'


def test_gold_audit_flags_damaged_tables(spark):
    lake = tempfile.mkdtemp(prefix="audit-damaged-")
    names = ["country_analytics", "medal_trends"]
    for name in names:
        spark.range(50).coalesce(1).write.parquet(f"{lake}/gold/{name}")
    folder = Path(lake, "gold", "medal_trends")
    part = next(folder.glob("part-*.parquet"))
    part.write_bytes(part.read_bytes()[:60])
    rows = {r.table_name: (r.readable, r.row_count) for r in lakehouse.gold_audit(spark, lake, names).collect()}
    assert rows == {"country_analytics": (True, 50), "medal_trends": (False, None)}


def test_layer_storage_of_a_lake_below_a_folder_named_gold(spark):
    lake = tempfile.mkdtemp(prefix="layers-") + "/gold/lake"
    for layer in ("bronze", "silver", "gold"):
        spark.range(3).coalesce(1).write.parquet(f"{lake}/{layer}/t")
    refresh = spark.createDataFrame([(x, "t", 3) for x in ("bronze", "silver", "gold")], "layer string, table_name string, row_count long")
    assert {r.layer: r.data_files for r in lakehouse.layer_storage(spark, lake, refresh).collect()} == {"bronze": 1, "silver": 1, "gold": 1}


def test_layer_storage_report_counts_tables(spark, sf001):
    rows = {r.layer: r for r in lakehouse.layer_storage_report_job(spark, sf001).collect()}
    assert (rows["bronze"].tables, rows["silver"].tables, rows["gold"].tables) == (2, 2, 6)
    assert all(r.data_files >= r.tables and r.bytes > 0 for r in rows.values())


def test_empty_mart_is_written_with_its_schema(spark, sf001):
    lake = tempfile.mkdtemp(prefix="gold-empty-")
    athletes = silver.silver_athletes(read_table(spark, sf001, "athlete_bio"))
    results = silver.silver_results(read_table(spark, sf001, "athlete_event_results")).withColumn(
        "event_year", F.lit(None).cast("int")
    )
    counts = {r.table_name: r.row_count for r in lakehouse.gold_publish(athletes, results, lake).collect()}
    assert counts["medal_trends"] == 0
    trends = spark.read.parquet(f"{lake}/gold/medal_trends")
    assert trends.count() == 0
    assert trends.columns == gold.medal_trends(gold.results_with_athletes(results, athletes)).columns


def test_conform_columns_renames_and_casts(spark):
    from podium.operators.cleaning import conform_columns

    df = spark.createDataFrame([("7", "1.5"), ("x", None)], "a string, b string")
    out = conform_columns(df, {"id": ("a", "bigint"), "value": ("b", "double")})
    assert out.columns == ["id", "value"] and out.collect() == [(7, 1.5), (None, None)]


def test_sql_over_published_gold_views(spark, sf001):
    lake = tempfile.mkdtemp(prefix="views-")
    athletes = silver.silver_athletes(read_table(spark, sf001, "athlete_bio"))
    results = silver.silver_results(read_table(spark, sf001, "athlete_event_results"))
    lakehouse.gold_publish(athletes, results, lake).collect()
    lakehouse.register_views(spark, lake)
    leaders = spark.sql(
        "SELECT country_noc, total_medals, medal_rank FROM country_analytics WHERE medal_rank <= 10"
    )
    tiers = spark.sql(
        "SELECT performance_category, count(*) AS athlete_count FROM athlete_performance_summary"
        " GROUP BY performance_category"
    )
    assert sorted(leaders.collect(), key=repr) == sorted(gold.country_leaders_job(spark, sf001).collect(), key=repr)
    assert sorted(tiers.collect()) == sorted(gold.tier_distribution_job(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_athlete_row_is_a_whole_input_row_per_id(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bronze = read_table(spark, root, "athlete_bio")
    picked = quality.any_athlete_row_job(spark, root)
    assert picked.count() == bronze.select("athlete_id").distinct().count()
    assert picked.groupBy("athlete_id").count().where("count > 1").count() == 0
    # Every picked row must equal (all columns, NULL-safe) some stored row.
    matched = picked.join(bronze.distinct(), [picked[c].eqNullSafe(bronze[c]) for c in bronze.columns], "left_semi")
    assert matched.count() == picked.count()


def test_rejects_and_silver_rows_add_up_to_bronze(spark, data_dir):
    root = f"{data_dir}/odd"
    athletes, results = silver.load_silver(spark, root)
    rejected = {row.table_name: row["count"] for row in rejects.silver_rejects_job(spark, root).groupBy("table_name").count().collect()}
    for name, table in (("athlete_bio", athletes), ("athlete_event_results", results)):
        assert table.count() + rejected.get(name, 0) == read_table(spark, root, name).count()


def test_rows_repeat_in_lots(spark):
    found = repeat_rows(spark.createDataFrame([("a", 25_000), ("b", 0), ("c", 10_000)], "k string, n long"), "n")
    assert sorted(tuple(row) for row in found.groupBy("k").count().collect()) == [("a", 25_000), ("c", 10_000)]
