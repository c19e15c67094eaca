import pytest

from podium.plans import gold
from podium.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

GOLD_QUERIES = [
    "results_with_athletes",
    "athlete_performance_summary",
    "country_analytics",
    "sport_analytics",
    "medal_trends",
    "physical_attributes_analysis",
    "overall_summary",
    "country_leaders",
    "tier_distribution",
]


@pytest.mark.parametrize("name", GOLD_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_gold_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(gold, f"{name}_job")(spark, root)
    assert_same_rows(df, duck(root), reference_sql(name))


def test_salted_join_on_real_tables_matches_reference_sql(spark, data_dir, monkeypatch):
    from podium.operators import joins
    from podium.plans import silver

    root = f"{data_dir}/sf0.01"
    athletes, results = silver.load_silver(spark, root)
    splits = joins.hot_key_splits(results, "athlete_id", hot_rows=500)
    # The team placeholder athlete owns about a tenth of the rows, so it must be cut.
    assert max(r["_pieces"] for r in splits.collect()) >= 4
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    joined = gold.results_with_athletes(results, athletes, athlete_rows_bound=None)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "_salt" in plan
    con = duck(root)
    assert_same_rows(joined, con, reference_sql("results_with_athletes"))
    assert_same_rows(gold.country_analytics(joined), con, reference_sql("country_analytics"))
