"""The operational athlete table: merges rewrite only what changes, and say what that was."""

import pytest

from podium.plans import serving
from podium.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck


def table(spark, rows):
    return spark.createDataFrame(rows, serving.DIM_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changes_of_every_load(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(serving.athlete_dim_change_feed_job(spark, root), duck(root), reference_sql("athlete_dim_change_feed"))
