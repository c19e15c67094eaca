"""Operator edge cases on small rows built by the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from podium.functions.columns import clean_text, exact_ratio, iso_utc_timestamp, within
from podium.operators.dedup import dedup_latest
from podium.operators.joins import hot_key_splits, join_dimension, join_measured, skew_join
from podium.operators.ranking import global_row_number, running_max_before


def test_clean_text(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), (" nan ",), ("NaN",), ("\tb",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a", None, None, "NaN", "\tb", None]


def test_within_bounds_and_nan(spark):
    df = spark.createDataFrame([(99.9,), (100.0,), (250.0,), (250.1,), (float("nan"),), (None,)], "h double")
    got = [r[0] for r in df.select(within("h", 100, 250)).collect()]
    assert got == [None, 100.0, 250.0, None, None, None]


def test_iso_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ["2019-03-02 10:11:12", "2019-03-02T10:11:12Z", "2019-03-02T10:11:12.250", "2019-03-02",
                "bad", "31/02/2020", "2020-13-01 00:00:00", "2020-02-30", None]
        df = spark.createDataFrame([(r,) for r in rows], "s string")
        got = [r[0] for r in df.select(F.unix_micros(iso_utc_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(datetime(2019, 3, 2, 10, 11, 12, tzinfo=timezone.utc).timestamp()) * 1_000_000
    day = int(datetime(2019, 3, 2, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base, base + 250_000, day, None, None, None, None, None]


def test_exact_ratio_rounds_the_rational_value(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio("a", "b", 2)).collect()]
    assert got == [0.58, 0.13, None, None]
    even = [r[0] for r in df.select(exact_ratio("a", "b", 2, half_even=True)).collect()]
    assert even == [0.58, 0.12, None, None]


def test_dedup_latest_total_tie_order(spark):
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 1, 2, tzinfo=timezone.utc)
    rows = [(1, "b", t1), (1, "a", t1), (1, None, t2), (1, "c", t2), (2, "x", t1), (2, "x", t1)]
    df = spark.createDataFrame(rows, "k long, name string, ts timestamp")
    got = sorted(dedup_latest(df, ["k"], ["ts"], ["name"]).collect())
    assert [(r.k, r.name) for r in got] == [(1, "c"), (2, "x")]


@pytest.fixture()
def skewed(spark):
    # Key 7 owns most rows; key None never matches; key 9 has no dimension row.
    facts = spark.createDataFrame(
        [(i, 7 if i % 10 else (i % 30) // 10, f"r{i}") for i in range(600)]
        + [(1000 + i, None, "n") for i in range(5)] + [(2000, 9, "orphan")],
        "id long, k long, v string",
    )
    dim = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two"), (7, "seven")], "k long, label string")
    return facts, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_equals_plain_join(skewed, how):
    facts, dim = skewed
    assert [tuple(r) for r in hot_key_splits(facts, "k", hot_rows=50).collect()] == [(7, 11)]
    salted = skew_join(facts, dim, "k", how, hot_rows=50, salt_columns=["id"])
    plain = facts.join(dim, "k", how)
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_every_hot_key_is_cut(spark):
    facts = spark.range(4_500).selectExpr("id", "id % 1500 AS k")
    splits = hot_key_splits(facts, "k", hot_rows=2)
    assert splits.count() == 1_500 and splits.where("_pieces != 2").isEmpty()
    dim = spark.range(1_500).selectExpr("id AS k", "-id AS label")
    joined = skew_join(facts, dim, "k", splits=splits)
    assert joined.count() == 4_500 and joined.where("k != -label").isEmpty()


def test_join_measured_gives_the_same_rows_either_way(skewed):
    facts, dim = skewed
    wide, small = (join_measured(facts, dim, "k", "left", max_bytes=n) for n in (0, 10_000))
    assert sorted(wide.collect(), key=repr) == sorted(small.collect(), key=repr)


def test_broadcast_dimension_equals_plain_join(skewed):
    facts, dim = skewed
    small = join_dimension(facts, dim, "k", dim_rows_bound=4)
    assert sorted(small.collect(), key=repr) == sorted(facts.join(dim, "k").collect(), key=repr)


def test_running_max_before_matches_brute_force(spark):
    rows = [(i // 7, i % 7, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b long, v long").repartition(5)
    got = {(r.a, r.b): r.m for r in running_max_before(df, ["a", "b"], "v", "m").collect()}
    ordered = sorted(rows)
    best = None
    for a, b, v in ordered:
        assert got[(a, b)] == best
        best = v if best is None else max(best, v)


def test_global_row_number_is_a_dense_total_order(spark):
    rows = [((i * 13) % 97, i) for i in range(500)]
    df = spark.createDataFrame(rows, "x long, y long").repartition(6)
    got = global_row_number(df, ["x", "y"], "seq").collect()
    assert sorted(r.seq for r in got) == list(range(1, 501))
    by_seq = [(r.x, r.y) for r in sorted(got, key=lambda r: r.seq)]
    assert by_seq == sorted(rows)


def test_scans_on_empty_input(spark):
    empty = spark.createDataFrame([], "a long, b long, v long")
    assert running_max_before(empty, ["a", "b"], "v", "m").count() == 0
    assert global_row_number(empty, ["a", "b"], "seq").count() == 0


def _python_iso_utc(text, allow_date=True):
    """Reference reading of ISO-8601 text as UTC, in plain Python."""
    import re

    if text is None:
        return None
    if allow_date and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        try:
            return datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?Z?", text)
    if not m:
        return None
    try:
        base = datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:].ljust(6, "0")[:6])
    return base.replace(microsecond=micros)


def test_iso_parser_matches_python_reference(spark):
    import random

    rng = random.Random(11)
    texts = [None, "", "bad", "2020-02-29", "2021-02-29", "2020-13-01", "31/02/2020"]
    for _ in range(400):
        y, mo, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice([" ", "T", "t", "_"])
        frac = rng.choice(["", ".5", ".250", ".123456", ".1234567"])
        zone = rng.choice(["", "Z", "+00:00"])
        date = f"{y:04d}-{mo:02d}-{d:02d}"
        texts.append(rng.choice([date, f"{date}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"]))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(iso_utc_timestamp("s"))).collect()]
    want = [_python_iso_utc(t) for t in texts]
    want = [None if w is None else int(w.timestamp()) * 1_000_000 + w.microsecond for w in want]
    assert got == want


def test_marts_do_not_depend_on_partitioning(spark, sf001):
    from podium.plans import gold

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(gold.country_analytics_job(spark, sf001).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(gold.country_analytics_job(spark, sf001).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_exact_ratio_with_large_denominators(spark):
    # 4,999,996 / 10,000,000,000 = 0.0004999996 rounds to 0.000 at three decimals; a
    # quotient first cut to six decimals (0.000500) would wrongly round up to 0.001.
    df = spark.createDataFrame([(4_999_996, 10_000_000_000), (5_000_000, 10_000_000_000)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio("a", "b", 3)).collect()]
    assert got == [0.0, 0.001]
