"""A small hand-checkable dataset with answers worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from podium.plans import reports

# Made up for these tests. Athletes: id, country, sport. "r4" has no result.
ATHLETES = [("r1", "NOR", "Biathlon"), ("r2", "KEN", "Marathon"), ("r3", "NOR", "Curling"), ("r4", "PER", "Surfing"), ("r5", "KEN", "Marathon")]
# Results: id, athlete, day of March 2023, medal. "r9" is no known athlete, and two results won no medal.
RESULTS = [
    ("a", "r1", 5, "Silver"), ("b", "r1", 9, "Gold"), ("c", "r2", 2, "Bronze"), ("d", "r2", 20, None),
    ("e", "r3", 11, "Bronze"), ("f", "r5", 17, "Gold"), ("g", "r5", 18, "Gold"), ("h", "r9", 30, "Silver"), ("i", "r3", 1, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    created = datetime(2023, 4, 1, tzinfo=timezone.utc)
    countries = {athlete: country for athlete, country, _ in ATHLETES}
    roster = spark.createDataFrame(
        [(a, f"Name {a}", country, sport, 30, "F", 170, 60, created) for a, country, sport in ATHLETES],
        "athlete_id string, name string, country string, sport string, age int, gender string, height int,"
        " weight int, created_at timestamp",
    )
    events = spark.createDataFrame(
        [
            (r, a, f"Race {r}", date(2023, 3, day), Decimal("12.50"), medal, countries.get(a, "FIJ"), created)
            for r, a, day, medal in RESULTS
        ],
        "event_id string, athlete_id string, event_name string, event_date date, result decimal(8,2),"
        " medal string, country string, created_at timestamp",
    )
    return roster, events


def test_medal_table(golden):
    _, events = golden
    table = {r.country: (r.gold, r.silver, r.bronze, r.total) for r in reports.medal_table(reports.medal_counts(events)).collect()}
    assert table == {"KEN": (2, 0, 1, 3), "NOR": (1, 1, 1, 3), "FIJ": (0, 1, 0, 1)}


def test_sport_participation(golden):
    roster, events = golden
    rows = {r.sport: (r.athletes, r.events, r.medals) for r in reports.sport_participation(roster, events).collect()}
    assert rows == {"Biathlon": (1, 2, 2), "Marathon": (2, 4, 3), "Curling": (1, 2, 1), "Surfing": (1, 0, 0)}


def test_medal_winners(golden):
    roster, events = golden
    counts = {r.athlete_id: r.medal_count for r in reports.medal_winners(roster, events).collect()}
    assert counts == {"r1": 2, "r2": 1, "r3": 1, "r5": 2}


def test_recent_results(golden):
    roster, events = golden
    assert [r.event_id for r in reports.recent_results(events, roster).collect()] == ["d", "g", "f", "e", "b", "a", "c", "i"]
