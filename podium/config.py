"""Rule parameters shared by the jobs.

The values here define what "clean" means for the lakehouse; every job takes them as
defaults and lets a caller pass its own.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Clock used by checked, repeatable runs. Jobs accept any ``as_of``; this one only fixes
# lineage stamps and the default time of undated results so that two runs agree.
DEFAULT_AS_OF = datetime(2026, 8, 1, 0, 0, 0, tzinfo=timezone.utc)

# Athlete cleaning rules.
ATHLETE_TEXT_COLUMNS = ("name", "sex", "country_noc", "sport")
# Sex spellings that are recoded; anything else (for example "X") passes through.
SEX_CODES = {"M": "Male", "male": "Male", "F": "Female", "female": "Female"}
# Inclusive plausibility bounds; values outside become NULL, the row stays.
ATHLETE_RANGES = {"height": (100, 250), "weight": (30, 200), "age": (12, 50)}
ATHLETE_REQUIRED = ("athlete_id", "name", "sex")
# Order that breaks ties between rows of one load when picking an athlete's latest row.
ATHLETE_TIE_ORDER = ("name", "sex", "country_noc", "height", "weight", "sport", "age", "source_file")

# Result cleaning rules.
RESULT_TEXT_COLUMNS = ("sport", "medal", "season")
# Medal spellings that are recoded; "GOLD" and other values pass through unchanged.
MEDAL_CODES = {
    "gold": "Gold",
    "Gold Medal": "Gold",
    "silver": "Silver",
    "Silver Medal": "Silver",
    "bronze": "Bronze",
    "Bronze Medal": "Bronze",
}
RESULT_REQUIRED = ("athlete_id", "sport")
EVENT_YEAR_RANGE = (1896, 2030)
MEDALS = ("Gold", "Silver", "Bronze")

# Gold marts, in publishing order.
GOLD_TABLES = (
    "athlete_performance_summary",
    "country_analytics",
    "sport_analytics",
    "medal_trends",
    "physical_attributes_analysis",
    "overall_summary",
)
DATASET_NAME = "athlete_results"

# Data-quality threshold on the non-NULL share of a column.
COMPLETENESS_THRESHOLD = 0.8

# Streaming settings.
STREAM_WINDOW = "5 minutes"
STREAM_WATERMARK = "10 minutes"
STREAM_TRIGGER = "30 seconds"
LATE_AFTER_SECONDS = 600

# A join key holding more fact rows than this is cut into pieces of about this size, so
# no task joins more than that many rows of one key.
HOT_KEY_ROWS = 2_000_000
# A dimension that may have more rows than this is not measured for a broadcast.
BROADCAST_MAX_ROWS = 1_000_000
# A table is broadcast whole only when its measured size is at most this.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
