"""Row-level cleaning rules.

Every rule is a single projection or filter that skips columns the input lacks, so one
rule set serves loads with different column sets. Compose them with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.config import MEDALS
from podium.functions.columns import all_not_null, clean_text, iso_utc_timestamp, recode, sql_name, within


def _present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim outer spaces and turn '' and exactly 'nan' into NULL in each present column."""
    return df.withColumns({c: clean_text(c) for c in _present(df, columns)})


def recode_columns(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Exact replacement per column (``{column: {old: new}}``); other values pass through."""
    present = _present(df, mappings)
    return df.withColumns({c: recode(c, mappings[c]) for c in present})


def null_out_of_range(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """A value outside its inclusive bounds, or NaN, becomes NULL; the row stays."""
    present = _present(df, ranges)
    return df.withColumns({c: within(c, *ranges[c]) for c in present})


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows in which every listed (present) column is non-NULL."""
    return df.where(all_not_null(_present(df, columns)))


def drop_incomplete(df: DataFrame, exempt: Iterable[str] = ()) -> DataFrame:
    """Keep rows with no NULL in any column except the exempt ones."""
    skip = set(exempt)
    return df.where(all_not_null([c for c in df.columns if c not in skip]))


def quality_score(df: DataFrame, columns: Iterable[str] = ("height", "weight")) -> DataFrame:
    """``data_quality_score``: 0.7 when any listed measurement is NULL, else 1.0."""
    present = _present(df, columns)
    complete = " AND ".join(f"{sql_name(c)} IS NOT NULL" for c in present) or "true"
    return df.withColumn("data_quality_score", F.expr(f"CASE WHEN {complete} THEN 1.0D ELSE 0.7D END"))


def default_timestamp(df: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """NULL becomes ``as_of``; other text is read as ISO-8601 UTC, unreadable text NULL."""
    if column not in df.columns:
        return df
    parsed = iso_utc_timestamp(column)
    return df.withColumn(column, F.when(F.col(column).isNull(), F.lit(as_of)).otherwise(parsed))


def default_event_year(df: DataFrame, as_of: datetime, bounds: tuple[int, int]) -> DataFrame:
    """An absent ``event_year`` becomes the year of ``as_of``; years out of bounds become NULL."""
    if "event_year" not in df.columns:
        df = df.withColumn("event_year", F.lit(as_of.year))
    return df.withColumn("event_year", within("event_year", *bounds).cast("int"))


def flag_medalist(df: DataFrame, medal: str = "medal") -> DataFrame:
    """``is_medalist``: true for Gold, Silver or Bronze, false otherwise (never NULL)."""
    values = ", ".join(f"'{m}'" for m in MEDALS)
    return df.withColumn("is_medalist", F.expr(f"coalesce({sql_name(medal)} IN ({values}), false)"))


def stamp_layer(df: DataFrame, layer: str, as_of: datetime) -> DataFrame:
    """Lineage columns of a cleaned layer: ``processed_timestamp`` and ``data_layer``."""
    return df.withColumns({"processed_timestamp": F.lit(as_of), "data_layer": F.lit(layer)})


def conform_columns(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast: ``{new_name: (source_column, spark_type)}``.

    Casts are ``try_cast``, so text that does not fit the type becomes NULL instead of
    failing the job.
    """
    return df.select(*[F.col(src).try_cast(t).alias(name) for name, (src, t) in spec.items()])
