"""Decoders for the five message topics.

Each decoder maps a topic log (batch or streaming) to typed rows with built-in
expressions only, so the same code serves a stored log, a file stream and Kafka.
Broken records never raise: they decode to NULL fields or drop out where a job
requires a valid record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import iso_utc_timestamp
from podium.sources.topics import read_topic_log
from podium.functions.json import (
    is_object,
    is_present,
    json_double_array,
    json_integer,
    json_number,
    json_string,
    json_text,
    record,
)

# JSON layout of the time in messages that are published: ISO-8601 in UTC with microseconds.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Plain decimal number text, e.g. "47.23" or "14.750".
_NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Minutes and seconds, e.g. "2:13.56".
_MINUTES_TEXT = r"^(\d+):(\d{1,2}(\.\d+)?)$"


def _event_time(v: Column) -> Column:
    return iso_utc_timestamp(json_string(v, "$.timestamp"), allow_date=False)


def _parsed(log: DataFrame) -> tuple[DataFrame, Column]:
    """The log with its JSON text parsed exactly once into a VARIANT column ``_v``.

    The parse is the output of a one-element generator: filters that later jobs put on
    decoded fields (a medal present, a known athlete) refer to generator output, which
    Catalyst does not push below the generator, so they read the parsed value instead
    of re-parsing the text once per condition.
    """
    return log.select("*", F.explode(F.array(record("value"))).alias("_v")), F.col("_v")


def _once(rows: DataFrame, *fields: Column) -> DataFrame:
    """Add fields that are worked out once per row, however many later conditions use them (see ``_parsed``)."""
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def decode_medal_messages(log: DataFrame) -> DataFrame:
    """One row per record of the result topic: its coordinates and typed fields.

    ``parse_ok`` is true for a well-formed JSON object; for anything else every decoded
    field is NULL. ``athlete_id`` must be a JSON integer (a quoted id gives NULL);
    ``sport`` and ``medal`` are the strings as sent.
    """
    log, v = _parsed(log)
    fields = _once(
        log,
        is_object(v).alias("parse_ok"),
        json_integer(v, "$.athlete_id").alias("athlete_id"),
        json_string(v, "$.sport").alias("sport"),
        json_string(v, "$.medal").alias("medal"),
        json_string(v, "$.timestamp").alias("_sent"),
    )
    timed = _once(fields, iso_utc_timestamp("_sent", allow_date=False).alias("event_time"))
    return timed.select("partition", "offset", "parse_ok", "athlete_id", "sport", "medal", "event_time", "kafka_timestamp")


def medal_rows(decoded: DataFrame) -> DataFrame:
    """Records that carry a medal: not NULL and not exactly 'nan' ('' and 'gold' pass)."""
    return decoded.where(F.col("medal").isNotNull() & (F.col("medal") != "nan"))


def decode_profile_updates(log: DataFrame) -> DataFrame:
    """Valid athlete updates: JSON objects with a string ``athlete_id`` and a readable time."""
    log, v = _parsed(log)
    rows = log.select(
        "partition",
        "offset",
        "kafka_timestamp",
        is_object(v).alias("_ok"),
        json_string(v, "$.athlete_id").alias("athlete_id"),
        json_string(v, "$.name").alias("name"),
        json_string(v, "$.country").alias("country"),
        json_string(v, "$.sport").alias("sport"),
        json_string(v, "$.status").alias("status"),
        _event_time(v).alias("event_time"),
    )
    valid = F.col("_ok") & F.col("athlete_id").isNotNull() & F.col("event_time").isNotNull()
    return rows.where(valid).drop("_ok")


def outcome_value(kind: Column, text: Column) -> Column:
    """Number of an outcome: 'm:ss.ff' as seconds, a plain number as itself; NULL otherwise."""
    minutes = F.regexp_extract(text, _MINUTES_TEXT, 1).cast("double")
    seconds = F.regexp_extract(text, _MINUTES_TEXT, 2).cast("double")
    as_number = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    as_time = F.when(text.rlike(_MINUTES_TEXT), minutes * 60 + seconds).otherwise(as_number)
    return F.when(kind == "time", as_time).when(kind == "score", as_number)


def outcome_order(kind: Column, text: Column) -> Column:
    """A struct that sorts as the exact number does, the better first: low times and high scores.

    Digits are compared as text, so marks of any length count in full, and '2:13.56' equals '133.560'. NULL for
    text that is no number and for times of over 36 digits of minutes.
    """
    in_minutes = (kind == "time") & text.rlike(_MINUTES_TEXT)
    minutes = F.regexp_extract(text, _MINUTES_TEXT, 1).try_cast("decimal(36,0)")
    seconds = F.regexp_extract(F.regexp_extract(text, _MINUTES_TEXT, 2), r"^\d+", 0).try_cast("decimal(2,0)")
    whole = F.when(in_minutes, (minutes * 60 + seconds).cast("string")).when(text.rlike(_NUMBER_TEXT), F.regexp_extract(text, r"^[+-]?(\d*)", 1))
    whole = F.regexp_replace(whole, "^0+", "")
    fraction = F.regexp_replace(F.regexp_extract(text, r"\.(\d*)$", 1), "0+$", "")
    below_zero = text.startswith("-") & (F.concat(whole, fraction) != "")
    turned = below_zero != (kind == "score")  # larger numbers first

    def turn(digits: Column) -> Column:
        return F.translate(digits, "0123456789", "9876543210")

    return F.when(
        whole.isNotNull(),
        F.struct(
            F.when(turned, 0).otherwise(1).alias("sign"),
            F.when(turned, -F.length(whole)).otherwise(F.length(whole)).alias("digits"),
            F.when(turned, turn(whole)).otherwise(whole).alias("whole"),
            F.when(turned, F.concat(turn(fraction), F.lit("~"))).otherwise(fraction).alias("fraction"),
        ),
    )


def decode_outcomes(log: DataFrame) -> DataFrame:
    """Event outcomes with one typed outcome from ``time``, ``score`` or ``result``."""
    log, v = _parsed(log)
    kind = (
        F.when(is_present(v, "$.time"), F.lit("time"))
        .when(is_present(v, "$.score"), F.lit("score"))
        .when(is_present(v, "$.result"), F.lit("result"))
    )
    text = (
        F.when(kind == "time", json_text(v, "$.time"))
        .when(kind == "score", json_text(v, "$.score"))
        .when(kind == "result", json_text(v, "$.result"))
    )
    rows = log.select(
        "partition",
        "offset",
        is_object(v).alias("_ok"),
        json_string(v, "$.event_id").alias("event_id"),
        json_string(v, "$.athlete_id").alias("athlete_id"),
        json_string(v, "$.event").alias("event"),
        json_string(v, "$.medal").alias("medal"),
        json_string(v, "$.country").alias("country"),
        kind.alias("outcome_kind"),
        text.alias("outcome_text"),
        _event_time(v).alias("event_time"),
    )
    rows = rows.where(F.col("_ok") & F.col("event_id").isNotNull()).drop("_ok")
    return rows.withColumn("outcome_value", outcome_value(F.col("outcome_kind"), F.col("outcome_text"))).select(
        "partition", "offset", "event_id", "athlete_id", "event", "medal", "country",
        "outcome_kind", "outcome_text", "outcome_value", "event_time",
    )


PODIUM = (("gold", 1), ("silver", 2), ("bronze", 3))


def decode_podium_rows(log: DataFrame) -> DataFrame:
    """One row per podium place present in a ceremony message (a null bronze gives none)."""
    log, v = _parsed(log)
    places = []
    for place, rank in PODIUM:
        p = f"$.{place}"
        has_time = is_present(v, f"{p}.time")
        has_score = is_present(v, f"{p}.score")
        places.append(
            F.struct(
                is_object(v, p).alias("present"),
                F.lit(place).alias("place"),
                F.lit(rank).alias("place_rank"),
                json_string(v, f"{p}.athlete").alias("athlete"),
                json_string(v, f"{p}.country").alias("country"),
                F.when(has_time, F.lit("time")).when(has_score, F.lit("score")).alias("mark_kind"),
                F.when(has_time, json_text(v, f"{p}.time")).when(has_score, json_text(v, f"{p}.score")).alias("mark"),
            )
        )
    rows = log.select(
        "partition",
        "offset",
        is_object(v).alias("_ok"),
        json_string(v, "$.ceremony_id").alias("ceremony_id"),
        json_string(v, "$.event").alias("event"),
        _event_time(v).alias("event_time"),
        F.filter(F.array(*places), lambda s: s["present"]).alias("_places"),
    )
    rows = rows.where(F.col("_ok") & F.col("ceremony_id").isNotNull())
    flat = rows.select("partition", "offset", "ceremony_id", "event", "event_time", F.explode("_places").alias("p"))
    return flat.select(
        "partition", "offset", "ceremony_id", "event",
        "p.place", "p.place_rank", "p.athlete", "p.country", "p.mark_kind", "p.mark", "event_time",
    )


def decode_metrics(log: DataFrame) -> DataFrame:
    """Valid performance metrics, with their split times as a list."""
    log, v = _parsed(log)
    rows = log.select(
        "partition",
        "offset",
        is_object(v).alias("_ok"),
        json_string(v, "$.metric_id").alias("metric_id"),
        json_string(v, "$.athlete_id").alias("athlete_id"),
        json_string(v, "$.event").alias("event"),
        json_double_array(v, "$.split_times").alias("split_times"),
        json_integer(v, "$.stroke_rate", "int").alias("stroke_rate"),
        json_number(v, "$.top_speed").alias("top_speed"),
        json_number(v, "$.execution_score").alias("execution_score"),
        json_number(v, "$.difficulty_score").alias("difficulty_score"),
        _event_time(v).alias("event_time"),
    )
    return rows.where(F.col("_ok") & F.col("metric_id").isNotNull()).drop("_ok")


def decode_metric_splits(log: DataFrame) -> DataFrame:
    """One row per split time; messages without splits keep one row with NULL split fields."""
    exploded = decode_metrics(log).select("*", F.posexplode_outer("split_times").alias("_pos", "split_time"))
    return exploded.select(
        "partition", "offset", "metric_id", "athlete_id", "event",
        (F.col("_pos") + 1).cast("int").alias("split_number"),
        "split_time", "stroke_rate", "top_speed", "execution_score", "difficulty_score", "event_time",
    )


# Jobs over a folder of stored topic logs.


def result_outcomes_unified_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_outcomes(read_topic_log(spark, root, "outcome_messages"))


def ceremony_podium_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_podium_rows(read_topic_log(spark, root, "ceremony_messages"))


def metric_split_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_metric_splits(read_topic_log(spark, root, "metric_messages"))


TOPIC_LOGS = ("medal_messages", "profile_messages", "outcome_messages", "ceremony_messages", "metric_messages")


def topic_health(log: DataFrame, name: str) -> DataFrame:
    """One row for a topic log: records, malformed JSON, valid JSON that is not an object,
    and replayed copies (records repeating an earlier key and value under a new offset).

    Replays are counted as records minus distinct pairs of key and value, known by the
    value's digest: one partial aggregate per pair, then a global sum, so a much-replayed
    message stays map-side and no text is shuffled.
    """
    parsed = log.select("key", F.md5("value").alias("digest"), record("value").alias("_v"))
    per_record = parsed.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("_v").isNull().cast("int")).alias("malformed"),
        F.max((~is_object(F.col("_v")) & F.col("_v").isNotNull()).cast("int")).alias("non_object"),
    )
    return per_record.agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.sum(F.col("malformed") * F.col("copies")).cast("bigint").alias("malformed"),
        F.sum(F.col("non_object") * F.col("copies")).cast("bigint").alias("non_object"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("replays"),
    ).select(F.lit(name).alias("topic_log"), "*")


def topic_log_health_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [topic_health(read_topic_log(spark, root, name), name) for name in TOPIC_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
