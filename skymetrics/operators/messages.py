"""Decoding and validating broker messages.

A message value is UTF-8 JSON text.  Decoding uses a declared schema per
topic, so unknown keys are ignored, a value of the wrong JSON type becomes
null while the other fields survive, and a value that is not valid UTF-8 or
not one JSON object decodes to all-null fields.

Validation follows the storage rule: a message can be stored when every
required key is *present*, even with a null value.  Rejected messages are
named, not dropped: ``malformed`` when the value is not UTF-8 holding one
JSON object, otherwise ``missing_keys`` with the absent keys in declared
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skymetrics.functions.clock import parse_wall_clock, parse_zulu_text
from skymetrics.functions.jsontext import (evaluate_once, json_keys, json_object_text, missing_keys,
                                           nested_keys, utf8_text)
from skymetrics.schemas import HOURLY_MESSAGE, METRICS_MESSAGE, OBSERVATION_MESSAGE
from skymetrics.sources.topics import HOURLY_TOPIC, METRICS_TOPIC, OBSERVATIONS_TOPIC

# Keys a message must carry to be stored, per topic, in the order they are reported.
OBSERVATION_REQUIRED = ["city", "country", "temperature", "feels_like", "temp_min", "temp_max",
                        "pressure", "humidity", "visibility", "wind_speed", "wind_deg",
                        "rain_1h", "cloud_coverage", "description", "timestamp"]
METRICS_REQUIRED = ["city", "timestamp", "heat_index", "dew_point", "wind_chill"]
HOURLY_REQUIRED = ["city", "window", "avg_temperature", "min_temperature", "max_temperature",
                   "avg_humidity", "min_humidity", "max_humidity"]
# Keys of the nested window object, checked only when window is an object.
WINDOW_REQUIRED = ["start", "end"]

REQUIRED_BY_TOPIC = {
    OBSERVATIONS_TOPIC: OBSERVATION_REQUIRED,
    METRICS_TOPIC: METRICS_REQUIRED,
    HOURLY_TOPIC: HOURLY_REQUIRED + [f"window.{k}" for k in WINDOW_REQUIRED],
}

MALFORMED = "malformed"
MISSING_KEYS = "missing_keys"
STORED = "stored"


def _object_text(validated: bool = False) -> Column:
    """The value's text when it is one JSON object, which the ``outcome`` of validated messages tells."""
    return json_object_text(utf8_text("value"), F.col("outcome") != MALFORMED if validated else None)


def _hourly_missing(keys: Column, window_keys: Column) -> Column:
    nested = F.when(window_keys.isNotNull(),
                    missing_keys(window_keys, WINDOW_REQUIRED, prefix="window."))
    return F.concat(missing_keys(keys, HOURLY_REQUIRED),
                    F.coalesce(nested, F.array().cast("array<string>")))


def missing_for_topic(topic: Column, keys: Column, window_keys: Column) -> Column:
    """Absent required keys of a message of any of the three topics.

    ``keys`` are the value's top-level keys (see ``json_keys``) and
    ``window_keys`` those of its window object (read for hourly messages).
    """
    return (F.when(topic == F.lit(OBSERVATIONS_TOPIC), missing_keys(keys, OBSERVATION_REQUIRED))
             .when(topic == F.lit(METRICS_TOPIC), missing_keys(keys, METRICS_REQUIRED))
             .when(topic == F.lit(HOURLY_TOPIC), _hourly_missing(keys, window_keys)))


def validate_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Add ``outcome`` (stored, missing_keys, malformed) and ``missing`` to each message.

    ``topic`` fixes the topic of every row (one-topic input); otherwise the
    ``topic`` column routes each row to its topic's rule.  The value's keys
    are read and compared once per message, so filters on the outcome reuse them.
    """
    topic_col = F.lit(topic) if topic else F.col("topic")
    text = utf8_text("value")
    keys = F.struct(json_keys(text).alias("top"),
                    F.when(topic_col == F.lit(HOURLY_TOPIC), nested_keys(text, "window"))
                     .alias("window"))
    staged = evaluate_once(df, "_keys", keys)
    malformed = F.col("_keys.top").isNull()
    absent = missing_for_topic(topic_col, F.col("_keys.top"), F.col("_keys.window"))
    staged = evaluate_once(staged, "_missing", F.when(~malformed, absent))
    missing = F.col("_missing")
    return staged.withColumns({
        "outcome": F.when(malformed, F.lit(MALFORMED))
                    .when(F.size(missing) == 0, F.lit(STORED))
                    .otherwise(F.lit(MISSING_KEYS)),
        "missing": missing,
    }).drop("_keys", "_missing")


def rejected_messages(df: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic that cannot be stored: partition, offset, reason, missing."""
    checked = validate_messages(df.where(F.col("topic") == topic), topic)
    return (checked.where(F.col("outcome") != STORED)
                   .select("partition", "offset", F.col("outcome").alias("reason"), "missing"))


def reject_counts(df: DataFrame) -> DataFrame:
    """Per topic and missing key, how many messages lack it; malformed ones count apart."""
    checked = validate_messages(df).where(F.col("outcome") != STORED)
    reasons = F.when(F.col("outcome") == MALFORMED, F.array(F.lit("(malformed)"))) \
               .otherwise(F.col("missing"))
    return (checked.select("topic", F.explode(reasons).alias("missing_key"))
                   .groupBy("topic", "missing_key")
                   .agg(F.count(F.lit(1)).alias("messages")))


def _with_response_id(schema: StructType, wanted: bool) -> StructType:
    return StructType([*schema.fields, StructField("response_id", LongType())]) if wanted else schema


def decode_observations(df: DataFrame, objects_only: bool = False, response_id: bool = False, validated: bool = False) -> DataFrame:
    """Observation messages as the sixteen typed fields, keyed by partition and offset.

    Every message gives a row (all-null fields when the value is not UTF-8
    holding one JSON object) unless ``objects_only``, which leaves such
    messages out.  ``response_id`` adds that field, which messages of
    :mod:`skymetrics.streaming.service` carry.  Rows of :func:`validate_messages`
    (``validated``) aren't checked again, here and in the other decoders.
    """
    data = F.from_json(_object_text(validated), _with_response_id(OBSERVATION_MESSAGE, response_id))
    if objects_only:
        staged = evaluate_once(df.select("partition", "offset", "value"), "data", data)
        staged = staged.where(F.col("data").isNotNull())
    else:
        staged = df.select("partition", "offset", data.alias("data"))
    fields = [F.col(f"data.{f.name}") for f in OBSERVATION_MESSAGE.fields if f.name != "timestamp"]
    return staged.select("partition", "offset", *fields,
                         parse_wall_clock("data.timestamp").alias("timestamp"),
                         *(["data.response_id"] if response_id else []))


def decode_metrics(df: DataFrame, response_id: bool = False, validated: bool = False) -> DataFrame:
    """Metrics messages as city, reading time and the three comfort metrics (and ``response_id`` if wanted)."""
    data = F.from_json(_object_text(validated), _with_response_id(METRICS_MESSAGE, response_id)).alias("data")
    return (df.select("partition", "offset", data)
              .select("partition", "offset", "data.city",
                      parse_zulu_text("data.timestamp").alias("timestamp"),
                      "data.heat_index", "data.dew_point", "data.wind_chill",
                      *(["data.response_id"] if response_id else [])))


def decode_hourly(df: DataFrame, keep: Sequence[str] = (), validated: bool = False) -> DataFrame:
    """Hourly messages with the window flattened into window_start and window_end; ``keep`` names more columns to keep."""
    data = F.from_json(_object_text(validated), HOURLY_MESSAGE).alias("data")
    return (df.select("partition", "offset", *keep, data)
              .select("partition", "offset", *keep, "data.city",
                      parse_zulu_text("data.window.start").alias("window_start"),
                      parse_zulu_text("data.window.end").alias("window_end"),
                      "data.avg_temperature", "data.min_temperature", "data.max_temperature",
                      "data.avg_humidity", "data.min_humidity", "data.max_humidity"))


def key_mismatches(df: DataFrame) -> DataFrame:
    """Metrics and hourly messages whose key is not the time written inside the value.

    The expected key is the value's reading time (metrics) or window start
    (hourly), ``yyyy-MM-ddTHH:mm:ss.SSSZ`` rewritten as ``yyyy-MM-dd HH:mm:ss``
    with the same digits; null when that field is absent or not in that form.
    """
    staged = evaluate_once(df.where(F.col("topic").isin(METRICS_TOPIC, HOURLY_TOPIC)),
                           "_text", _object_text())
    text = F.col("_text")
    inner = (F.when(F.col("topic") == METRICS_TOPIC, F.get_json_object(text, "$.timestamp"))
              .when(F.col("topic") == HOURLY_TOPIC, F.get_json_object(text, "$.window.start")))
    staged = evaluate_once(staged.where(text.isNotNull()), "_inner", inner)
    inner = F.col("_inner")
    pattern = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\.\d{3}Z$"
    expected = F.when(inner.rlike(pattern), F.regexp_replace(inner, pattern, "$1 $2"))
    out = (staged
             .select("topic", "partition", "offset",
                     F.col("key").cast("string").alias("key_text"),
                     expected.alias("expected_key")))
    same = F.col("key_text").isNotNull() & F.col("expected_key").isNotNull() & \
        (F.col("key_text") == F.col("expected_key"))
    return out.where(~same)
