"""Data-quality and monitoring operators over responses, messages and history.

Each is one or two aggregations or ordered look-backs; none gathers a key,
a city or a table into a single task or onto the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymetrics.functions.clock import parse_wall_clock
from skymetrics.functions.jsontext import (evaluate_once, json_object_map, json_object_text,
                                           utf8_text)
from skymetrics.functions.text import collapse_spaces, normalize_condition
from skymetrics.operators.sequence import (DEFAULT_ROWS_PER_BUCKET, with_max_before,
                                           with_previous)
from skymetrics.schemas import STORED_OBSERVATION_COLUMNS


# ---------------------------------------------------------------- responses

def distinct_response_rows(responses: DataFrame) -> DataFrame:
    """One row per response_id; ``copies`` counts its landed rows.

    Copies of a response are identical rows, so any copy's values stand for
    all of them; ``first`` merges them map-side before the shuffle.
    """
    cols = [c for c in responses.columns if c != "response_id"]
    return (responses.groupBy("response_id")
                     .agg(*[F.first(c).alias(c) for c in cols],
                          F.count(F.lit(1)).alias("copies")))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses whose status is not 200 (null included): response_id, city, status, fetched_at."""
    return (responses.where(~F.col("status").eqNullSafe(200))
                     .select("response_id", "city", "status", "fetched_at")
                     .dropDuplicates(["response_id"]))


def response_status_daily(responses: DataFrame) -> DataFrame:
    """Distinct responses per requested city, UTC date and status."""
    return (responses.select("city", F.to_date("fetched_at").alias("day"), "status", "response_id")
                     .groupBy("city", "day", "status")
                     .agg(F.count_distinct("response_id").alias("responses")))


def city_coverage_daily(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Per UTC date: listed cities, how many were requested and how many got a 200.

    Responses are read once and reduced to one row per (date, city) with an
    "any 200" flag; only that small set meets the city list.
    """
    per_city_day = (responses.groupBy(F.to_date("fetched_at").alias("day"), "city")
                             .agg(F.max((F.col("status") == 200).cast("int")).alias("ok")))
    listed = cities.select("city").distinct().withColumn("listed", F.lit(1))
    listed_count = cities.select(F.count(F.lit(1))).scalar()
    return (per_city_day.join(listed, "city", "left").groupBy("day")
            .agg(F.count("listed").alias("cities_requested"),
                 F.coalesce(F.sum(F.col("ok") * F.col("listed")), F.lit(0)).cast("long").alias("cities_ok"))
            .select("day", listed_count.cast("long").alias("cities_listed"), "cities_requested", "cities_ok"))


def _ok_bodies(responses: DataFrame) -> DataFrame:
    """Distinct status-200 responses whose body is one JSON object, with its top-level key map."""
    bodies = (responses.where(F.col("status") == 200)
                       .select("response_id", "city", "fetched_at", "body"))
    bodies = evaluate_once(bodies, "top", json_object_map(F.col("body")))
    return bodies.where(F.col("top").isNotNull())


def multi_condition_responses(responses: DataFrame) -> DataFrame:
    """Successful responses listing two or more conditions, with the ignored ones."""
    raw = F.from_json(F.col("top").getItem("weather"), "array<string>")
    parsed = (evaluate_once(_ok_bodies(responses).select("response_id", "top"), "raw", raw)
              .where(F.size("raw") >= 2))
    descriptions = F.transform("raw", lambda w: F.get_json_object(w, "$.description"))
    out = parsed.select(
        "response_id",
        F.size("raw").alias("conditions"),
        F.get(descriptions, 0).alias("primary_description"),
        F.slice(descriptions, 2, F.size("raw") - 1).alias("ignored_descriptions"))
    return out.dropDuplicates(["response_id"])


def timezone_offset_changes(responses: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Responses whose reported UTC offset differs from the city's previous response."""
    tz = F.from_json("body", "timezone int")["timezone"]
    bodies = _ok_bodies(responses).select("response_id", "city", "fetched_at", "body")
    rows = (evaluate_once(bodies, "tz", tz)
            .where(F.col("tz").isNotNull())
            .select("response_id", "city", "fetched_at", "tz")
            .dropDuplicates(["response_id"]))
    ordered = with_previous(rows, ["city"], ["fetched_at", "response_id"], ["tz"],
                            rows_per_bucket=rows_per_bucket)
    return (ordered.where(F.col("prev_tz").isNotNull() & (F.col("prev_tz") != F.col("tz")))
                   .select("city", F.col("fetched_at").alias("changed_at"), "response_id",
                           F.col("prev_tz").alias("old_offset"), F.col("tz").alias("new_offset")))


def reported_offsets(responses: DataFrame) -> DataFrame:
    """(city, local_time, response_id, offset) of distinct 200 responses with a name and a whole offset in seconds.

    The city is the name as returned, and the types are checked: a number
    sent as a name or an offset sent as text doesn't count.
    """
    bodies = (responses.where(F.col("status") == 200)
                       .select("response_id", "fetched_at", json_object_text("body").alias("body")))
    bodies = evaluate_once(bodies, "v", F.from_json("body", "name variant, timezone variant"))
    typed = (F.schema_of_variant("v.name") == "STRING") & (F.schema_of_variant("v.timezone") == "BIGINT")
    offset = F.try_variant_get("v.timezone", "$", "int")
    return (bodies.where(typed & offset.isNotNull())
                  .select("response_id", F.try_variant_get("v.name", "$", "string").alias("city"), offset.alias("offset"),
                          F.timestamp_seconds(F.unix_seconds("fetched_at") + offset).alias("local_time"))
                  .dropDuplicates(["response_id"]))


def readings_in_utc(readings: DataFrame, responses: DataFrame,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings with ``offset_seconds`` and ``utc_time``.

    A reading takes the offset of its city's last response up to its own
    local time, or of the city's first response if it is older than all.
    Both are put in one order of local time per city, so no reading is
    paired with each of the city's responses.
    """
    offsets = reported_offsets(responses)
    told = F.struct("local_time", "response_id", "offset")
    timeline = (offsets.select("city", F.col("local_time").alias("t"), F.lit(0).alias("side"), F.col("response_id").alias("id"), told.alias("told"))
                .unionByName(readings.where("city IS NOT NULL AND timestamp IS NOT NULL")
                             .select("city", F.col("timestamp").alias("t"), F.lit(1).alias("side"), "id"), allowMissingColumns=True))
    dated = (with_max_before(timeline, ["city"], ["t", "side", "id"], "told", name="last_told", rows_per_bucket=rows_per_bucket)
             .where("side = 1").select("id", "city", F.col("t").alias("timestamp"), F.col("last_told.offset").alias("offset")))
    first = offsets.groupBy("city").agg(F.min_by("offset", F.struct("local_time", -F.col("response_id"))).alias("first_offset"))
    dated = dated.join(first, "city", "left").select("id", "city", "timestamp", F.coalesce("offset", "first_offset").alias("offset_seconds"))
    undated = (readings.where("city IS NULL OR timestamp IS NULL")
               .select("id", "city", "timestamp", F.lit(None).cast("int").alias("offset_seconds")))
    return dated.unionByName(undated).withColumn(
        "utc_time", F.timestamp_micros(F.unix_micros("timestamp") - F.col("offset_seconds").cast("long") * 1_000_000))


def poll_gaps(responses: DataFrame, threshold_seconds: int = 6 * 3600,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Consecutive successful responses of a city more than the threshold apart."""
    ok = (responses.where(F.col("status") == 200)
                   .select("response_id", "city", "fetched_at")
                   .dropDuplicates(["response_id"]))
    ordered = with_previous(ok, ["city"], ["fetched_at", "response_id"], ["fetched_at"],
                            rows_per_bucket=rows_per_bucket)
    micros = F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")
    gaps = ordered.withColumn("_micros", micros)
    return (gaps.where(F.col("_micros") > F.lit(threshold_seconds * 1_000_000))
                .select("city", F.col("prev_fetched_at").alias("gap_start"),
                        F.col("fetched_at").alias("gap_end"),
                        F.floor(F.col("_micros") / F.lit(1_000_000)).cast("long").alias("gap_seconds")))


def hourly_distinct_cities(responses: DataFrame) -> DataFrame:
    """Per UTC hour, the exact number of cities with a successful response.

    Rows are reduced to distinct (hour, city) pairs before the shuffle, so
    what is shuffled is small and no estimate is needed.
    """
    return (responses.where(F.col("status") == 200)
                     .select(F.date_trunc("hour", "fetched_at").alias("hour"), "city").distinct()
                     .groupBy("hour").agg(F.count("city").alias("cities_estimate")))


def strip_accents_udf():
    """Pandas UDF: text in decomposed form with combining marks removed.

    Built per call so Python workers receive it by value (see
    ``number_text_udf`` in the serving operators).
    """
    def strip(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            return "".join(ch for ch in unicodedata.normalize("NFD", s)
                           if not unicodedata.combining(ch))
        return values.map(one)
    return F.pandas_udf(strip, T.StringType())


def city_name_mismatches(responses: DataFrame) -> DataFrame:
    """(requested city, returned name) pairs that differ, how they differ, and how often.

    Pairs are counted first; the per-pair classification then runs on the
    small set of distinct pairs.
    """
    name = F.col("top").getItem("name")
    pairs = (_ok_bodies(responses)
             .select("response_id", "city", name.alias("returned_name"))
             .where(F.col("returned_name").isNotNull())
             .dropDuplicates(["response_id"])
             .where(F.col("city") != F.col("returned_name"))
             .groupBy("city", "returned_name")
             .agg(F.count(F.lit(1)).alias("responses")))
    a, b = F.col("city"), F.col("returned_name")
    kind = (F.when(collapse_spaces(a) == collapse_spaces(b), F.lit("space"))
             .when(F.lower(a) == F.lower(b), F.lit("case"))
             .when(strip_accents_udf()(F.lower(a)) == strip_accents_udf()(F.lower(b)),
                   F.lit("accent"))
             .otherwise(F.lit("other")))
    return pairs.select("city", "returned_name", kind.alias("kind"), "responses")


# ---------------------------------------------------------------- messages

def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values sent more than once: the earliest copy and the number of copies."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (messages.groupBy("value")
                    .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") > 1)
                    .select(F.col("_first.partition").alias("first_partition"),
                            F.col("_first.offset").alias("first_offset"), "copies"))


def late_messages(messages: DataFrame, lateness_seconds: int = 3600,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Messages whose reading time is more than the lateness behind the city's earlier readings.

    "Earlier" follows arrival: append time, then partition, then offset.
    Reading times of different cities are never compared.
    """
    text = json_object_text(utf8_text("value"))
    data = F.from_json(text, "city string, timestamp string")
    staged = evaluate_once(messages.select("partition", "offset",
                                           F.col("timestamp").alias("appended_at"), "value"),
                           "d", data)
    rows = (staged.select("partition", "offset", "appended_at", F.col("d.city").alias("city"),
                            parse_wall_clock("d.timestamp").alias("reading_time"))
                    .where(F.col("city").isNotNull() & F.col("reading_time").isNotNull()))
    ahead = with_max_before(rows, ["city"], ["appended_at", "partition", "offset"],
                            "reading_time", name="_ahead", rows_per_bucket=rows_per_bucket)
    lag = F.unix_seconds("_ahead") - F.unix_seconds("reading_time")
    return (ahead.where(F.col("_ahead").isNotNull() & (lag > F.lit(lateness_seconds)))
                 .select("partition", "offset", "city", "reading_time",
                         lag.cast("long").alias("lag_seconds")))


# ---------------------------------------------------------------- history

def dedupe_observation_rows(obs: DataFrame) -> DataFrame:
    """Readings stored more than once collapse to their smallest id; ``copies`` counts them.

    Two rows are the same reading when every column but id is equal, nulls
    equal to nulls.  All columns are kept.
    """
    cols = [c for c in obs.columns if c != "id"]
    return (obs.groupBy(*cols)
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
               .select("id", *cols, "copies"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: total rows and real nulls, from a single scan."""
    cols = columns or [c for c in df.columns if c != "id"]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                        for c in cols])
    return (counts.select(F.col("_rows").alias("row_count"), F.inline(stacked))
                  .select("column_name", "row_count", "null_count"))


def condition_counts(obs: DataFrame) -> DataFrame:
    """Readings per city and condition, condition compared without case or spacing."""
    return (obs.where(F.col("city").isNotNull() & F.col("description").isNotNull())
               .groupBy("city", normalize_condition("description").alias("description"))
               .agg(F.count(F.lit(1)).alias("readings")))


OBSERVATION_HISTORY_COLUMNS = ["id"] + STORED_OBSERVATION_COLUMNS
