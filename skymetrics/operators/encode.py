"""Encoding rows as topic messages (key and UTF-8 JSON value).

* Observations: no key; every field written, a null as JSON null; the
  visibility always as a JSON string; the reading time as
  ``yyyy-MM-ddTHH:mm:ss``.
* Metrics: keyed by the reading time ``yyyy-MM-dd HH:mm:ss``; null fields
  left out; the time inside the value as ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
* Hourly: keyed by the window start; window nested as start and end; null
  fields left out.

Floats are written as their exact double value, so a reader that widens the
stored float gets the same number back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymetrics.functions.clock import wall_clock_key, wall_clock_text, zulu_text
from skymetrics.schemas import HOURLY_MEASURES, STORED_OBSERVATION_COLUMNS

KEEP_NULLS = {"ignoreNullFields": "false"}
DROP_NULLS = {"ignoreNullFields": "true"}


def _field(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    if dtype == "float":
        return F.col(name).cast("double").alias(name)
    return F.col(name)


def encode_observations(df: DataFrame, id_col: str | None = "id",
                        columns: list[str] | None = None) -> DataFrame:
    """``id, key, value`` with a null key and a JSON value that keeps nulls."""
    cols = columns or STORED_OBSERVATION_COLUMNS
    parts = []
    for name in cols:
        if name == "timestamp":
            parts.append(wall_clock_text("timestamp").alias("timestamp"))
        elif name == "visibility":
            parts.append(F.col("visibility").cast("string").alias("visibility"))
        else:
            parts.append(_field(df, name))
    value = F.to_json(F.struct(*parts), KEEP_NULLS)
    lead = [F.col(id_col)] if id_col else []
    return df.select(*lead, F.lit(None).cast("string").alias("key"), value.alias("value"))


def encode_metrics(df: DataFrame, id_col: str | None = "id", extra: Sequence[str] = ()) -> DataFrame:
    """``id, key, value`` keyed by reading time, null fields left out; the value also holds the ``extra`` columns."""
    value = F.to_json(F.struct(
        F.col("city"), zulu_text("timestamp").alias("timestamp"),
        _field(df, "heat_index"), _field(df, "dew_point"), _field(df, "wind_chill"), *[_field(df, c) for c in extra]), DROP_NULLS)
    lead = [F.col(id_col)] if id_col else []
    return df.select(*lead, wall_clock_key("timestamp").alias("key"), value.alias("value"))


def encode_hourly(df: DataFrame, id_col: str | None = "id") -> DataFrame:
    """``id, key, value`` keyed by window start, window nested, null fields left out."""
    window = F.struct(zulu_text("window_start").alias("start"),
                      zulu_text("window_end").alias("end")).alias("window")
    value = F.to_json(F.struct(window, F.col("city"), *[_field(df, m) for m in HOURLY_MEASURES]),
                      DROP_NULLS)
    lead = [F.col(id_col)] if id_col else []
    return df.select(*lead, wall_clock_key("window_start").alias("key"), value.alias("value"))
