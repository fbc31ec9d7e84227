"""Latest conditions of a city, assembled from the three history tables.

A city's dashboard needs its latest hourly, metrics and observation rows.
Each is chosen independently (so their times can differ) and the city is
shown only when all three exist.  The long form turns those rows into
``(section, label, value)`` text rows: 8 hourly, 4 metrics and 14
observation fields, 26 per city.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymetrics.functions.clock import KEY_FORMAT
from skymetrics.functions.text import field_label_text
from skymetrics.operators.latest import latest_for_city, latest_row_struct

# Fields shown per section, in display order.
HOURLY_FIELDS = ["window_start", "window_end", "avg_temperature", "min_temperature",
                 "max_temperature", "avg_humidity", "min_humidity", "max_humidity"]
METRICS_FIELDS = ["timestamp", "heat_index", "dew_point", "wind_chill"]
OBSERVATION_FIELDS = ["country", "temperature", "feels_like", "temp_min", "temp_max", "pressure",
                      "humidity", "visibility", "wind_speed", "wind_deg", "rain_1h",
                      "cloud_coverage", "description", "timestamp"]
SECTIONS = [("hourly", HOURLY_FIELDS), ("metrics", METRICS_FIELDS),
            ("observation", OBSERVATION_FIELDS)]


def number_text_udf(bits: int):
    """Pandas UDF: shortest plain decimal text that reads back as the same float of ``bits``.

    The function is built here, not at module level, so that Python workers
    receive it by value and need only numpy and pandas, not this package.
    """
    def to_text(values: pd.Series) -> pd.Series:
        import numpy as np
        kind = np.float32 if bits == 32 else np.float64

        def one(x):
            if x is None:
                return None
            v = kind(x)
            if np.isnan(v):
                return "NaN"
            if np.isinf(v):
                return "Infinity" if v > 0 else "-Infinity"
            return np.format_float_positional(v, unique=True, trim="-")
        return values.map(one)
    return F.pandas_udf(to_text, T.StringType())


def value_text(col: Column, dtype: str) -> Column:
    """A field as display text; null stays null."""
    if dtype == "timestamp":
        text = F.date_format(col, KEY_FORMAT)
    elif dtype == "float":
        text = number_text_udf(32)(col)
    elif dtype == "double":
        text = number_text_udf(64)(col)
    else:
        text = col.cast("string")
    return F.when(col.isNotNull(), text)


def snapshot_structs(hourly: DataFrame, metrics: DataFrame, obs: DataFrame) -> DataFrame:
    """city plus its latest ``hourly``, ``metrics`` and ``observation`` rows as structs.

    Inner joins keep cities present in all three tables.  The three inputs
    are aggregates already hash-partitioned by city, so the joins add no
    further shuffle of the history tables.
    """
    h = latest_row_struct(hourly, "window_end", "hourly")
    m = latest_row_struct(metrics, "timestamp", "metrics")
    o = latest_row_struct(obs, "timestamp", "observation")
    return h.join(m, "city", "inner").join(o, "city", "inner")


def snapshot_ids(hourly: DataFrame, metrics: DataFrame, obs: DataFrame) -> DataFrame:
    s = snapshot_structs(hourly.select("id", "city", "window_end"),
                         metrics.select("id", "city", "timestamp"),
                         obs.select("id", "city", "timestamp"))
    return s.select("city", F.col("hourly.id").alias("hourly_id"),
                    F.col("metrics.id").alias("metrics_id"),
                    F.col("observation.id").alias("observation_id"))


def long_form(snap: DataFrame, dtypes: dict[str, dict[str, str]]) -> DataFrame:
    """Unpivot snapshot structs into (city, section, label, value) text rows."""
    rows = []
    for section, fields in SECTIONS:
        for name in fields:
            col = F.col(f"{section}.{name}")
            rows.append(F.struct(F.lit(section).alias("section"),
                                 F.lit(field_label_text(name)).alias("label"),
                                 value_text(col, dtypes[section][name]).alias("value")))
    return snap.select("city", F.inline(F.array(*rows)))


def _section_inputs(hourly: DataFrame, metrics: DataFrame, obs: DataFrame):
    h = hourly.select("id", "city", *HOURLY_FIELDS)
    m = metrics.select("id", "city", *METRICS_FIELDS)
    o = obs.select("id", "city", *OBSERVATION_FIELDS)
    dtypes = {"hourly": dict(h.dtypes), "metrics": dict(m.dtypes), "observation": dict(o.dtypes)}
    return h, m, o, dtypes


def dashboard_long_form(hourly: DataFrame, metrics: DataFrame, obs: DataFrame) -> DataFrame:
    """26 labelled text rows per city present in all three tables."""
    h, m, o, dtypes = _section_inputs(hourly, metrics, obs)
    return long_form(snapshot_structs(h, m, o), dtypes)


def stored_names(cities: DataFrame, mismatches: DataFrame) -> DataFrame:
    """(listed, city): each listed city with its own name and the spellings of it that the service returned."""
    variants = mismatches.where(F.col("kind").isin("space", "case", "accent")).select(F.col("city").alias("listed"), F.col("returned_name").alias("city"))
    listed = cities.where("city IS NOT NULL").select(F.col("city").alias("listed")).distinct()
    return listed.select("listed", F.col("listed").alias("city")).union(variants.join(listed, "listed", "left_semi")).distinct()


def dashboard_by_listed_name(names: DataFrame, hourly: DataFrame, metrics: DataFrame, obs: DataFrame) -> DataFrame:
    """26 labelled text rows per listed city, from the latest rows under any of its stored names.

    History is reduced to one row per stored name before it meets the names.
    """
    h, m, o, dtypes = _section_inputs(hourly, metrics, obs)

    def latest(df: DataFrame, time_col: str, name: str) -> DataFrame:
        per_name = latest_row_struct(df, time_col, name).join(names, "city")
        order = F.struct(F.col(f"{name}.{time_col}"), F.col(f"{name}.id"))
        return per_name.groupBy(F.col("listed").alias("city")).agg(F.max_by(name, order).alias(name))

    snap = latest(h, "window_end", "hourly").join(latest(m, "timestamp", "metrics"), "city").join(latest(o, "timestamp", "observation"), "city")
    return long_form(snap, dtypes)


def city_lookup(hourly: DataFrame, metrics: DataFrame, obs: DataFrame, city: str) -> DataFrame:
    """One city's 26 labelled rows, or none unless all three tables hold the city."""
    h, m, o, dtypes = _section_inputs(hourly, metrics, obs)

    def one(df: DataFrame, time_col: str, name: str) -> DataFrame:
        row = latest_for_city(df, city, time_col)
        return row.select("city", F.struct(*df.columns).alias(name))

    snap = (one(h, "window_end", "hourly").join(one(m, "timestamp", "metrics"), "city")
            .join(one(o, "timestamp", "observation"), "city"))
    return long_form(snap, dtypes).drop("city")


def cities_without_data(cities: DataFrame, hourly: DataFrame, metrics: DataFrame,
                        obs: DataFrame) -> DataFrame:
    """Listed cities missing from at least one table, with a presence flag per table.

    Each history table is reduced to its distinct city names first (a
    partial aggregation), so only one row per city and table is shuffled.
    """
    def names(df: DataFrame, flag: str) -> DataFrame:
        return (df.where(F.col("city").isNotNull()).select("city").distinct()
                  .withColumn(flag, F.lit(True)))

    listed = cities.select("city").distinct()
    joined = (listed.join(names(hourly, "has_hourly"), "city", "left")
                    .join(names(metrics, "has_metrics"), "city", "left")
                    .join(names(obs, "has_observation"), "city", "left"))
    flags = {f: F.coalesce(F.col(f), F.lit(False))
             for f in ("has_hourly", "has_metrics", "has_observation")}
    out = joined.select("city", *[c.alias(n) for n, c in flags.items()])
    return out.where(~(F.col("has_hourly") & F.col("has_metrics") & F.col("has_observation")))
