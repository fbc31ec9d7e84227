"""Latest-conditions jobs: one city's latest rows, every city's, and the dashboard views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.operators import quality, serve
from skymetrics.operators.latest import latest_for_city, latest_per_key
from skymetrics.plans.common import DEFAULT_CITY_SQL, default_city, load, load_for_parsing


def _city(spark: SparkSession, base: str, city: str | None) -> Column | str:
    return city if city is not None else default_city(spark, base)


def latest_hourly(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """One city's newest revision of its latest hourly window (default: the first listed city)."""
    return latest_for_city(load(spark, base, "hourly_history"), _city(spark, base, city),
                           "window_end")


def latest_metrics(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """One city's latest comfort metrics row (default: the first listed city)."""
    return latest_for_city(load(spark, base, "metrics_history"), _city(spark, base, city),
                           "timestamp")


def latest_observation(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """One city's latest stored observation (default: the first listed city)."""
    return latest_for_city(load(spark, base, "observation_history"), _city(spark, base, city),
                           "timestamp")


def _latest_one_sql(table: str, time_col: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY "{time_col}" DESC NULLS LAST, id DESC) AS rn
  FROM {table} WHERE city = {DEFAULT_CITY_SQL})
WHERE rn = 1
"""


LATEST_HOURLY_SQL = _latest_one_sql("hourly_history", "window_end")
LATEST_METRICS_SQL = _latest_one_sql("metrics_history", "timestamp")
LATEST_OBSERVATION_SQL = _latest_one_sql("observation_history", "timestamp")


def latest_hourly_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Every city's newest revision of its latest hourly window."""
    return latest_per_key(load(spark, base, "hourly_history"), "window_end")


def latest_metrics_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Every city's latest comfort metrics row."""
    return latest_per_key(load(spark, base, "metrics_history"), "timestamp")


def latest_observation_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Every city's latest stored observation."""
    return latest_per_key(load(spark, base, "observation_history"), "timestamp")


def _latest_all_sql(table: str, time_col: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city
                               ORDER BY "{time_col}" DESC NULLS LAST, id DESC) AS rn
  FROM {table} WHERE city IS NOT NULL)
WHERE rn = 1
"""


LATEST_HOURLY_PER_CITY_SQL = _latest_all_sql("hourly_history", "window_end")
LATEST_METRICS_PER_CITY_SQL = _latest_all_sql("metrics_history", "timestamp")
LATEST_OBSERVATION_PER_CITY_SQL = _latest_all_sql("observation_history", "timestamp")


def city_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Ids of each city's latest hourly, metrics and observation rows, when all three exist."""
    return serve.snapshot_ids(load(spark, base, "hourly_history"),
                              load(spark, base, "metrics_history"),
                              load(spark, base, "observation_history"))


CITY_SNAPSHOT_SQL = f"""
SELECT h.city, h.id AS hourly_id, m.id AS metrics_id, o.id AS observation_id
FROM ({_latest_all_sql("hourly_history", "window_end")}) h
JOIN ({_latest_all_sql("metrics_history", "timestamp")}) m ON h.city = m.city
JOIN ({_latest_all_sql("observation_history", "timestamp")}) o ON h.city = o.city
"""


def cities_without_data(spark: SparkSession, base: str) -> DataFrame:
    """Listed cities missing from at least one history table, with a flag per table."""
    return serve.cities_without_data(load(spark, base, "city_list"),
                                     load(spark, base, "hourly_history"),
                                     load(spark, base, "metrics_history"),
                                     load(spark, base, "observation_history"))


CITIES_WITHOUT_DATA_SQL = """
SELECT city, has_hourly, has_metrics, has_observation FROM (
  SELECT l.city,
         l.city IN (SELECT city FROM hourly_history WHERE city IS NOT NULL) AS has_hourly,
         l.city IN (SELECT city FROM metrics_history WHERE city IS NOT NULL) AS has_metrics,
         l.city IN (SELECT city FROM observation_history WHERE city IS NOT NULL) AS has_observation
  FROM (SELECT DISTINCT city FROM city_list) l)
WHERE NOT (has_hourly AND has_metrics AND has_observation)
"""


def city_lookup(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """One city's latest rows as 26 labelled text fields (default: the first listed city)."""
    return serve.city_lookup(load(spark, base, "hourly_history"),
                             load(spark, base, "metrics_history"),
                             load(spark, base, "observation_history"),
                             _city(spark, base, city))


def city_dashboard_long_form(spark: SparkSession, base: str) -> DataFrame:
    """Every complete city's latest rows as 26 labelled text fields each."""
    return serve.dashboard_long_form(load(spark, base, "hourly_history"),
                                     load(spark, base, "metrics_history"),
                                     load(spark, base, "observation_history"))


def city_lookup_by_listed_name(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Listed cities' latest rows (default: all), found under the spellings that the service returned."""
    cities, responses = load(spark, base, "city_list"), load_for_parsing(spark, base, "api_responses")
    if city is not None:
        cities, responses = cities.where(F.col("city") == city), responses.where(F.col("city") == city)
    names = serve.stored_names(cities, quality.city_name_mismatches(responses))
    return serve.dashboard_by_listed_name(names, load(spark, base, "hourly_history"), load(spark, base, "metrics_history"),
                                          load(spark, base, "observation_history"))
