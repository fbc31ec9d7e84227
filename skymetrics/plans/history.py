"""Jobs over the stored history tables: statistics, metrics, upkeep and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.functions.comfort import with_comfort_metrics
from skymetrics.operators import aggregate, compact as compaction, quality, reconcile, upsert
from skymetrics.plans.common import load, output_dir
from skymetrics.schemas import STORED_OBSERVATION_COLUMNS
from skymetrics.sinks.tables import write_complete_table

OBSERVATION_HISTORY_COLUMNS = ["id"] + STORED_OBSERVATION_COLUMNS


def hourly_city_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per city and local hour: average, lowest and highest temperature and humidity."""
    return aggregate.hourly_stats(load(spark, base, "observation_history"))


HOURLY_CITY_STATS_SQL = """
SELECT city, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(CAST(humidity AS DOUBLE)) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM observation_history
WHERE "timestamp" IS NOT NULL
GROUP BY city, date_trunc('hour', "timestamp")
"""


def daily_city_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per city and local date: reading count and temperature and humidity statistics."""
    return aggregate.daily_stats(load(spark, base, "observation_history"))


DAILY_CITY_STATS_SQL = """
SELECT city, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(CAST(humidity AS DOUBLE)) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM observation_history
WHERE "timestamp" IS NOT NULL
GROUP BY city, CAST("timestamp" AS DATE)
"""


def comfort_metrics_batch(spark: SparkSession, base: str) -> DataFrame:
    """Heat index, dew point and wind chill for every stored observation."""
    obs = load(spark, base, "observation_history")
    return with_comfort_metrics(obs).select("id", "city", "timestamp", "heat_index",
                                            "dew_point", "wind_chill")


# Comfort metrics in SQL: inputs widened to double, each result rounded once to float.
COMFORT_METRICS_SQL = """
SELECT id, city, "timestamp",
  CAST(0.5e0 * (coalesce(t, 0e0) + 61e0 + (coalesce(t, 0e0) - 68e0) * 1.2e0
                + coalesce(h, 0e0) * 0.094e0) AS FLOAT) AS heat_index,
  CASE WHEN t IS NULL OR h IS NULL OR h <= 0 THEN NULL
       ELSE CAST(243.12e0 * (17.27e0 * t / (243.12e0 + t) + ln(h / 100e0))
                 / (17.27e0 - (17.27e0 * t / (243.12e0 + t) + ln(h / 100e0))) AS FLOAT) END
    AS dew_point,
  CASE WHEN t IS NULL THEN NULL
       WHEN t <= 10e0 AND v IS NULL THEN NULL
       WHEN t <= 10e0 AND v > 4.8e0 AND NOT isnan(v)
         THEN CAST(13.12e0 + 0.6215e0 * t - 11.37e0 * pow(v, 0.16e0)
                   + 0.3965e0 * t * pow(v, 0.16e0) AS FLOAT)
       ELSE CAST(t AS FLOAT) END AS wind_chill
FROM (SELECT *, CAST(temperature AS DOUBLE) AS t, CAST(humidity AS DOUBLE) AS h,
             CAST(wind_speed AS DOUBLE) AS v
      FROM observation_history)
"""


def approx_daily_temperature_median(spark: SparkSession, base: str) -> DataFrame:
    """Per city and local date: reading count and a median temperature within 1/10000 rank."""
    return aggregate.approx_daily_median(load(spark, base, "observation_history"))


def condition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per city and weather condition, ignoring case and spacing of the condition."""
    return quality.condition_counts(load(spark, base, "observation_history"))


CONDITION_COUNTS_SQL = r"""
SELECT city, lower(trim(regexp_replace(description, '\s+', ' ', 'g'))) AS description,
       count(*) AS readings
FROM observation_history
WHERE city IS NOT NULL AND description IS NOT NULL
GROUP BY 1, 2
"""


def observation_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count of every stored observation column, from one scan."""
    return quality.null_profile(load(spark, base, "observation_history"),
                                STORED_OBSERVATION_COLUMNS)


OBSERVATION_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count(\"{c}\") AS null_count FROM observation_history"
    for c in STORED_OBSERVATION_COLUMNS)


def dedupe_observation_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Collapse readings stored twice to their earliest id; writes the deduplicated table."""
    root = output_dir(spark, "dedupe_observation_history", out)
    deduped = quality.dedupe_observation_rows(load(spark, base, "observation_history"))
    return write_complete_table(deduped, f"{root}/observations", sort_within=["city", "timestamp"]).select("id", "city", "timestamp", "copies")


DEDUPE_OBSERVATION_HISTORY_SQL = """
SELECT min(id) AS id, city, "timestamp", count(*) AS copies
FROM observation_history
GROUP BY city, country, temperature, feels_like, temp_min, temp_max, pressure, humidity,
         visibility, wind_speed, wind_deg, rain_1h, cloud_coverage, description, "timestamp"
"""


def compact_observation_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rewrite the observation history partitioned by day and sorted by city."""
    root = output_dir(spark, "compact_observation_history", out)
    table = compaction.compact(load(spark, base, "observation_history"), f"{root}/observations")
    return table.select(*OBSERVATION_HISTORY_COLUMNS, "day")


COMPACT_OBSERVATION_HISTORY_SQL = """
SELECT *, CAST("timestamp" AS DATE) AS day FROM observation_history
"""


def final_hourly_revisions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Newest revision per city and window with its revision count; writes the table."""
    root = output_dir(spark, "final_hourly_revisions", out)
    newest = reconcile.newest_revisions(load(spark, base, "hourly_history")).drop("id")
    return write_complete_table(newest, f"{root}/hourly", sort_within=["city", "window_start"])


FINAL_HOURLY_REVISIONS_SQL = """
SELECT city, window_start, window_end, avg_temperature, min_temperature, max_temperature,
       avg_humidity, min_humidity, max_humidity, revisions
FROM (SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY id DESC) AS rn,
             count(*) OVER (PARTITION BY city, window_start) AS revisions
      FROM hourly_history)
WHERE rn = 1
"""


def hourly_history_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Stored hourly statistics against statistics recomputed from observations."""
    return reconcile.hourly_reconcile(load(spark, base, "hourly_history"),
                                      load(spark, base, "observation_history"))


HOURLY_HISTORY_RECONCILE_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY id DESC) rn
                 FROM hourly_history) WHERE rn = 1),
c AS (
  SELECT city, date_trunc('hour', "timestamp") AS window_start,
         avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
         min(temperature) AS min_temperature, max(temperature) AS max_temperature,
         avg(CAST(humidity AS DOUBLE)) AS avg_humidity,
         min(humidity) AS min_humidity, max(humidity) AS max_humidity
  FROM observation_history WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2)
SELECT coalesce(s.city, c.city) AS city, coalesce(s.window_start, c.window_start) AS window_start,
  CASE WHEN c.city IS NULL THEN 'only_stored'
       WHEN s.city IS NULL THEN 'only_computed'
       WHEN (s.avg_temperature IS NULL AND c.avg_temperature IS NULL
             OR abs(s.avg_temperature - c.avg_temperature)
                <= 1e-9 * greatest(abs(s.avg_temperature), abs(c.avg_temperature)))
        AND (s.avg_humidity IS NULL AND c.avg_humidity IS NULL
             OR abs(s.avg_humidity - c.avg_humidity)
                <= 1e-9 * greatest(abs(s.avg_humidity), abs(c.avg_humidity)))
        AND s.min_temperature IS NOT DISTINCT FROM c.min_temperature
        AND s.max_temperature IS NOT DISTINCT FROM c.max_temperature
        AND s.min_humidity IS NOT DISTINCT FROM c.min_humidity
        AND s.max_humidity IS NOT DISTINCT FROM c.max_humidity
       THEN 'match' ELSE 'differs' END AS status,
  s.avg_temperature AS stored_avg_temperature, c.avg_temperature AS computed_avg_temperature
FROM s FULL OUTER JOIN c ON s.city = c.city AND s.window_start = c.window_start
"""


def metrics_history_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Each stored metrics row against metrics recomputed from its city's same-time observations."""
    return reconcile.metrics_reconcile(load(spark, base, "metrics_history"),
                                       load(spark, base, "observation_history"))


def latest_conditions_upsert(spark: SparkSession, base: str, out: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the observation history, dealt into ``batches``, into a per-city latest-state table and read it back.

    The first batch is merged once more at the end, as after a retry; that changes nothing.
    """
    root = output_dir(spark, "latest_conditions_upsert", out)
    history = load(spark, base, "observation_history").where(F.col("city").isNotNull())
    for i in [*range(batches), 0]:
        upsert.merge_into_table(history.where(F.pmod("id", F.lit(batches)) == i), f"{root}/latest", i)
    return upsert.read_state(spark, f"{root}/latest")


LATEST_CONDITIONS_UPSERT_SQL = """
SELECT city, id, "timestamp", temperature, humidity, wind_speed, description
FROM (SELECT *, row_number() OVER (PARTITION BY city
                                   ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS rn
      FROM observation_history WHERE city IS NOT NULL)
WHERE rn = 1
"""
