from datetime import datetime

from pyspark.sql import functions as F

from skymetrics.operators import serve
from skymetrics.functions.text import field_label, field_label_text

HOURLY = ("id long, city string, window_start timestamp, window_end timestamp, "
          "avg_temperature double, min_temperature float, max_temperature float, "
          "avg_humidity double, min_humidity int, max_humidity int")
METRICS = "id long, city string, timestamp timestamp, heat_index float, dew_point float, wind_chill float"
OBS = ("id long, city string, country string, temperature float, feels_like float, "
       "temp_min float, temp_max float, pressure int, humidity int, visibility string, "
       "wind_speed float, wind_deg int, rain_1h float, cloud_coverage int, description string, "
       "timestamp timestamp")


def t(h, m=0):
    return datetime(2026, 3, 1, h, m)


# History rows below are made up for the tests.
def _tables(spark):
    hourly = spark.createDataFrame([
        (1, "A", t(10), t(11), 15.0, 10.0, 20.0, 50.0, 40, 60),
        (2, "A", t(9), t(10), 5.0, 5.0, 5.0, 50.0, 50, 50),      # older window, revised last
        (3, "A", t(10), t(11), 17.5, 10.0, 30.0, None, 40, 60),  # newest revision of 10:00
        (4, "A", t(9), t(10), 6.0, 5.0, 7.0, 50.0, 50, 50),
        (5, "B", t(10), t(11), 1.0, 1.0, 1.0, 1.0, 1, 1),
    ], HOURLY)
    metrics = spark.createDataFrame([
        (1, "A", t(10, 5), 1.0, 2.0, 3.0),
        (2, "A", t(10, 5), 1.5, None, 3.5),                      # tie on time: greater id wins
        (3, "B", None, 0.0, 0.0, 0.0),
    ], METRICS)
    obs = spark.createDataFrame([
        (1, "A", "XA", 9.98, 9.0, 8.0, 11.0, 1012, 50, "10000", 4.8, 90, 0.0001, 40,
         "light rain", t(10, 30)),
        (2, "A", None, 1.0, 1.0, 1.0, 1.0, 1, 1, "N/A", 1.0, 1, 0.0, 1, "x", None),
        (3, None, "XN", 1.0, 1.0, 1.0, 1.0, 1, 1, "N/A", 1.0, 1, 0.0, 1, "x", t(23)),
        (4, "B", "XB", 1.0, 1.0, 1.0, 1.0, 1, 1, "N/A", 1.0, 1, 0.0, 1, "x", t(1)),
        (5, "C", "XC", 1.0, 1.0, 1.0, 1.0, 1, 1, "N/A", 1.0, 1, 0.0, 1, "x", t(2)),
    ], OBS)
    return hourly, metrics, obs


def test_snapshot_and_missing_cities(spark):
    hourly, metrics, obs = _tables(spark)
    snap = {r["city"]: r for r in serve.snapshot_ids(hourly, metrics, obs).collect()}
    assert set(snap) == {"A", "B"}
    assert (snap["A"]["hourly_id"], snap["A"]["metrics_id"], snap["A"]["observation_id"]) == (3, 2, 1)
    cities = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "city string")
    gaps = {r["city"]: r for r in serve.cities_without_data(cities, hourly, metrics, obs).collect()}
    assert set(gaps) == {"C", "D"}
    assert gaps["C"]["has_observation"] and not gaps["C"]["has_hourly"]
    assert not gaps["D"]["has_observation"]


def test_long_form_text(spark):
    hourly, metrics, obs = _tables(spark)
    rows = serve.dashboard_long_form(hourly, metrics, obs).collect()
    a = {(r["section"], r["label"]): r["value"] for r in rows if r["city"] == "A"}
    assert len(a) == 26
    assert a[("hourly", "Avg temperature")] == "17.5"
    assert a[("hourly", "Avg humidity")] is None
    assert a[("hourly", "Window start")] == "2026-03-01 10:00:00"
    assert a[("metrics", "Dew point")] is None and a[("metrics", "Heat index")] == "1.5"
    assert a[("observation", "Temperature")] == "9.98"
    assert a[("observation", "Wind speed")] == "4.8"
    assert a[("observation", "Rain 1h")] == "0.0001"
    assert a[("observation", "Temp min")] == "8"
    assert a[("observation", "Pressure")] == "1012"
    one = serve.city_lookup(hourly, metrics, obs, "A").collect()
    assert len(one) == 26 and {r["section"] for r in one} == {"hourly", "metrics", "observation"}
    assert serve.city_lookup(hourly, metrics, obs, "C").count() == 0


def test_field_label(spark):
    assert field_label_text("avg_temperature") == "Avg temperature"
    assert field_label_text("rain_1h") == "Rain 1h"
    row = spark.createDataFrame([("cloud_coverage",)], "n string").select(
        field_label(F.col("n")).alias("l")).first()
    assert row["l"] == "Cloud coverage"
