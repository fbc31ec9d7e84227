import json

import pytest
from pyspark.sql import functions as F

from skymetrics.operators import encode, messages
from skymetrics.schemas import MESSAGE

OBS = "weather.observations"
MET = "weather.metrics"
HOUR = "weather.hourly"


# Observation messages below are made up for the tests, including the broken ones.
def _full_observation(**over):
    row = {"city": "Oslo", "country": "NO", "temperature": 1.5, "feels_like": 0.5,
           "temp_min": 1.0, "temp_max": 2.0, "pressure": 1010, "humidity": 80,
           "visibility": 10000, "wind_speed": 5.0, "wind_deg": 90, "rain_1h": 0,
           "cloud_coverage": 20, "description": "clear sky", "icon": "01d",
           "timestamp": "2026-03-01T10:05:00"}
    row.update(over)
    return row


def _messages(spark, items):
    rows = []
    for i, (topic, value, key) in enumerate(items):
        raw = value if isinstance(value, (bytes, bytearray)) else value.encode("utf-8")
        rows.append((key.encode() if key else None, bytearray(raw), topic, 0, i, None, 0))
    return spark.createDataFrame(rows, MESSAGE)


def test_decode_observations_tolerates_bad_values(spark):
    bad_types = _full_observation(humidity="71%", pressure=1010.5, temperature=3)
    no_icon = dict(_full_observation())
    no_icon.pop("icon")
    df = _messages(spark, [
        (OBS, json.dumps(_full_observation()), None),
        (OBS, json.dumps(bad_types), None),
        (OBS, '{"city": "Oslo", "temp', None),                 # truncated
        (OBS, b'{"city": "\xff\xfe"}', None),                 # not UTF-8
        (OBS, "[1, 2]", None),                                # not an object
        (OBS, json.dumps(_full_observation(timestamp="2026-03-01 10:05:00")), None),
        (OBS, json.dumps(no_icon), None),
    ])
    rows = {r["offset"]: r for r in messages.decode_observations(df).collect()}
    assert rows[0]["visibility"] == "10000" and rows[0]["temperature"] == 1.5
    assert str(rows[0]["timestamp"]) == "2026-03-01 10:05:00"
    assert rows[1]["humidity"] is None and rows[1]["pressure"] is None
    assert rows[1]["temperature"] == 3.0 and rows[1]["city"] == "Oslo"
    for off in (2, 3, 4):
        assert all(rows[off][c] is None for c in rows[off].asDict() if c not in ("partition", "offset"))
    assert rows[5]["timestamp"] is None and rows[5]["city"] == "Oslo"
    assert rows[6]["icon"] is None


def test_validation_reports_missing_keys_in_order(spark):
    missing_two = _full_observation()
    del missing_two["wind_deg"], missing_two["country"]
    no_time = _full_observation()
    del no_time["timestamp"]
    df = _messages(spark, [
        (OBS, json.dumps(_full_observation(pressure=None)), None),
        (OBS, json.dumps(missing_two), None),
        (OBS, json.dumps(no_time), None),
        (OBS, "not json", None),
        (MET, json.dumps({"city": "Oslo", "timestamp": "2026-03-01T10:05:00.000Z",
                          "heat_index": 1.0, "wind_chill": 2.0}), "2026-03-01 10:05:00"),
        (HOUR, json.dumps({"window": {"start": "2026-03-01T10:00:00.000Z"}, "city": "Oslo",
                           "avg_temperature": 1.0, "min_temperature": 1.0,
                           "max_temperature": 1.0, "avg_humidity": 1.0, "min_humidity": 1,
                           "max_humidity": 1}), "2026-03-01 10:00:00"),
        (HOUR, json.dumps({"window": "x", "city": "Oslo"}), None),
    ])
    out = {r["offset"]: r for r in messages.validate_messages(df).collect()}
    assert out[0]["outcome"] == "stored" and out[0]["missing"] == []
    assert out[1]["missing"] == ["country", "wind_deg"]
    assert out[2]["missing"] == ["timestamp"]
    assert out[3]["outcome"] == "malformed" and out[3]["missing"] is None
    assert out[4]["missing"] == ["dew_point"]
    assert out[5]["missing"] == ["window.end"]
    assert out[6]["missing"] == ["avg_temperature", "min_temperature", "max_temperature",
                                 "avg_humidity", "min_humidity", "max_humidity"]
    counts = {(r["topic"], r["missing_key"]): r["messages"]
              for r in messages.reject_counts(df).collect()}
    assert counts[(OBS, "(malformed)")] == 1 and counts[(OBS, "country")] == 1


def test_encoders_round_trip(spark):
    obs = spark.createDataFrame(
        [(1, "Oslo", None, 1.68, 0.5, 1.0, 2.0, None, 80, "N/A", 4.8, 90, 0.0, 20, "clear",
          "2026-03-01 10:05:00")],
        "id long, city string, country string, temperature float, feels_like float, "
        "temp_min float, temp_max float, pressure int, humidity int, visibility string, "
        "wind_speed float, wind_deg int, rain_1h float, cloud_coverage int, description string, "
        "ts string").withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    row = encode.encode_observations(obs).first()
    value = json.loads(row["value"])
    assert row["key"] is None and value["country"] is None and value["pressure"] is None
    assert value["timestamp"] == "2026-03-01T10:05:00" and value["visibility"] == "N/A"
    import numpy as np
    assert np.float32(value["temperature"]) == np.float32(1.68)
    assert len(value) == 15
    decoded = messages.decode_observations(_messages(spark, [(OBS, row["value"], None)])).first()
    assert decoded["temperature"] == obs.first()["temperature"]
    assert decoded["timestamp"] == obs.first()["timestamp"]

    met = obs.select("id", "city", "timestamp", F.lit(1.5).cast("float").alias("heat_index"),
                     F.lit(None).cast("float").alias("dew_point"),
                     F.lit(-2.25).cast("float").alias("wind_chill"))
    row = encode.encode_metrics(met).first()
    assert row["key"] == "2026-03-01 10:05:00"
    value = json.loads(row["value"])
    assert "dew_point" not in value and value["timestamp"] == "2026-03-01T10:05:00.000Z"
    back = messages.decode_metrics(_messages(spark, [(MET, row["value"], row["key"])])).first()
    assert back["wind_chill"] == -2.25 and back["dew_point"] is None
    assert back["timestamp"] == obs.first()["timestamp"]


def test_key_mismatches(spark):
    good = json.dumps({"city": "a", "timestamp": "2026-03-01T10:05:00.000Z"})
    df = _messages(spark, [
        (MET, good, "2026-03-01 10:05:00"),
        (MET, good, "2026-03-01 11:05:00"),
        (MET, good, None),
        (MET, json.dumps({"city": "a"}), "2026-03-01 10:05:00"),
        (HOUR, json.dumps({"window": {"start": "2026-03-01T10:00:00.000Z"}}), "2026-03-01 10:00:00"),
        (MET, "broken", "x"),
    ])
    rows = {r["offset"]: r for r in messages.key_mismatches(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3]["expected_key"] is None and rows[2]["key_text"] is None


# Complete messages made up for the test, then damaged on purpose.
METRICS_TEXT = '{"city": "L\'Aquila", "timestamp": "2026-03-01T10:00:00.000Z", "heat_index": 1.5, "dew_point": null, "wind_chill": 2}'
HOURLY_TEXT = ('{"window": {"start": "2026-03-01T10:00:00.000Z", "end": "2026-03-01T11:00:00.000Z"}, "city": "Oslo", "avg_temperature": 1,'
               ' "min_temperature": 1, "max_temperature": 1, "avg_humidity": 1, "min_humidity": 1, "max_humidity": 1}')


@pytest.mark.parametrize("text", [METRICS_TEXT, HOURLY_TEXT])
def test_a_value_is_exactly_one_json_object(spark, text):
    from skymetrics.functions.jsontext import json_keys
    whole = [text, f" {text}\n", text.replace("1", "NaN", 1) if "window" not in text else text]
    damaged = [f"{text} junk", f"{text}{text}", f"{text} {text}", f"{text}}}", text.replace('"', "'"), f"[{text}]", f"{text},", '"text"', "7",
               "null", "", " ", text[:-1]]
    rows = spark.createDataFrame([(t,) for t in whole + damaged], "t string").select("t", json_keys("t").alias("k")).collect()
    assert [r["t"] for r in rows if r["k"] is None] == damaged


def test_damaged_values_are_malformed_everywhere(spark):
    values = [METRICS_TEXT, METRICS_TEXT + " junk", METRICS_TEXT + METRICS_TEXT]
    df = spark.createDataFrame([("weather.metrics", 0, i, bytearray(v.encode())) for i, v in enumerate(values)],
                               "topic string, partition int, offset long, value binary")
    assert {r["offset"]: r["outcome"] for r in messages.validate_messages(df).collect()} == {0: "stored", 1: "malformed", 2: "malformed"}
    assert [r["offset"] for r in messages.decode_metrics(df).where("city IS NOT NULL").collect()] == [0]


def test_a_text_window_has_no_keys_to_check(spark):
    text = HOURLY_TEXT.replace('{"start": "2026-03-01T10:00:00.000Z", "end": "2026-03-01T11:00:00.000Z"}', '"{}"')
    df = spark.createDataFrame([("weather.hourly", bytearray(t.encode())) for t in (text, text.replace('"{}"', "{}"))], "topic string, value binary")
    assert [r["missing"] for r in messages.validate_messages(df).collect()] == [[], ["window.start", "window.end"]]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_message_is_checked_once(spark):
    # made up for the test; the last ones are damaged on purpose, or have no value or no known topic
    values = [(MET, METRICS_TEXT), (MET, METRICS_TEXT), (HOUR, HOURLY_TEXT), (OBS, json.dumps(_full_observation())), (OBS, "{}"), (OBS, METRICS_TEXT + " junk"),
              (MET, ""), (HOUR, None), (None, METRICS_TEXT), ("other", METRICS_TEXT)]
    df = spark.createDataFrame([(t, 0, i, None if v is None else bytearray(v.encode())) for i, (t, v) in enumerate(values)],
                               "topic string, partition int, offset long, value binary")
    checked = messages.validate_messages(df)
    assert [(r["outcome"], r["missing"]) for r in checked.orderBy("offset").collect()] == [
        *[("stored", [])] * 4, ("missing_keys", messages.OBSERVATION_REQUIRED), *[("malformed", None)] * 3, *[("missing_keys", None)] * 2]
    assert _plan(checked.where("outcome <> 'stored'")).count("[city,country,temperature") == 1
    held = spark.createDataFrame(checked.collect(), checked.schema)
    for decode in (messages.decode_observations, messages.decode_metrics, messages.decode_hourly):
        again = decode(held, validated=True)
        assert again.collect() == decode(df).collect()
        assert "jsonObjectKeys" in _plan(decode(df)) and "jsonObjectKeys" not in _plan(again)
