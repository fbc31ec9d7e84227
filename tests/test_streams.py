"""Streaming jobs: revisions of late windows, restarts, replays and equality with batch."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F
from skymetrics.schemas import MESSAGE
from skymetrics.sources.topics import stream_topics
from skymetrics.streaming import jobs

OBS = "weather.observations"


# Observation messages below are made up for the tests.
def _obs_value(ts, temp, city="Oslo"):
    return json.dumps({"city": city, "country": "NO", "temperature": temp, "feels_like": temp,
                       "temp_min": temp, "temp_max": temp, "pressure": 1000, "humidity": 50,
                       "visibility": 10000, "wind_speed": 5.0, "wind_deg": 1, "rain_1h": 0,
                       "cloud_coverage": 1, "description": "x", "icon": "01d",
                       "timestamp": f"2026-03-01T{ts}:00"})


def _to_parquet(pdf, path):
    pdf = pdf.copy()
    for col in pdf.columns:
        if str(pdf[col].dtype).startswith("datetime64"):
            pdf[col] = pdf[col].dt.tz_localize("UTC")
    pdf.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _write_batch(spark, folder, n, rows, start_offset):
    data = [(None, bytearray(v.encode()), OBS, 0, start_offset + i, datetime(2026, 3, 2, n), 0)
            for i, v in enumerate(rows)]
    path = os.path.join(folder, f"part-{n:03d}.parquet")
    _to_parquet(spark.createDataFrame(data, MESSAGE).toPandas(), path)
    os.utime(path, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))


def test_late_rows_revise_windows_and_restart_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    batches = [[("10:05", 10), ("10:35", 20)], [("15:00", 5)], [("16:00", 7)], [("10:50", 30)]]
    offset = 0
    for n, rows in enumerate(batches):
        _write_batch(spark, src, n, [_obs_value(t, v) for t, v in rows], offset)
        offset += len(rows)
    sinks = jobs.Sinks(str(tmp_path / "out"))

    def run():
        source = stream_topics(spark, [OBS], src, max_files_per_trigger=1)
        jobs.run_to_end([jobs.start_hourly_stats(source, sinks, {"availableNow": True})])
        return spark.read.parquet(sinks.table("hourly_stats"))

    first = run()
    emitted = sorted((r["batch_id"], r["window_start"].hour, r["avg_temperature"])
                     for r in first.collect())
    assert emitted == [(0, 10, 15.0), (1, 15, 5.0), (2, 16, 7.0), (3, 10, 20.0)]
    assert run().count() == 4
    final = {r["window_start"].hour: r["avg_temperature"]
             for r in jobs.newest_revisions(first).collect()}
    assert final == {10: 20.0, 15: 5.0, 16: 7.0}
    published = spark.read.parquet(sinks.topic("weather.hourly"))
    assert published.count() == 4
    keys = {r["key"].decode() for r in published.collect()}
    assert "2026-03-01 10:00:00" in keys


def test_window_state_is_split_by_cores_not_by_shuffle_partitions(spark, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    _write_batch(spark, src, 0, [_obs_value("10:05", 10)], 0)
    cores, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    for wanted, partitions in ((cores + 3, cores), (1, 1)):
        sinks = jobs.Sinks(str(tmp_path / f"out{wanted}"))
        spark.conf.set(key, str(wanted))
        try:
            query = jobs.start_hourly_stats(stream_topics(spark, [OBS], src), sinks, {"availableNow": True})
            assert spark.conf.get(key) == str(wanted)   # later queries of the session aren't affected
        finally:
            spark.conf.set(key, before)
        jobs.run_to_end([query])
        assert query.lastProgress.stateOperators[0].numShufflePartitions == partitions
        assert spark.read.parquet(sinks.table("hourly_stats")).count() == 1


def test_watermark_drops_too_late_rows(spark, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    _write_batch(spark, src, 0, [_obs_value("10:05", 10)], 0)
    _write_batch(spark, src, 1, [_obs_value("15:00", 5)], 1)
    _write_batch(spark, src, 2, [_obs_value("16:00", 7)], 2)
    _write_batch(spark, src, 3, [_obs_value("10:50", 30)], 3)
    sinks = jobs.Sinks(str(tmp_path / "out"))
    source = stream_topics(spark, [OBS], src, max_files_per_trigger=1)
    jobs.run_to_end([jobs.start_hourly_stats(source, sinks, {"availableNow": True},
                                             watermark="1 hour")])
    out = spark.read.parquet(sinks.table("hourly_stats"))
    assert out.where(F.col("window_start").cast("string").contains("10:00")).count() == 1


def test_store_messages_routes_and_quarantines(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    sinks = jobs.Sinks(str(tmp_path / "out"))
    source = stream_topics(spark, ["weather.observations", "weather.metrics", "weather.hourly"],
                           f"{base}/topic_messages.parquet")
    jobs.run_to_end([jobs.start_store_messages(source, sinks, {"availableNow": True})])
    outcomes = spark.read.parquet(sinks.table("outcomes"))
    total = spark.read.parquet(f"{base}/topic_messages.parquet").count()
    assert outcomes.count() == total
    stored = sum(spark.read.parquet(sinks.table(t)).count()
                 for t in ("observation_history", "metrics_history", "hourly_history"))
    rejected = spark.read.parquet(sinks.table("quarantine")).count()
    assert stored + rejected == total
    assert outcomes.where(F.col("outcome") == "stored").count() == stored
    obs = spark.read.parquet(sinks.table("observation_history"))
    assert "icon" not in obs.columns and {"topic", "partition", "offset"} <= set(obs.columns)


def test_storing_reads_no_column_that_it_does_not_store(spark, data_root, tmp_path, capsys):
    source = stream_topics(spark, [OBS], f"{data_root}/sf0.001/topic_messages.parquet").repartition(2)
    query = jobs.start_store_messages(source, jobs.Sinks(str(tmp_path / "out")), {"availableNow": True})
    jobs.run_to_end([query])
    query.explain()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in capsys.readouterr().out


def test_metrics_stream_restart_neither_skips_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    sinks = jobs.Sinks(str(tmp_path / "out"))
    dry = json.loads(_obs_value("12:00", 3.0))
    dry["humidity"] = 0
    _write_batch(spark, src, 0, [_obs_value("10:05", 10), json.dumps(dry)], 0)

    def run():
        source = stream_topics(spark, [OBS], src, max_files_per_trigger=1)
        jobs.run_to_end([jobs.start_comfort_metrics(source, sinks, {"availableNow": True})])

    run()
    _write_batch(spark, src, 1, [_obs_value("11:00", 4), "{not json"], 2)   # broken on purpose
    run()
    stored = spark.read.parquet(sinks.table("comfort_metrics"))
    # the value that is not a JSON object (offset 3) gives no metrics
    assert sorted(r["offset"] for r in stored.collect()) == [0, 1, 2]
    published = spark.read.parquet(sinks.topic("weather.metrics")).collect()
    assert len(published) == 3
    values = {json.loads(r["value"].decode())["timestamp"]: (r["key"], json.loads(r["value"]))
              for r in published if r["key"] is not None}
    key, value = values["2026-03-01T12:00:00.000Z"]
    assert key.decode() == "2026-03-01 12:00:00"
    # humidity 0 has no dew point, so the key is left out; 3 C with 5 m/s is windy
    assert "dew_point" not in value and abs(value["wind_chill"] - 1.8139) < 1e-4


def test_replayed_topic_folder_revises_across_triggers(spark, tmp_path):
    from skymetrics.plans import streams
    src = str(tmp_path / "topic")
    os.makedirs(src)
    _write_batch(spark, src, 0, [_obs_value("10:05", 10), _obs_value("11:00", 1)], 0)
    _write_batch(spark, src, 1, [_obs_value("10:35", 20)], 2)
    changelog = streams.hourly_changelog_stream(spark, None, out=str(tmp_path / "out"),
                                                topic_path=src, max_files_per_trigger=1)
    ten = sorted((r["revision"], r["avg_temperature"]) for r in changelog.collect()
                 if r["window_start"].hour == 10)
    assert ten == [(0, 10.0), (1, 15.0)]
    assert changelog.count() == 3
