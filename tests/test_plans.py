"""Physical plans: filters reach the scan, aggregations shuffle once, no Python in transforms."""

import re

from pyspark.sql import functions as F

from skymetrics.plans import history, serving


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_stats_shuffles_once_without_python(spark, data_root):
    plan = _plan(history.hourly_city_stats(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan
    assert "partial_avg" in plan


def test_city_lookup_pushes_the_filter(spark, data_root):
    df = serving.latest_observation(spark, f"{data_root}/sf0.001", city="x")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,x)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_latest_per_city_combines_before_shuffle(spark, data_root):
    plan = _plan(serving.latest_observation_per_city(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in plan and plan.count("Exchange") == 1


def test_projection_is_pruned(spark, data_root):
    plan = _plan(history.comfort_metrics_batch(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,city:string,temperature:float,humidity:int," \
           "wind_speed:float,timestamp:timestamp>" in plan


# Jobs that only read: their plans can be inspected without writing anything.
READ_ONLY = {
    history: ["hourly_city_stats", "daily_city_stats", "comfort_metrics_batch",
              "approx_daily_temperature_median", "condition_counts", "observation_null_profile",
              "hourly_history_reconcile", "metrics_history_reconcile"],
    serving: ["latest_hourly_per_city", "latest_metrics_per_city", "latest_observation_per_city",
              "city_snapshot", "cities_without_data", "city_dashboard_long_form"],
}


def test_filters_never_parse_json_again(spark, data_root):
    from skymetrics.operators import quality
    from skymetrics.streaming import jobs
    base = f"{data_root}/sf0.001"
    topic = spark.read.parquet(f"{base}/topic_messages.parquet")
    obs = topic.where(F.col("topic") == "weather.observations")
    resp = spark.read.parquet(f"{base}/api_responses.parquet")
    from skymetrics.operators import messages
    for df in [jobs.hourly_windows(obs), jobs.comfort_metrics(obs),
               quality.multi_condition_responses(resp), messages.reject_counts(topic),
               messages.rejected_messages(topic, "weather.hourly"),
               messages.key_mismatches(topic)]:
        filters = [line for line in _plan(df).split("\n")
                   if re.match(r"^[\s+\-:*()0-9]*Filter ", line)]
        assert filters
        for parse in ("from_json", "get_json_object", "jsonObjectKeys"):
            assert not any(parse in line for line in filters)


def test_a_cluster_needs_a_shared_work_folder():
    from types import SimpleNamespace

    import pytest

    from skymetrics.session import shared_root
    settings = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: settings, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf=settings))


def test_spreading_adds_no_shuffle_to_a_scan_with_enough_splits(spark):
    from skymetrics.plans.common import spread_rows
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert "Exchange" not in _plan(spread_rows(many))
    few = spark.range(0, 1000, numPartitions=1)
    spread = spread_rows(few)
    assert "RoundRobinPartitioning" in _plan(spread)
    assert spread.rdd.getNumPartitions() == cores
