"""Stream jobs run over a table folder: the topics and responses replayed as file streams.

Each job drains the available input with an ``availableNow`` trigger, then
returns what its sinks hold.  Run against Kafka, the same start functions in
:mod:`skymetrics.streaming.jobs` take a Kafka stream and a processing-time
trigger instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymetrics.plans.common import output_dir
from skymetrics.schemas import HOURLY_COLUMNS, RESPONSE, STORED_OBSERVATION_COLUMNS
from skymetrics.session import use_utc
from skymetrics.sources.tables import stream_table, table_path
from skymetrics.sources.topics import ALL_TOPICS, OBSERVATIONS_TOPIC, stream_topics
from skymetrics.streaming import jobs, service

DRAIN = {"availableNow": True}

# Bounds of one trigger, so that a long backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 200
MAX_OFFSETS_PER_TRIGGER = 5_000_000


def _replayed(stream: DataFrame, min_partitions: int | None) -> DataFrame:
    """A file stream's rows dealt to ``min_partitions`` tasks (default: one per core), as files are parsed whole."""
    return stream.repartition(min_partitions or stream.sparkSession.sparkContext.defaultParallelism)


def _topics(spark: SparkSession, topics: Sequence[str], path: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
            min_partitions: int | None = None) -> DataFrame:
    use_utc(spark)
    return _replayed(stream_topics(spark, topics, path, max_files_per_trigger=max_files_per_trigger), min_partitions)


def _observations(spark: SparkSession, base: str, topic_path: str | None = None,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The observation topic as a stream: ``topic_path``, else the base folder's topic table."""
    return _topics(spark, [OBSERVATIONS_TOPIC], topic_path or table_path(base, "topic_messages"), max_files_per_trigger)


def start_live_streams(spark: SparkSession, bootstrap_servers: str, out: str, starting_offsets: str = "latest",
                       trigger: dict | None = None, max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER,
                       min_partitions: int | None = None) -> list[StreamingQuery]:
    """Run the metrics, hourly-statistics and storage streams against a live broker until stopped.

    ``starting_offsets`` holds for the first start; later ones resume from the
    checkpoints under ``out``.  The default trigger is every 60 minutes.
    """
    use_utc(spark)
    sinks = jobs.Sinks(out, bootstrap_servers=bootstrap_servers)
    trigger = trigger or {"processingTime": "60 minutes"}

    def topics(names: Sequence[str]) -> DataFrame:
        return stream_topics(spark, names, bootstrap_servers=bootstrap_servers, starting_offsets=starting_offsets,
                             max_offsets_per_trigger=max_offsets_per_trigger, min_partitions=min_partitions)

    return [*jobs.start_fan_out(lambda: topics([OBSERVATIONS_TOPIC]), sinks, trigger),
            jobs.start_store_messages(topics(ALL_TOPICS), sinks, trigger)]


def comfort_metrics_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Metrics for every observation message, published on the metrics topic."""
    sinks = jobs.Sinks(output_dir(spark, "comfort_metrics_stream", out))
    jobs.run_to_end([jobs.start_comfort_metrics(_observations(spark, base), sinks, DRAIN)])
    return spark.read.parquet(sinks.table("comfort_metrics")).select(
        "partition", "offset", "city", "timestamp", "heat_index", "dew_point", "wind_chill")


def _hourly(spark: SparkSession, base: str, out: str | None, job: str,
            watermark: str | None, topic_path: str | None = None,
            max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, arrivals: Iterable[object] | None = None) -> DataFrame:
    sinks = jobs.Sinks(output_dir(spark, job, out))

    def start(trigger: dict) -> StreamingQuery:
        source = _observations(spark, base, topic_path, max_files_per_trigger)
        return jobs.start_hourly_stats(source, sinks, trigger, watermark=watermark)

    if arrivals is None:
        jobs.run_to_end([start(DRAIN)])
    else:
        jobs.follow(lambda: start({"processingTime": "0 seconds"}), arrivals)
    return spark.read.parquet(sinks.table("hourly_stats"))


def hourly_stats_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly statistics kept without a lateness limit; the newest revision of every window."""
    changelog = _hourly(spark, base, out, "hourly_stats_stream", None)
    return jobs.newest_revisions(changelog).select(*HOURLY_COLUMNS)


def hourly_changelog_stream(spark: SparkSession, base: str, out: str | None = None,
                            topic_path: str | None = None,
                            max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                            arrivals: Iterable[object] | None = None) -> DataFrame:
    """Every stored revision of every city-hour window, ordered by ``revision``.

    A topic folder given as ``topic_path`` is replayed in file order,
    ``max_files_per_trigger`` files per trigger, so each trigger that touches
    a window adds one revision of it.  With the same ``out``, a later call
    goes on where the last one ended.  ``arrivals`` adds messages to that folder, step by step,
    while the stream runs (see :func:`skymetrics.streaming.jobs.follow`).
    """
    changelog = _hourly(spark, base, out, "hourly_changelog_stream", None, topic_path,
                        max_files_per_trigger, arrivals)
    return changelog.select(*HOURLY_COLUMNS, F.col("batch_id").alias("revision"))


def hourly_stats_watermarked_stream(spark: SparkSession, base: str, out: str | None = None,
                                    lateness: str = "1 hour", topic_path: str | None = None,
                                    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                                    arrivals: Iterable[object] | None = None) -> DataFrame:
    """Hourly statistics with bounded state: readings later than the watermark are dropped.

    The watermark moves between triggers, so only a replay in several
    triggers (``topic_path`` with ``max_files_per_trigger`` or ``arrivals``) can drop rows.
    """
    changelog = _hourly(spark, base, out, "hourly_stats_watermarked_stream",
                        jobs.watermark_delay(lateness), topic_path, max_files_per_trigger, arrivals)
    return jobs.newest_revisions(changelog).select(*HOURLY_COLUMNS)


def observation_stream_fan_out(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the metrics and hourly streams together; per stream, its batches and output rows."""
    sinks = jobs.Sinks(output_dir(spark, "observation_stream_fan_out", out))
    jobs.run_to_end(jobs.start_fan_out(lambda: _observations(spark, base), sinks, DRAIN))

    def summary(name: str, table: str) -> DataFrame:
        return (spark.read.parquet(sinks.table(table))
                .agg(F.count_distinct("batch_id").alias("batches"),
                     F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("stream"), "batches", "rows"))
    return summary("comfort_metrics", "comfort_metrics").unionByName(
        summary("hourly_stats", "hourly_stats"))


def store_topic_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate and store all three topics; one outcome row per message."""
    sinks = jobs.Sinks(output_dir(spark, "store_topic_messages", out))
    source = _topics(spark, ALL_TOPICS, table_path(base, "topic_messages"))
    jobs.run_to_end([jobs.start_store_messages(source, sinks, DRAIN)])
    return spark.read.parquet(sinks.table("outcomes")).select(
        "topic", "partition", "offset", "outcome", "missing")


def ingest_response_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest landed responses as a stream; one observation per usable response_id."""
    use_utc(spark)
    sinks = jobs.Sinks(output_dir(spark, "ingest_response_stream", out))
    source = _replayed(stream_table(spark, table_path(base, "api_responses"), RESPONSE, MAX_FILES_PER_TRIGGER), None)
    jobs.run_to_end([jobs.start_ingest_responses(source, sinks, DRAIN)])
    return spark.read.parquet(sinks.table("observations")).select(
        "response_id", *[c for c in STORED_OBSERVATION_COLUMNS if c != "timestamp"], "icon",
        "timestamp")


def response_to_dashboard_stream(spark: SparkSession, base: str, out: str | None = None, responses_path: str | None = None,
                                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The whole service over the landed responses: each city's latest conditions as its tables hold them.

    Every step works off what the one before it wrote, then stops.  With the same ``out``, a later call goes on where
    each step ended, also after a failure, so responses that landed meanwhile reach the result once.
    """
    use_utc(spark)
    sinks = jobs.Sinks(output_dir(spark, "response_to_dashboard_stream", out))
    responses = stream_table(spark, responses_path or table_path(base, "api_responses"), RESPONSE, max_files_per_trigger)
    jobs.run_to_end([service.start_classify(_replayed(responses, None), sinks, DRAIN)])
    jobs.run_to_end([service.start_publish(spark, sinks, DRAIN, MAX_FILES_PER_TRIGGER)])

    def published() -> DataFrame:
        return stream_topics(spark, [OBSERVATIONS_TOPIC], sinks.topic(OBSERVATIONS_TOPIC), max_files_per_trigger=MAX_FILES_PER_TRIGGER)

    jobs.run_to_end([service.start_metrics(published(), sinks, DRAIN), service.start_hourly(published(), sinks, DRAIN)])
    jobs.run_to_end([service.start_store(spark, sinks, DRAIN, MAX_FILES_PER_TRIGGER)])
    return service.dashboard(spark, sinks)
