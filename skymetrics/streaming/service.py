"""The whole weather service as one chain of streams.

Landed responses are classified, usable ones are published as observation
messages, metrics and hourly statistics are derived from those and published on
their own topics, and the messages of all three topics are stored.  Each step
is a query with its own checkpoint and can be stopped and started alone.

Between steps no row is lost or repeated.  Steps that only add rows use Spark's
file sink, whose log tells the next step which files count.  The hourly step
changes windows again and again, so it writes batches itself; a batch that is
written anew after a failure carries the same revision number, by which the
storing step knows its messages.

Observation and metrics messages carry the ``response_id`` they come from, which
breaks ties between readings of the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from skymetrics.functions.comfort import with_comfort_metrics
from skymetrics.operators import encode, ingest, messages
from skymetrics.operators.aggregate import flatten_window
from skymetrics.operators.latest import latest_per_key
from skymetrics.schemas import HOURLY_MEASURES, MESSAGE
from skymetrics.sinks.tables import write_batch_partition
from skymetrics.sources.tables import stream_table
from skymetrics.sources.topics import HOURLY_TOPIC, METRICS_TOPIC, OBSERVATIONS_TOPIC, stream_topics
from skymetrics.streaming import jobs
from skymetrics.streaming.jobs import Sinks

# How long after its first attempt a batch of hourly messages may be written anew.
RETRY_TIME = "7 days"


def _append(df: DataFrame, name: str, path: str, sinks: Sinks, trigger: dict, partition_by: str | None = None) -> StreamingQuery:
    """Run an append-only step into files that later steps read exactly once."""
    writer = df.writeStream.queryName(name).format("parquet").option("path", path).option("checkpointLocation", sinks.checkpoint(name))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.trigger(**trigger).start()


def _message_rows(encoded: DataFrame, topic: str, offset: Column, partition: Column | None = None, *extra: Column) -> DataFrame:
    """Keys and values as rows of a topic's files."""
    as_bytes = [F.encode(F.col(c), "UTF-8").alias(c) for c in ("key", "value")]
    return encoded.select(*as_bytes, F.lit(topic).alias("topic"), (F.lit(0) if partition is None else partition.cast("int")).alias("partition"), offset.cast("long").alias("offset"),
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), *extra)


def start_classify(responses: DataFrame, sinks: Sinks, trigger: dict) -> StreamingQuery:
    """Sort distinct responses into observations, failures and quarantine: table ``responses`` by ``outcome``."""
    jobs.prefer_rocksdb(responses.sparkSession)
    classified = ingest.classify_responses(responses).dropDuplicates(["response_id"])
    return _append(classified, "classify", sinks.table("responses"), sinks, trigger, "outcome")


def start_publish(spark: SparkSession, sinks: Sinks, trigger: dict, max_files: int | None = None) -> StreamingQuery:
    """Publish each observation of ``responses``."""
    path = sinks.table("responses")
    usable = stream_table(spark, path, spark.read.parquet(path).schema, max_files).where(F.col("outcome") == ingest.OK)
    encoded = encode.encode_observations(ingest.observations(usable), "response_id", [*ingest.OBSERVATION_COLUMNS, "response_id"])
    return _append(_message_rows(encoded, OBSERVATIONS_TOPIC, F.col("response_id")), "publish", sinks.topic(OBSERVATIONS_TOPIC), sinks, trigger)


def start_metrics(observations: DataFrame, sinks: Sinks, trigger: dict) -> StreamingQuery:
    """Publish the comfort metrics of each observation message."""
    metrics = with_comfort_metrics(messages.decode_observations(observations, objects_only=True, response_id=True))
    encoded = encode.encode_metrics(metrics, "response_id", extra=["response_id"])
    return _append(_message_rows(encoded, METRICS_TOPIC, F.col("response_id")), "metrics", sinks.topic(METRICS_TOPIC), sinks, trigger)


def start_hourly(observations: DataFrame, sinks: Sinks, trigger: dict) -> StreamingQuery:
    """Publish every window that a trigger changed; the trigger's number leads the messages' offsets."""
    jobs.prefer_rocksdb(observations.sparkSession)

    def publish(windows: DataFrame, batch_id: int) -> None:
        flat = flatten_window(windows).withColumn("place", F.monotonically_increasing_id())
        encoded = encode.encode_hourly(flat.withColumn("id", F.struct("place", "city")))
        # a task's number and its row's number, as they make up the generated id
        task, row = F.shiftright("id.place", 33), F.col("id.place") % (1 << 33)
        rows = _message_rows(encoded, HOURLY_TOPIC, F.lit(batch_id << 33) + row, task, F.col("id.city").alias("city"))
        write_batch_partition(rows, sinks.topic(HOURLY_TOPIC), batch_id)

    return (jobs.hourly_windows(observations).writeStream.queryName("hourly").outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", sinks.checkpoint("hourly")).trigger(**trigger).start())


def _hourly_messages(spark: SparkSession, sinks: Sinks, max_files: int | None) -> DataFrame:
    """The hourly topic without messages of batches that were written anew."""
    schema = StructType([*MESSAGE.fields]).add("city", StringType()).add("batch_id", LongType())
    rows = stream_table(spark, sinks.topic(HOURLY_TOPIC), schema, max_files)
    return rows.withWatermark("timestamp", RETRY_TIME).dropDuplicatesWithinWatermark(["batch_id", "key", "city"]).select(*MESSAGE.names)


def start_store(spark: SparkSession, sinks: Sinks, trigger: dict, max_files: int | None = None) -> StreamingQuery:
    """Store the messages of all three topics in their history tables; incomplete ones go to quarantine."""
    every = _hourly_messages(spark, sinks, max_files)
    for topic in (OBSERVATIONS_TOPIC, METRICS_TOPIC):
        every = every.unionByName(stream_topics(spark, [topic], sinks.topic(topic), max_files_per_trigger=max_files))
    return jobs.start_store_messages(every, sinks, trigger, response_id=True)


def dashboard(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """Each city's latest stored observation, metrics and window, for cities that have all three."""
    def latest(table: str, time: str, tiebreak: str, *shown: str) -> DataFrame:
        # picking carries whole rows, so they only hold what is shown
        rows = spark.read.parquet(sinks.table(table)).select("city", time, tiebreak, *shown)
        return latest_per_key(rows, time, tiebreak=tiebreak).drop(tiebreak)

    observed = latest("observation_history", "timestamp", "response_id", "temperature", "humidity", "description").withColumnRenamed("timestamp", "observed_at")
    metrics = latest("metrics_history", "timestamp", "response_id", "heat_index", "dew_point", "wind_chill").withColumnRenamed("timestamp", "metrics_at")
    windows = latest("hourly_history", "window_start", "offset", *HOURLY_MEASURES)
    return observed.join(metrics, "city").join(windows, "city")
