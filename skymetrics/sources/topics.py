"""Broker topics, read in the row layout of Spark's Kafka source.

With ``bootstrap_servers`` the Kafka source is used.  Without it a topic is
a Parquet table in the same layout (``key, value, topic, partition, offset,
timestamp, timestampType``), which is how topics are replayed offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.schemas import MESSAGE
from skymetrics.sources.tables import stream_table

OBSERVATIONS_TOPIC = "weather.observations"
METRICS_TOPIC = "weather.metrics"
HOURLY_TOPIC = "weather.hourly"
ALL_TOPICS = (OBSERVATIONS_TOPIC, METRICS_TOPIC, HOURLY_TOPIC)

MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]


def read_topics(spark: SparkSession, topics: Sequence[str], path: str | None = None,
                bootstrap_servers: str | None = None) -> DataFrame:
    """All messages of ``topics`` as one batch DataFrame (an implicit UNION ALL)."""
    if bootstrap_servers:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .load().select(*MESSAGE_COLUMNS))
    df = spark.read.schema(MESSAGE).parquet(path)
    return df.where(F.col("topic").isin(list(topics)))


def stream_topics(spark: SparkSession, topics: Sequence[str], path: str | None = None,
                  bootstrap_servers: str | None = None, starting_offsets: str = "earliest",
                  max_files_per_trigger: int | None = None,
                  min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """All messages of ``topics`` as one stream, each row tagged with its topic.

    Progress lives in the query's checkpoint, which takes the place of a
    consumer group: a restart resumes after the last committed offsets.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", starting_offsets))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*MESSAGE_COLUMNS)
    df = stream_table(spark, path, MESSAGE, max_files_per_trigger)
    return df.where(F.col("topic").isin(list(topics)))
