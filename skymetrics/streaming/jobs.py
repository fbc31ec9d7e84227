"""Continuous jobs over the observation topic, all three topics, and landed responses.

Every job checkpoints its progress (and its state, when it has any) under
its checkpoint folder, so a restart resumes after the last committed
micro-batch.  Outputs are written per micro-batch into partition
``batch_id=<id>`` with only that partition replaced, so a batch replayed
after a failure adds no duplicate rows; Kafka topic writes are
at-least-once.

Stateful jobs keep window state without eviction unless a watermark is
asked for.  Reading times are local clocks, so a watermark (global to the
query) must exceed the spread of the cities' UTC offsets plus the allowed
lateness, or eastern cities would make western readings look late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymetrics.functions.comfort import with_comfort_metrics
from skymetrics.operators import encode, ingest, messages
from skymetrics.operators.aggregate import flatten_window, windowed_stats
from skymetrics.schemas import OBSERVATION_FIELDS, STORED_OBSERVATION_COLUMNS
from skymetrics.sinks.tables import write_batch_partition, write_jdbc_messages
from skymetrics.sinks.topics import publish
from skymetrics.sources.topics import HOURLY_TOPIC, METRICS_TOPIC, OBSERVATIONS_TOPIC

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Offsets of local clocks span UTC-12 to UTC+14.
CLOCK_SPREAD = "26 hours"


@dataclass
class Sinks:
    """Where a job writes: a folder for tables and checkpoints, optionally Kafka and a database.

    With ``jdbc_url`` the history tables of :func:`start_store_messages` are
    also appended to the database tables of the same names.
    """

    root: str
    bootstrap_servers: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] | None = None

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def publish(self, df: DataFrame, topic: str, batch_id: int) -> None:
        publish(df, topic, self.topic(topic), self.bootstrap_servers, batch_id)

    def store(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Store a micro-batch of history table ``name`` (and append to the database what it lacks)."""
        write_batch_partition(df, self.table(name), batch_id)
        if self.jdbc_url:
            write_jdbc_messages(df, self.jdbc_url, name, self.jdbc_properties or {})


CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large state in RocksDB unless the session already chose a provider.

    With RocksDB, each trigger commits only the changed state (changelog
    checkpointing) instead of a full snapshot, unless the session says
    otherwise; this cuts the commit time of every trigger.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(key) == ROCKSDB_PROVIDER and not spark.conf.get(
            CHANGELOG_CHECKPOINTING, None):
        spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


@contextmanager
def state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries first started in here split their state by the cores, not by the session's shuffle partitions.

    Every trigger commits every state partition, and writes a file from each that changed, however few rows
    arrived.  With a count that suits large batch shuffles, these commits take most of a trigger's time.
    Cores are counted as ``spark.default.parallelism``, if set.  A lower ``spark.sql.shuffle.partitions``
    holds, and a restarted query keeps the count in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = spark.conf.get(key)
    spark.conf.set(key, str(min(int(wanted), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, wanted)


def _start(df: DataFrame, name: str, sinks: Sinks, handler: Callable[[DataFrame, int], None],
           trigger: dict, output_mode: str = "append") -> StreamingQuery:
    return (df.writeStream.queryName(name)
              .outputMode(output_mode)
              .option("checkpointLocation", sinks.checkpoint(name))
              .foreachBatch(handler)
              .trigger(**trigger)
              .start())


def _each_batch(body: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``body`` on a persisted micro-batch, so several sinks read it once."""
    def handler(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            body(df, batch_id)
        finally:
            df.unpersist()
    return handler


# ------------------------------------------------------------ observation topic

def comfort_metrics(observations: DataFrame) -> DataFrame:
    """Metrics of every observation message whose value is UTF-8 holding a JSON object."""
    decoded = messages.decode_observations(observations, objects_only=True)
    return with_comfort_metrics(decoded).select("partition", "offset", "city", "timestamp",
                                                "heat_index", "dew_point", "wind_chill")


def start_comfort_metrics(observations: DataFrame, sinks: Sinks,
                          trigger: dict | None = None) -> StreamingQuery:
    """Metrics for every observation message, stored and published keyed by reading time."""
    def body(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, sinks.table("comfort_metrics"), batch_id)
        sinks.publish(encode.encode_metrics(df, id_col=None), METRICS_TOPIC, batch_id)
    return _start(comfort_metrics(observations), "comfort_metrics", sinks, _each_batch(body),
                  trigger or {"processingTime": "60 minutes"})


def hourly_windows(observations: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running hourly statistics per city from observation messages."""
    # only JSON objects can carry a reading time; deciding that once keeps the
    # reading-time filter from parsing the message a second time
    decoded = (messages.decode_observations(observations, objects_only=True)
               .where(F.col("timestamp").isNotNull()))
    if watermark:
        decoded = decoded.withWatermark("timestamp", watermark)
    return windowed_stats(decoded)


def start_hourly_stats(observations: DataFrame, sinks: Sinks, trigger: dict | None = None,
                       watermark: str | None = None, name: str = "hourly_stats") -> StreamingQuery:
    """Hourly statistics in update mode: each trigger stores and publishes every changed window.

    Each stored row is one revision; ``batch_id`` orders revisions, so the
    newest revision of a window is the one with the greatest batch_id.
    """
    prefer_rocksdb(observations.sparkSession)

    def body(df: DataFrame, batch_id: int) -> None:
        flat = flatten_window(df)
        write_batch_partition(flat, sinks.table(name), batch_id)
        sinks.publish(encode.encode_hourly(flat, id_col=None), HOURLY_TOPIC, batch_id)
    with state_partition_per_core(observations.sparkSession):
        return _start(hourly_windows(observations, watermark), name, sinks, _each_batch(body),
                      trigger or {"processingTime": "60 minutes"}, output_mode="update")


def watermark_delay(lateness: str = "1 hour") -> str:
    """A watermark delay that tolerates local clocks: offset spread plus allowed lateness."""
    spread_hours = int(CLOCK_SPREAD.split()[0])
    amount, unit = lateness.split()
    if unit.startswith("hour"):
        return f"{spread_hours + int(amount)} hours"
    if unit.startswith("minute"):
        return f"{spread_hours * 60 + int(amount)} minutes"
    raise ValueError(f"unsupported lateness unit: {lateness}")


def newest_revisions(changelog: DataFrame) -> DataFrame:
    """The latest stored revision of every (city, window_start)."""
    cols = [c for c in changelog.columns if c not in ("city", "window_start", "batch_id")]
    row = F.max_by(F.struct(*cols), F.col("batch_id"))
    return (changelog.groupBy("city", "window_start").agg(row.alias("_r"))
                     .select("city", "window_start", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def start_fan_out(source: Callable[[], DataFrame], sinks: Sinks,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Metrics and hourly statistics from one source definition, each with its own checkpoint."""
    return [start_comfort_metrics(source(), sinks, trigger),
            start_hourly_stats(source(), sinks, trigger)]


# ------------------------------------------------------------ all three topics

def _stored(checked: DataFrame, topic: str) -> DataFrame:
    return checked.where((F.col("topic") == topic) & (F.col("outcome") == messages.STORED))


def start_store_messages(all_topics: DataFrame, sinks: Sinks,
                         trigger: dict | None = None, response_id: bool = False) -> StreamingQuery:
    """Validate every message, append stored rows to the three history tables, quarantine the rest.

    Stored rows keep topic, partition and offset as their arrival order, and
    observations and metrics their ``response_id`` if it is wanted.
    """
    extra = ["response_id"] if response_id else []

    def body(df: DataFrame, batch_id: int) -> None:
        checked = messages.validate_messages(df).persist()
        try:
            write_batch_partition(checked.select("topic", "partition", "offset", "outcome",
                                                 "missing"), sinks.table("outcomes"), batch_id)
            obs = messages.decode_observations(_stored(checked, OBSERVATIONS_TOPIC), response_id=response_id, validated=True)
            sinks.store(obs.select(F.lit(OBSERVATIONS_TOPIC).alias("topic"), "partition",
                                   "offset", *STORED_OBSERVATION_COLUMNS, *extra),
                        "observation_history", batch_id)
            met = messages.decode_metrics(_stored(checked, METRICS_TOPIC), response_id=response_id, validated=True)
            sinks.store(met.withColumn("topic", F.lit(METRICS_TOPIC)), "metrics_history", batch_id)
            hourly = messages.decode_hourly(_stored(checked, HOURLY_TOPIC), validated=True)
            sinks.store(hourly.withColumn("topic", F.lit(HOURLY_TOPIC)), "hourly_history",
                        batch_id)
            rejected = checked.where(F.col("outcome") != messages.STORED).select(
                "topic", "partition", "offset", "value", F.col("outcome").alias("reason"),
                "missing")
            write_batch_partition(rejected, sinks.table("quarantine"), batch_id)
        finally:
            checked.unpersist()
    # keys and times aren't stored, so they are neither read nor kept with the batch
    return _start(all_topics.select("topic", "partition", "offset", "value"), "store_messages", sinks, body,
                  trigger or {"processingTime": "1 minute"})


# ------------------------------------------------------------ landed responses

OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]


def start_ingest_responses(responses: DataFrame, sinks: Sinks, trigger: dict | None = None,
                           dedupe_watermark: str | None = None) -> StreamingQuery:
    """Ingest landed responses continuously, one row per response_id across all batches.

    Deduplication state keeps every response_id seen (in RocksDB).  With
    ``dedupe_watermark`` the state is bounded instead: copies landing later
    than that behind the newest fetch time are no longer recognised.
    """
    prefer_rocksdb(responses.sparkSession)
    classified = ingest.classify_responses(responses)
    if dedupe_watermark:
        classified = (classified.withWatermark("fetched_at", dedupe_watermark)
                                .dropDuplicatesWithinWatermark(["response_id"]))
    else:
        classified = classified.dropDuplicates(["response_id"])

    def body(df: DataFrame, batch_id: int) -> None:
        obs = ingest.observations(df)
        write_batch_partition(obs, sinks.table("observations"), batch_id)
        write_batch_partition(ingest.failures(df), sinks.table("failures"), batch_id)
        write_batch_partition(ingest.quarantine(df), sinks.table("quarantine"), batch_id)
        sinks.publish(encode.encode_observations(obs, id_col=None, columns=OBSERVATION_COLUMNS),
                      OBSERVATIONS_TOPIC, batch_id)
    return _start(classified, "ingest_responses", sinks, _each_batch(body),
                  trigger or {"processingTime": "1 minute"})


def start_poll(responses: DataFrame, sinks: Sinks, trigger: dict | None = None) -> StreamingQuery:
    """Land every sweep of the poll stream, raw, as partition ``batch_id=<id>`` of ``landed``.

    ``responses`` is :func:`skymetrics.sources.weather_api.poll_stream`.  The
    landed table is the input of the ingest jobs, batch or streaming.
    """
    def body(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, sinks.table("landed"), batch_id)
    return _start(responses, "poll_weather_api", sinks, body,
                  trigger or {"processingTime": "5 minutes"})


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def follow(start: Callable[[], StreamingQuery], arrivals: Iterable[object] = (None,)) -> None:
    """Start a query at the first arrival, let it catch up after each one and stop it after the last.

    Advancing ``arrivals`` makes new input available; what has arrived by then makes up one trigger,
    unless the source sets a smaller bound.
    """
    query = None
    try:
        for _ in arrivals:
            query = query or start()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()
