"""Polling job: request every listed city on a fixed cadence and land the raw responses."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymetrics.plans.common import load, output_dir
from skymetrics.session import new_work_dir, use_utc
from skymetrics.sinks.tables import write_batch_partition
from skymetrics.sources.weather_api import Timetable, Transport, fetch_responses, poll_stream, unanswered, write_city_slices
from skymetrics.streaming import jobs

LANDED_COLUMNS = ["response_id", "city", "status", "body", "fetched_at"]


def poll_weather_api(spark: SparkSession, cities: DataFrame, transport: Transport,
                     out: str | None = None, sweeps: int = 1, interval_seconds: float = 300.0,
                     first_sweep: int = 0, partitions: int | None = None,
                     pause_seconds: float = 0.0) -> DataFrame:
    """Poll every row of ``cities`` ``sweeps`` times, ``interval_seconds`` apart.

    Each sweep is landed as partition ``batch_id=<sweep>`` of ``out/landed``
    (replacing only that partition, so re-running a sweep does not add
    copies), and the landed table is returned with the sweep number.  For a
    query that keeps polling, use :func:`skymetrics.streaming.jobs.start_poll`
    with the streaming source instead.
    """
    use_utc(spark)
    root = output_dir(spark, "poll_weather_api", out)
    landed = f"{root}/landed"
    for i in range(sweeps):
        started = time.monotonic()
        sweep = first_sweep + i
        responses = fetch_responses(cities, transport, sweep=sweep, partitions=partitions,
                                    pause_seconds=pause_seconds)
        write_batch_partition(responses, landed, sweep)
        if i + 1 < sweeps:
            time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))
    return (spark.read.parquet(landed)
            .select(*LANDED_COLUMNS, F.col("batch_id").cast("long").alias("sweep")))


def answer_spans(answers: DataFrame, first: Column, last: Column) -> DataFrame:
    """From when to when each recorded answer held, once for every hour between ``first`` and ``last`` that it touches.

    An answer holds from its ``valid_from`` until the city's next one; of
    answers from the same moment the one with the greatest id holds.
    """
    newest = answers.groupBy("city", "valid_from").agg(F.max_by(F.struct("status", "body"), "answer_id").alias("a"))
    until = F.lead("valid_from").over(Window.partitionBy("city").orderBy("valid_from"))
    spans = newest.select("city", "valid_from", until.alias("valid_to"), "a.status", "a.body")
    hours = F.sequence(*[F.date_trunc("hour", t) for t in (F.greatest("valid_from", first), F.least(F.coalesce("valid_to", last), last))],
                       F.expr("INTERVAL 1 HOUR"))
    in_time = (F.col("valid_from") <= last) & (F.col("valid_to").isNull() | (F.col("valid_to") > first))
    return spans.where(in_time).withColumn("hour", F.explode(hours))


def recorded_answers(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """``requests`` (sweep, city, fetched_at) with the status and body of the span that holds each request's time."""
    spans = spans.withColumnRenamed("city", "_city")
    holds = ((F.col("city") == F.col("_city")) & (F.date_trunc("hour", "fetched_at") == F.col("hour"))
             & (F.col("valid_from") <= F.col("fetched_at"))
             & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    return requests.join(spans, holds, "left").select("sweep", "city", "status", "body", "fetched_at")


def _landed_sweeps(spark: SparkSession, landed: str) -> int:
    try:
        return (spark.read.parquet(landed).agg(F.max("sweep")).first()[0] or 0) + 1
    except AnalysisException:  # nothing has landed yet
        return 0


def poll_sweep_stream(spark: SparkSession, base: str, out: str | None = None, start: str = "2026-03-01 00:00:00",
                      seconds: int = 86400, pause_seconds: int = 1, sweep_pause_seconds: int = 300,
                      sweeps_per_trigger: int = 50, slices: int = 8) -> DataFrame:
    """Steady polling of every listed city over a past period, as a stream of sweeps with the answers recorded then.

    Cities are asked in order of their names, ``pause_seconds`` apart, with a
    further pause after each sweep; every sweep that begins within ``seconds``
    of ``start`` is finished.  The polling source makes the requests, sweep after sweep; each is given the
    answer in force when it lands.  A restart with the same ``out`` goes on with the first sweep that is not landed.
    """
    use_utc(spark)
    root = output_dir(spark, "poll_sweep_stream", out)
    inputs = new_work_dir(spark, "poll_sweep_inputs")
    cities = load(spark, base, "city_list").where("city IS NOT NULL").select("city").distinct()
    write_city_slices(cities.withColumn("place", F.row_number().over(Window.orderBy("city")).cast("long") - 1), f"{inputs}/cities", slices)
    length = spark.read.parquet(f"{inputs}/cities").count() * pause_seconds + sweep_pause_seconds
    sweeps = -(-seconds // length)
    first = F.lit(start).cast("timestamp")
    begin = spark.range(1).select(F.unix_seconds(first)).first()[0]
    answer_spans(load(spark, base, "api_service_answers"), first, F.timestamp_seconds(F.lit(begin + sweeps * length))).write.parquet(f"{inputs}/spans")
    spans = spark.read.parquet(f"{inputs}/spans")

    def land(requests: DataFrame, batch_id: int) -> None:
        write_batch_partition(recorded_answers(requests, spans), f"{root}/landed", batch_id)

    timetable = Timetable(begin, sweeps, length, pause_seconds, sweeps_per_trigger, _landed_sweeps(spark, f"{root}/landed"))
    stream = poll_stream(spark, unanswered, f"{inputs}/cities", slices=slices, timetable=timetable)
    jobs.follow(lambda: stream.select("sweep", "city", "fetched_at").writeStream.foreachBatch(land)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="0 seconds").start())
    return spark.read.parquet(f"{root}/landed").select("sweep", "city", "status", "body", "fetched_at")
