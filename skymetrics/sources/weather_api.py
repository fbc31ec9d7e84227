"""Polling the weather API: requests spread over Spark tasks, landed as raw responses.

A *transport* answers one request.  It is a function ``transport(row: dict) ->
(status, body)`` that receives a row of the city table, with at least its
``city``, and returns the HTTP status (None when no answer came back) and the
text (or None).  :func:`http_transport` builds the one that calls the live
service; tests pass their own.

Two ways to poll:

* :func:`fetch_responses` (batch): one sweep over a city DataFrame.  The
  cities are repartitioned so requests run in parallel tasks, and each task
  paces its own requests, so the request rate is shared among partitions.
* :func:`register_poll_source` (stream): a Python streaming data source.  Its
  offset is the sweep number (wall-clock time divided by the sweep interval),
  and each micro-batch is one sweep whose partitions are slices of the city
  table, read on the executors.  The cadence comes from the query trigger.
  With a :class:`Timetable` the sweeps are those of a past period instead, a
  bounded number of them per micro-batch, in order.

Every landed row carries ``fetched_at``, the UTC time at which its own answer
came.  The
service has no time parameter, so a retried request gets a new answer:
responses are landed raw before anything is derived from them, and
``response_id`` is a hash of (sweep, city), so a retried sweep lands under
the same ids and later de-duplication keeps one copy.  A sweep missed while
the stream was stopped cannot be fetched afterwards; the next batch polls
the current weather once.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

import pandas as pd
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymetrics.schemas import RESPONSE

Transport = Callable[[dict], tuple[int | None, str | None]]

POLL_SOURCE_NAME = "weather_api"
SLICE_COLUMN = "slice"


@dataclass
class Timetable:
    """Sweeps of a past period, for a transport that knows what the service said then.

    Sweep k asks the city of ``place`` p (a column of the city table) at ``start + k * sweep_seconds + p * pause_seconds``,
    in seconds since 1970.  ``done`` sweeps are known to have landed before.
    """

    start: float
    sweeps: int
    sweep_seconds: float
    pause_seconds: float
    sweeps_per_trigger: int = 50
    done: int = 0

    def time_of(self, sweep: int, place: int) -> dt.datetime:
        seconds = self.start + sweep * self.sweep_seconds + place * self.pause_seconds
        return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def unanswered(row: dict) -> tuple[None, None]:
    """A transport that only notes the request; its answer is looked up when it lands."""
    return None, None


def write_city_slices(cities: DataFrame, path: str, slices: int) -> None:
    """Store a city table so that each slice of a sweep reads its own cities only."""
    part = F.pmod(F.crc32(F.col("city").cast("binary")), F.lit(slices)).cast("int")
    cities.where("city IS NOT NULL").withColumn(SLICE_COLUMN, part).repartition(slices, SLICE_COLUMN).write.partitionBy(SLICE_COLUMN).parquet(path)


def http_transport(url: str, api_key: str, units: str = "metric", timeout: float = 10.0) -> Transport:
    """A transport making one GET ``url?q=<city>&appid=<key>&units=<units>`` per request.

    The caller supplies the service address and key.  A network error or a
    timeout gives a null status and the error text as body, reported with the
    failures and never retried here.
    """
    def transport(row: dict) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({"q": row["city"], "appid": api_key, "units": units})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as err:
            return None, str(err)
    return transport


def _answers(cities: Iterable[dict], transport: Transport,
             pause_seconds: float) -> Iterator[tuple[str, int | None, str | None, dt.datetime]]:
    """Request each city in turn: (city, status, body, time of the answer)."""
    for i, row in enumerate(cities):
        if i and pause_seconds:
            time.sleep(pause_seconds)
        status, body = transport(row)
        yield row["city"], status, body, dt.datetime.now(dt.timezone.utc)


def _response_id(sweep: Column | int, city: Column) -> Column:
    return F.xxhash64(F.lit(sweep) if isinstance(sweep, int) else sweep, city)


def fetch_responses(cities: DataFrame, transport: Transport, sweep: int = 0,
                    partitions: int | None = None, pause_seconds: float = 0.0) -> DataFrame:
    """One sweep: a request per row of ``cities``; columns as the landed-response table.

    ``partitions`` sets how many tasks share the requests (default: the
    input's partitioning); each task pauses ``pause_seconds`` between its
    requests.  Rows are spread by a hash of the city, so a re-run sends the
    same cities to the same tasks.
    """
    spread = cities.repartition(partitions, "city") if partitions else cities
    schema = T.StructType([f for f in RESPONSE.fields if f.name != "response_id"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        for city, status, body, at in _answers(rows, transport, pause_seconds):
            yield pd.DataFrame({"city": [city], "status": pd.array([status], dtype="Int32"),
                                "body": pd.Series([body], dtype=object), "fetched_at": [pd.Timestamp(at)]})

    fetched = spread.mapInPandas(fetch, schema)
    return fetched.select(_response_id(sweep, F.col("city")).alias("response_id"),
                          "city", "status", "body", "fetched_at")


def register_poll_source(spark, transport: Transport) -> str:
    """Register the streaming poll source bound to ``transport``; returns its format name.

    Options of ``spark.readStream.format(name)``:

    * ``cities``: path of the city table (Parquet with a ``city`` column;
      every column reaches the transport), read by the executors; a table
      of :func:`write_city_slices` is read a slice at a time;
    * ``interval_seconds``: length of one sweep (default 300);
    * ``slices``: number of partitions a sweep is split into (default 8);
    * ``pause_seconds``: pause between the requests of a slice (default 0);
    * ``timetable``: the fields of a :class:`Timetable` as JSON, for past sweeps.
    """
    from pyspark.sql.datasource import (DataSource, DataSourceStreamReader, InputPartition)

    class SweepSlice(InputPartition):
        def __init__(self, first: int, last: int, index: int, count: int):
            self.first, self.last, self.index, self.count = first, last, index, count

    class PollReader(DataSourceStreamReader):
        def __init__(self, options: dict[str, str]):
            self.cities = options["cities"]
            self.interval = float(options.get("interval_seconds", "300"))
            self.slices = int(options.get("slices", "8"))
            self.pause = float(options.get("pause_seconds", "0"))
            planned = options.get("timetable")
            self.timetable = Timetable(**json.loads(planned)) if planned else None
            self.reached = self.timetable.done - 1 if planned else 0

        def _sweep_now(self) -> int:
            return int(time.time() // self.interval)

        def initialOffset(self) -> dict:
            return {"sweep": -1 if self.timetable else self._sweep_now() - 1}

        def latestOffset(self) -> dict:
            if not self.timetable:
                return {"sweep": self._sweep_now()}
            self.reached = min(self.reached + self.timetable.sweeps_per_trigger, self.timetable.sweeps - 1)
            return {"sweep": self.reached}

        def partitions(self, start: dict, end: dict):
            # a missed sweep can't be asked for later, unless it is in a timetable
            first = start["sweep"] + 1 if self.timetable else end["sweep"]
            self.reached = max(self.reached, end["sweep"])
            return [SweepSlice(first, end["sweep"], i, self.slices) for i in range(self.slices)]

        def read(self, partition: SweepSlice):
            cities = ds.dataset(self.cities, partitioning="hive")
            sliced = SLICE_COLUMN in cities.schema.names

            def mine() -> Iterator[dict]:
                for batch in cities.to_batches(filter=ds.field(SLICE_COLUMN) == partition.index if sliced else None):
                    for row in batch.to_pylist():
                        if sliced or row["city"] is not None and zlib.crc32(row["city"].encode()) % partition.count == partition.index:
                            yield row

            if self.timetable:
                for row in mine():
                    for sweep in range(partition.first, partition.last + 1):
                        asked_at = self.timetable.time_of(sweep, row["place"])
                        yield (sweep, row["city"], *transport({**row, "asked_at": asked_at}), asked_at)
            else:
                for answer in _answers(mine(), transport, self.pause):
                    yield (partition.last, *answer)

        def commit(self, end: dict) -> None:
            pass

    class PollSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return POLL_SOURCE_NAME

        def schema(self) -> str:
            return "sweep bigint, city string, status int, body string, fetched_at timestamp"

        def streamReader(self, schema):
            return PollReader(self.options)

    spark.dataSource.register(PollSource)
    return POLL_SOURCE_NAME


def poll_stream(spark, transport: Transport, cities_path: str, interval_seconds: float = 300,
                slices: int = 8, pause_seconds: float = 0.0, timetable: Timetable | None = None) -> DataFrame:
    """Unbounded stream of landed responses: one sweep over the city table per interval, or those of a timetable.

    Columns are those of the landed-response table plus ``sweep``.
    """
    name = register_poll_source(spark, transport)
    reader = spark.readStream.format(name)
    if timetable:
        reader = reader.option("timetable", json.dumps(asdict(timetable)))
    raw = (reader
           .option("cities", cities_path)
           .option("interval_seconds", str(interval_seconds))
           .option("slices", str(slices))
           .option("pause_seconds", str(pause_seconds))
           .load())
    return raw.select(_response_id(F.col("sweep"), F.col("city")).alias("response_id"),
                      "city", "status", "body", "fetched_at", "sweep")
