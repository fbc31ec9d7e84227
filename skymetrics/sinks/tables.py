"""Table writers.

* :func:`write_batch_partition` stores one micro-batch under its batch id and
  replaces only that partition, so a retried batch leaves no duplicates.
* :func:`write_jdbc` appends to a database table in per-task batches, and
  :func:`write_jdbc_messages` only those messages that it doesn't hold yet.
* :func:`write_complete_table` writes a whole table to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymetrics.sources.tables import read_jdbc

BATCH_COLUMN = "batch_id"
POSITION = ["topic", "partition", "offset"]


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append ``df`` to a database table over JDBC.

    Rows are inserted in batches of ``batch_size`` per task, with at most
    ``num_partitions`` concurrent connections (the input is coalesced down
    to that many partitions when it has more).  The caller supplies the
    credentials in ``properties``.  A failed task is retried by Spark, so
    inserts are at-least-once; readers order rows by the arrival columns
    (topic, partition, offset) the rows carry.
    """
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties)


def not_yet_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of a micro-batch whose message (topic, partition, offset) isn't among the ``stored`` ones.

    Only stored rows in the batch's range of offsets are read, a filter that a database applies itself.
    """
    low, high = df.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return df
    known = stored.where(F.col("offset").between(low, high)).select(*POSITION)
    return df.join(known, POSITION, "left_anti").select(*df.columns)


def write_jdbc_messages(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append a micro-batch of messages to a database table; what an earlier attempt stored is left out.

    Each task inserts its rows in one transaction, so an attempt that failed has stored some tasks' rows
    whole and none of the others'.  The table is created if it doesn't exist.  A task that is lost between its
    commit and its report still inserts twice; a unique key on the position turns that into an error.
    """
    write_jdbc(df.limit(0), url, table, properties)
    write_jdbc(not_yet_stored(df, read_jdbc(df.sparkSession, url, table, properties)), url, table, properties)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch as partition ``batch_id=<id>``, replacing a failed earlier attempt."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN)
       .parquet(path))


def write_complete_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> DataFrame:
    """Write a whole table to a new folder and read it back.

    An existing folder is an error: readers stay with the table they have until the new one
    is complete, and are then pointed to it.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)
