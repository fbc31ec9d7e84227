"""Compaction of the observation history into a date-partitioned, city-sorted layout.

Rows are range-partitioned on (day, city, id) so a busy day or city is split
over several tasks, sorted by city within each task, and written partitioned
by ``day``.  The new layout goes to a folder of its own: readers keep using
the old one until it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymetrics.sinks.tables import write_complete_table


def with_day(obs: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of the reading time (null when the time is null)."""
    if "day" in obs.columns:
        obs = obs.drop("day")
    return obs.withColumn("day", F.to_date("timestamp"))


def compact_layout(obs: DataFrame, partitions: int | None = None) -> DataFrame:
    n = partitions or int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_day(obs).repartitionByRange(n, "day", "city", "id")


def compact(obs: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``obs`` in the compacted layout to the new folder ``path`` and read it back, ``day`` last."""
    table = write_complete_table(compact_layout(obs, partitions), path, ["day"], ["day", "city", "id"])
    return table.withColumn("day", F.col("day").cast("date"))
