"""A latest-state table per city, maintained by merging observation batches.

The state is the row of each non-null city with the greatest (timestamp, id), a
null timestamp ranking below any time.  Merging a batch stores its own newest row
per city as one partition of the table, and reading the state takes the newest of
those: a few rows per city instead of the history.  Any batch split or order gives
the same state, merges don't disturb each other, and merging a batch again replaces
its partition by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymetrics.operators.latest import latest_per_key
from skymetrics.sinks.tables import write_batch_partition

STATE_COLUMNS = ["city", "id", "timestamp", "temperature", "humidity", "wind_speed",
                 "description"]


def newest_per_city(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*STATE_COLUMNS), "timestamp")


def merge_into_table(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge a batch, known by its id, into the state table at ``path``."""
    write_batch_partition(newest_per_city(batch), path, batch_id)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return newest_per_city(spark.read.parquet(path))
