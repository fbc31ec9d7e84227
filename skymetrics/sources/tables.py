"""Table readers.

Tables are Parquet, one folder (or one file) per table under a base folder.
A file stream source needs a folder or a glob, so a single-file table is
streamed through a one-name glob of its parent folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``; ``name.parquet`` when that exists locally."""
    base = base.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate.removeprefix("file:")
    if os.path.exists(local):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _stream_path(path: str) -> str:
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        parent, leaf = os.path.split(path.rstrip("/"))
        return f"{parent}/{{{leaf}}}"
    return path


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of files, in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a stored table over JDBC, split into ranges of ``partition_column``.

    Without bounds the database is asked for the column's least and greatest
    number first; without ``num_partitions`` there is a range per core.  The
    caller supplies the credentials in ``properties``.
    """
    if partition_column:
        if lower_bound is None or upper_bound is None:
            asked = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}) AS bounds"
            low, high = spark.read.jdbc(url, asked, properties=properties).first()
            if low is None:  # no row has a number to split by
                return spark.read.jdbc(url, table, properties=properties)
            lower_bound = int(low) if lower_bound is None else lower_bound
            upper_bound = int(high) + 1 if upper_bound is None else upper_bound
        num_partitions = num_partitions or spark.sparkContext.defaultParallelism
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
