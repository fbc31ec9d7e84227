"""Shared plumbing of the query jobs: table loading and parameter defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.session import new_work_dir, use_utc
from skymetrics.sources.tables import read_table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal rows round-robin into ``min_partitions`` if the scan has fewer (default: a task per core).

    For CPU-heavy work per row, such as JSON parsing: a table stored as a few
    large row groups scans as a few splits, and one task would parse every
    body.  Filters and column pruning still reach the scan below.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= wanted else df.repartition(wanted)


def load_for_parsing(spark: SparkSession, base: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """``load`` for jobs that parse every row's text: see :func:`spread_rows`."""
    return spread_rows(load(spark, base, name), min_partitions)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else new_work_dir(spark, job)


def default_city(spark: SparkSession, base: str) -> Column:
    """The first listed city by name, as a subquery: nothing runs until the lookup does."""
    return load(spark, base, "city_list").select(F.min("city")).scalar()


# The same city inside reference queries.
DEFAULT_CITY_SQL = "(SELECT min(city) FROM city_list)"
