"""Splitting database reads and repeating database writes, with data frames in the database's place."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from skymetrics.sinks import tables as sinks
from skymetrics.sources.tables import read_jdbc

MESSAGES = "topic string, partition int, offset long, city string"


@pytest.mark.parametrize("low, high, given, want", [
    (5, 90, {}, {"column": "id", "lowerBound": 5, "upperBound": 91}),
    (5, 90, {"upper_bound": 50, "num_partitions": 3}, {"column": "id", "lowerBound": 5, "upperBound": 50, "numPartitions": 3}),
    (None, None, {}, {}),
])
def test_bounds_come_from_the_table(spark, monkeypatch, low, high, given, want):
    asked = []

    def jdbc(reader, url, table, **options):
        asked.append((table, options))
        return spark.createDataFrame([(low, high)], "low long, high long")

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    read_jdbc(spark, "jdbc:none", "history", {}, partition_column="id", **given)
    assert [table for table, _ in asked] == ["(SELECT min(id) AS low, max(id) AS high FROM history) AS bounds", "history"]
    options = asked[1][1]
    assert want.items() <= options.items()
    assert ("numPartitions" in options) == bool(want)


def test_a_repeated_batch_adds_only_what_is_missing(spark, monkeypatch, tmp_path):
    """The first attempt stored one partition of the topic; another topic has the same offsets."""
    folder = str(tmp_path / "history")
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda reader, url, table, **options: spark.read.schema(MESSAGES).parquet(folder))
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda writer, url, table, **options: writer.parquet(folder))
    batch = spark.createDataFrame([("a", p, o, None if o == 3 else "x") for p in (0, 1) for o in range(5)], MESSAGES)
    other = spark.createDataFrame([("b", 0, o, "y") for o in range(5)], MESSAGES)
    sinks.write_jdbc_messages(other, "jdbc:none", "history", {})
    sinks.write_jdbc(batch.where("partition = 0"), "jdbc:none", "history", {})
    for _ in range(2):
        sinks.write_jdbc_messages(batch, "jdbc:none", "history", {})
    sinks.write_jdbc_messages(batch.limit(0), "jdbc:none", "history", {})
    stored = spark.read.parquet(folder)
    assert sorted(map(str, stored.collect())) == sorted(map(str, batch.union(other).collect()))
    assert stored.groupBy(*sinks.POSITION).count().where(F.col("count") > 1).isEmpty()
