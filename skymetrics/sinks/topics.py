"""Publishing to broker topics.

``df`` must hold ``key`` (string or binary, may be null) and ``value``
(string or binary).  Both are written as UTF-8 bytes.  With
``bootstrap_servers`` the rows go to Kafka; otherwise they are appended to a
Parquet topic folder (extra columns are kept there, as Kafka headers would
be).  Kafka writes are at-least-once; the folder backend replaces the
partition of a retried micro-batch when ``batch_id`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymetrics.sinks.tables import append_table, write_batch_partition


def _as_bytes(df: DataFrame, name: str) -> DataFrame:
    if dict(df.dtypes).get(name) == "binary":
        return df
    return df.withColumn(name, F.encode(F.col(name), "UTF-8"))


def publish(df: DataFrame, topic: str, path: str | None = None,
            bootstrap_servers: str | None = None, batch_id: int | None = None) -> None:
    out = _as_bytes(_as_bytes(df, "key"), "value")
    if bootstrap_servers:
        (out.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save())
        return
    out = out.withColumn("topic", F.lit(topic))
    if batch_id is None:
        append_table(out, path)
    else:
        write_batch_partition(out, path, batch_id)
