"""Ordered look-backs per key that stay parallel when one key is huge.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key
to one task; a city with a third of the rows would then be sorted by one
task.  These helpers split each key's ordered rows into buckets of a
monotone expression of the order (for example the hour of the order time):

1. per (key, bucket) the last row (or the maximum) is aggregated, partially
   on the map side;
2. a window over those small per-bucket rows carries the previous buckets'
   result forward;
3. rows are windowed per (key, bucket), and the carried value fills in
   where a bucket's first rows have nothing before them.

The result equals the plain window's.  ``bucket`` must not decrease along
the order, which holds for a truncation of the leading order column.

By default the buckets follow the data (:func:`with_range_bucket`): rows are
range-partitioned by key and order from a sample of them, and a bucket is a
partition.  A key with a third of all rows, or a burst of rows in a few
minutes, is cut into buckets of about ``rows_per_bucket`` rows like any other.

The input is read several times, so it is checkpointed to the shared
checkpoint folder first: expensive upstream work such as JSON parsing runs
once, and the lineage is cut.  Pass narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymetrics.session import ensure_checkpoint_dir

_BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 200_000


def with_range_bucket(df: DataFrame, key: Sequence[str], order: Sequence[str],
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``, which ascends along (key, order) and holds about ``rows_per_bucket`` rows.

    Rows that are equal in all these columns share a bucket.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    parts = df.count() // rows_per_bucket + 1
    return (df.repartitionByRange(parts, *key, *order)
              .withColumn(_BUCKET, F.spark_partition_id()).checkpoint())


def _staged(df: DataFrame, key: list[str], order: list[str], bucket: Column | None,
            rows_per_bucket: int) -> DataFrame:
    if bucket is None:
        return with_range_bucket(df, key, order, rows_per_bucket)
    return df.withColumn(_BUCKET, bucket)


def _with_carry(staged: DataFrame, carry: DataFrame, key: list[str]) -> DataFrame:
    """Join each bucket's ``_carry`` to its rows; a null key is a key like any other."""
    carry = carry.withColumnsRenamed({c: f"_c_{c}" for c in [*key, _BUCKET]})
    same = F.lit(True)
    for c in [*key, _BUCKET]:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    return staged.join(carry, same, "left")


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column | None = None, prefix: str = "prev_",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that column of the previous row by ``order``.

    ``order`` must be a total order within a key (end it with a unique column).
    The first row of a key gets nulls.
    """
    key, order, values = list(key), list(order), list(values)
    staged = _staged(df, key, order, bucket, rows_per_bucket)
    vals = [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *vals)
    last = staged.groupBy(*key, _BUCKET).agg(F.max(row).alias("_last"))
    carry = last.select(*key, _BUCKET, F.lag("_last").over(
        Window.partitionBy(*key).orderBy(_BUCKET)).alias("_carry"))
    inner = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    joined = _with_carry(staged, carry, key)
    prev = F.coalesce(F.lag(F.struct(*vals)).over(inner),
                      F.struct(*[F.col(f"_carry._v{i}").alias(f"_v{i}") for i in range(len(values))]))
    out = joined.withColumn("_prev", prev)
    return out.select(*df.columns,
                      *[F.col(f"_prev._v{i}").alias(prefix + v) for i, v in enumerate(values)])


def with_max_before(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                    bucket: Column | None = None, name: str = "max_before",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows before this one in ``order``."""
    key, order = list(key), list(order)
    staged = _staged(df, key, order, bucket, rows_per_bucket)
    per_bucket = staged.groupBy(*key, _BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*key, _BUCKET, F.max("_bucket_max").over(earlier).alias("_carry"))
    inner = (Window.partitionBy(*key, _BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    joined = _with_carry(staged, carry, key)
    best = F.greatest(F.max(value).over(inner), F.col("_carry"))
    return joined.withColumn(name, best).select(*df.columns, name)
