"""Pack groups of rows into shards by best-fit decreasing.

A group (here: rows with equal texts) is never split.  Groups are taken from
large to small; each enters the shard with the least room that still holds
it, found in a balanced tree of the shards' room, and a new shard opens only
when none does.  With a given capacity this keeps the number of shards low.
With a given number of shards, the least capacity that suffices is searched
for, so the shards come out nearly equal.

Groups of equal size are interchangeable, so packing needs only the number of
groups per size class.  Sizes are classed by their upper 12 bits (exact below
4,096, within 0.05 % above), which bounds the table at about 90,000 classes
however many groups there are.  Spark counts the classes, places each group
by its rank in its class, and numbers the rows of each shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymetrics.session import ensure_checkpoint_dir
from skymetrics.sources.tables import read_table

SHARDS = 8
SALTS = 64
ROWS_PER_PART = 200_000
_LEAF = 512


class _RoomTree:
    """Shards ordered by room: sorted leaves of bounded size under one sorted node of their last entries."""

    def __init__(self):
        self._leaves: list[list[tuple[int, int]]] = []
        self._lasts: list[tuple[int, int]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self._leaves:
            self._leaves, self._lasts = [[entry]], [entry]
            return
        i = min(bisect_left(self._lasts, entry), len(self._leaves) - 1)
        leaf = self._leaves[i]
        insort(leaf, entry)
        if len(leaf) > _LEAF:
            half = len(leaf) // 2
            self._leaves[i:i + 1] = [leaf[:half], leaf[half:]]
            self._lasts[i:i + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self._lasts[i] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        i = bisect_left(self._lasts, (size, -1))
        if i == len(self._leaves):
            return None
        leaf = self._leaves[i]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self._lasts[i] = leaf[-1]
        else:
            del self._leaves[i], self._lasts[i]
        return entry


def pack(classes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """Best-fit decreasing over ``(size, number of groups)``.

    Returns ``(size, first, last, shard)``: the groups of that size ranked
    ``first`` to ``last`` (from 0) go to the shard.  A group above the capacity
    gets a shard of its own.  None if more than ``most`` shards are needed.
    """
    tree, shards, placed = _RoomTree(), 0, []
    for size, groups in sorted(classes, reverse=True):
        done = 0
        while done < groups:
            room, shard = tree.take_tightest(size) or (max(capacity, size), shards)
            if shard == shards:
                shards += 1
                if most is not None and shards > most:
                    return None
            # having taken one group, the shard stays the tightest until no other fits
            count = min(groups - done, room // size)
            placed.append((size, done, done + count - 1, shard))
            done += count
            tree.add(room - count * size, shard)
    return placed


def pack_evenly(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """``pack`` into at most ``shards`` shards of the least capacity found by bisection.

    A group larger than an even share of what is left has a shard to itself.
    """
    left = {size: groups for size, groups in classes}
    placed, used = [], 0
    total = sum(size * groups for size, groups in classes)
    for size in sorted(left, reverse=True):
        groups = left[size]
        taken = 0
        while taken < groups and used < shards - 1 and size * (shards - used) > total:
            placed.append((size, taken, taken, used))
            taken, used, total = taken + 1, used + 1, total - size
        left[size] = groups - taken
        if taken < groups:
            break
    offsets = {size: groups - left[size] for size, groups in classes}
    rest = [(size, groups) for size, groups in left.items() if groups]
    if not rest:
        return placed
    low = max(-(-total // (shards - used)), max(size for size, _ in rest))
    best, high = None, low
    while best is None:
        best = pack(rest, high, shards - used)
        high = high if best else high + max(high - low, 1)
    while low < high:
        middle = (low + high) // 2
        found = pack(rest, middle, shards - used)
        best, low, high = (found, low, middle) if found else (best, middle + 1, high)
    return placed + [(size, a + offsets[size], b + offsets[size], shard + used) for size, a, b, shard in best]


def _size_class(size):
    """The size rounded up to 12 significant bits."""
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - 12, F.lit(0))).cast("long")
    return F.ceil(size / unit).cast("long") * unit


def place_groups(groups: DataFrame, key: str, size: str, shards: int | None = None,
                 capacity: int | None = None) -> DataFrame:
    """``(key, shard)`` for one row per group; give either the number of shards or their capacity."""
    spark = groups.sparkSession
    groups = groups.select(key, _size_class(F.col(size)).alias("class"), F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt"))
    counts = groups.groupBy("class", "salt").count()
    classes = [(r["class"], r["groups"]) for r in counts.groupBy("class").agg(F.sum("count").alias("groups")).collect()]
    runs = pack_evenly(classes, shards) if shards else pack(classes, capacity)
    runs = spark.createDataFrame(runs, "class long, first long, last long, shard int")
    earlier = Window.partitionBy("class").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("class", "salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    ranked = (groups.withColumn("rank", F.row_number().over(Window.partitionBy("class", "salt").orderBy(key)))
              .join(starts, ["class", "salt"]).withColumn("rank", F.col("rank") - 1 + F.col("start")))
    inside = (ranked["class"] == runs["class"]) & ranked["rank"].between(runs["first"], runs["last"])
    return ranked.join(runs, inside).select(key, "shard")


def number_rows(rows: DataFrame, shard: str, order: list[str], total: int) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0 without gaps, in parts of bounded size."""
    parts = total // ROWS_PER_PART + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "part").count().select(shard, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    slot = F.row_number().over(Window.partitionBy(shard, "part").orderBy(*order)) - 1
    return rows.withColumn("slot", slot).join(starts, [shard, "part"]).withColumn("slot", F.col("slot") + F.col("start")).drop("part", "start")


def shard_texts(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``: every row's shard and place in it.

    The size is the text's UTF-8 bytes plus 1; null and empty texts have size
    1 and form one group.  Repeated rows each get a slot.  Give ``capacity``
    and ``shards=None`` to fill as few shards of that size as possible.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.encode(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")).checkpoint()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("group_size"))
    placed = rows.join(place_groups(groups, "digest", "group_size", shards, capacity), "digest").checkpoint()
    return (number_rows(placed, "shard", ["id", "digest"], placed.count()).drop("digest")
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` in shards of nearly equal bytes."""
    return (shard_texts(read_table(spark, base, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")))
