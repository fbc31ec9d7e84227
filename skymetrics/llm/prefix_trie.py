"""Shared beginnings of conversations, found with a z-fast trie held in tables.

A conversation is a sequence of turns, and its prefix of depth d is known by a
digest of its first d turns.  The trie consists of paths: the turns that one
sequence added when it was inserted, below a fork on an older path.  Forks and
ends cut a path into edges.  Each edge is a compacted node, stored under its
handle: the prefix whose depth, among all depths of the edge, is divisible by
the greatest power of two.  A fat binary search asks for one handle per bit of a
sequence's length and so finds the edge on which it leaves the trie.

Sequences are inserted in batches.  All of a batch are located at once, by hash
joins, and at each exit one of those with the same next turn is inserted, chosen by
a digest; the others join the next batch.  About half of such a group are past any
further fork each time, so the number of batches grows with the logarithm of the number of
sequences, however their forks lie.  Figures per node then go up from path to path.

What is kept of a turn are 16 bytes and its number of words.  A conversation's turns lie
in one row; equal sequences are one row from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymetrics.session import new_work_dir

ROOT = hashlib.md5(b"").digest()
_WORDS = r"[^\x20\x09-\x0D]+"
_JOINED_IDS = 1 << 16


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order as digests and numbers of words.

    Turns with a null number come first; those of equal number are put in the order of their digests.  Null roles and
    texts count as empty.  Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("words")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.digest.alias("digest"), t.words.alias("words"))).alias("turns"))


def _with_prefixes(sequences: DataFrame) -> DataFrame:
    """``(conv_id, key, prefixes, words)``: the digest of every prefix; the last one is the sequence's key."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, prefixes = [], []
            for digests in batch.column(1).to_pylist():
                last, found = ROOT, []
                for digest in digests:
                    last = hashlib.md5(last + digest).digest()
                    found.append(last)
                keys.append(last)
                prefixes.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.binary())), batch.column(2)],
                                             ["conv_id", "key", "prefixes", "words"])

    rows = sequences.select(F.col("conv_id").cast("long"), F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return rows.mapInArrow(chain, "conv_id long, key binary, prefixes array<binary>, words array<long>")


def _edges(paths: DataFrame, forks: DataFrame) -> DataFrame:
    """Each edge of the paths: its handle, first prefix, path, depths ``low`` (exclusive) to ``high``, and prefixes."""
    cuts = forks.groupBy(F.col("path").alias("key")).agg(F.collect_set("at").alias("cuts"))
    bounds = F.expr("array_sort(array_distinct(concat(array(at, size(prefixes)), filter(coalesce(cuts, array()), c -> c > at))))")
    edge = paths.join(cuts, "key", "left").withColumn("bounds", bounds).select(
        F.col("key").alias("edge_path"), "prefixes", F.expr("inline(transform(slice(bounds, 2, size(bounds)), (high, i) -> struct(bounds[i] AS low, high AS high)))"))
    return edge.select("edge_path", "low", "high", F.expr("prefixes[low]").alias("first"), _handle("low", "high").alias("handle"),
                       F.expr("slice(prefixes, low + 1, high - low)").alias("label"))


def _fattest(low: str, high: str) -> str:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    bits = f"length(bin({low} ^ {high})) - 1"
    return f"shiftleft(shiftright({high}, {bits}), {bits})"


def _handle(low: str, high: str):
    return F.expr(f"prefixes[{_fattest(low, high)} - 1]")


def _located(sequences: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Move each sequence's ``path`` and ``at`` to where it leaves the trie, by fat binary search."""
    same = F.expr("low + size(filter(label, (prefix, i) -> prefix <=> get(prefixes, low + i)))")
    by_handle = edges.select("handle", "edge_path", "low", "high", "label")
    found = sequences.withColumn("least", F.col("at")).withColumn("most", F.size("prefixes"))
    kept = sequences.columns
    for _ in range(longest.bit_length()):
        asked = found.withColumn("asked", F.when(F.col("least") < F.col("most"), F.expr(_fattest("least", "most"))))
        hit = asked.withColumn("handle", F.expr("get(prefixes, asked - 1)")).join(by_handle, "handle", "left").withColumn("same", same)
        found = hit.select(*[c for c in kept if c not in ("path", "at")], F.coalesce("edge_path", "path").alias("path"), F.coalesce("same", "at").alias("at"),
                           F.coalesce("same", "least").alias("least"),
                           # past an edge that it follows to the end, a sequence may go on
                           F.when(F.col("same") < F.col("high"), F.col("same")).when(F.col("asked").isNotNull() & F.col("same").isNull(), F.col("asked") - 1)
                           .otherwise(F.col("most")).alias("most"))
    # it may still leave on an edge below, before that edge's handle
    last = found.withColumn("first", F.expr("get(prefixes, at)")).join(edges.select("first", "edge_path", "low", "label"), "first", "left").withColumn("same", same)
    return last.select(*[c for c in kept if c not in ("path", "at")], F.coalesce("edge_path", "path").alias("path"), F.coalesce("same", "at").alias("at"))


def _insert(spark: SparkSession, sequences: DataFrame, folder: str) -> int:
    """Insert distinct sequences; writes ``folder/batch=i`` with each one's exit and fate, and returns the number of batches."""
    root = spark.createDataFrame([(bytearray(ROOT), [], [], 0, None, bytearray(), -1, "inserted")],
                                 "key binary, prefixes array<binary>, words array<long>, copies long, first_conv long, path binary, at int, fate string")
    root.write.parquet(f"{folder}/batch=0")
    fresh = sequences.select("*", F.lit(bytearray(ROOT)).alias("path"), F.lit(0).alias("at"))
    # a quarter first, so that the others find most forks in place
    early = F.pmod(F.xxhash64("key"), F.lit(4)) == 0
    waiting, batch = fresh.where(early), 0
    longest = sequences.agg(F.max(F.size("prefixes"))).first()[0] or 0
    while True:
        batch += 1
        if batch > 1:
            every = spark.read.parquet(*[f"{folder}/batch={i}" for i in range(batch)])
            edges = _edges(every.where("fate = 'inserted' AND at >= 0"), every.where("at >= 0").select("path", "at").distinct())
            edges.write.parquet(f"{folder}-edges/{batch}")
            waiting = _located(waiting, spark.read.parquet(f"{folder}-edges/{batch}"), longest)
        waiting.write.parquet(f"{folder}-exits/{batch}")
        exits = spark.read.parquet(f"{folder}-exits/{batch}")
        forking = exits.where("at < size(prefixes)")
        chosen = (forking.groupBy(F.expr("prefixes[at]").alias("next")).agg(F.min(F.struct(F.xxhash64("key", F.lit(1)), "key")).alias("least"))
                  .select(F.col("least.key").alias("key"), F.lit(True).alias("chosen")))
        fate = F.when(F.expr("at = size(prefixes)"), "ended").when(F.col("chosen"), "inserted").otherwise("waiting")
        exits.join(chosen, "key", "left").withColumn("fate", fate).drop("chosen").write.parquet(f"{folder}/batch={batch}")
        left = spark.read.parquet(f"{folder}/batch={batch}").where("fate = 'waiting'").drop("fate")
        if batch == 1:
            waiting = left.unionByName(fresh.where(~early))
        elif left.isEmpty():
            return batch
        else:
            waiting = left


def _figures(paths: DataFrame, below: DataFrame) -> DataFrame:
    """One row per depth of each path; ``below`` holds what hangs on it, added up per path and depth."""
    depths = paths.select(F.col("key").alias("path"), F.col("path").alias("host"), "at", F.size("prefixes").alias("size"), "copies", "first_conv",
                          F.explode(F.expr("sequence(at + 1, size(prefixes))")).alias("depth"), "words")
    rows = (depths.withColumn("words", F.expr("coalesce(get(words, depth - 1), 0)")).join(below, ["path", "depth"], "left")
            .na.fill(0, ["convs", "children", "leaves", "saved"]))
    deeper = Window.partitionBy("path").orderBy(F.desc("depth"))
    is_last = F.col("depth") == F.col("size")
    rows = rows.withColumns({
        "n_convs": F.col("copies") + F.sum("convs").over(deeper),
        "conv_id": F.least("first_conv", F.min("conv").over(deeper)),
        "n_leaves": F.sum(F.col("leaves") + (is_last & (F.col("children") == 0)).cast("long")).over(deeper),
        "n_children": F.col("children") + (~is_last).cast("long"),
    })
    return rows.select("path", "depth", "host", "at", "conv_id", F.lead("conv_id").over(deeper).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                       F.sum(F.col("saved") + (F.col("n_convs") - 1) * F.col("words")).over(deeper).alias("saved_tokens"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each (path, depth), ascending and joined by commas.

    Ids are sorted and joined in parts across tasks, so that a digest over very many ids only reads joined text.
    """
    node = ["path", "depth"]

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            out, last = [], None
            for path, depth, conv in zip(rows["path"], rows["depth"], rows["conv_id"], strict=True):
                if (path, depth) != last:
                    last = (path, depth)
                    out.append([path, depth, conv, []])
                out[-1][3].append(str(conv))
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                                              pa.array([",".join(ids) for ids in columns[3]], pa.string())], [*node, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None

        def done(found: list) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) if found else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.string()), strict=True)],
                                              [*node, "ends_sha256"])

        for batch in batches:
            rows, found = batch.to_pydict(), []
            for path, depth, ids in zip(rows["path"], rows["depth"], rows["ids"], strict=True):
                if (path, depth) == last:
                    running.update(b"," + ids.encode())
                else:
                    if last:
                        found.append((*last, running.hexdigest()))
                    last, running = (path, depth), hashlib.sha256(ids.encode())
            yield done(found)
        if last:
            yield done([(*last, running.hexdigest())])

    joined = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").mapInArrow(join_ids, "path binary, depth int, first long, ids string")
    return joined.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digest, "path binary, depth int, ends_sha256 string")


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct prefix of the sequences ``(conv_id, turns)`` of :func:`conversation_turns`.

    ``conv_id`` is the smallest conversation that begins with the prefix, ``depth`` its number of turns and
    ``parent_conv_id`` the smallest one that begins with all but the last turn (null for the prefix of no turns).
    ``n_convs`` counts conversations, ``n_children`` prefixes with one more turn and ``n_leaves`` childless prefixes
    below or here.  ``saved_tokens`` adds up, here and below, the words of the last turn for each conversation but one:
    what needn't be read again if shared prefixes are kept.  ``ends_sha256`` is a digest of the ids of the
    conversations that end here.  Without conversations there are no rows.
    """
    spark = sequences.sparkSession
    folder = new_work_dir(spark, "prefix_trie")
    _with_prefixes(sequences).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    distinct = sequences.groupBy("key").agg(F.first("prefixes").alias("prefixes"), F.first("words").alias("words"),
                                            F.count("*").alias("copies"), F.min("conv_id").alias("first_conv"))
    distinct.write.parquet(f"{folder}/distinct")
    batches = _insert(spark, spark.read.parquet(f"{folder}/distinct"), f"{folder}/trie")
    trie = spark.read.parquet(f"{folder}/trie")
    none = F.lit(0).cast("long")
    ended = trie.where("fate = 'ended'").select("path", F.col("at").alias("depth"), F.col("copies").alias("convs"), F.col("first_conv").alias("conv"),
                                                none.alias("children"), none.alias("leaves"), none.alias("saved"))
    hanging = ended
    for batch in range(batches, -1, -1):
        below = hanging.groupBy("path", "depth").agg(F.sum("convs").alias("convs"), F.min("conv").alias("conv"), F.sum("children").alias("children"),
                                                     F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        paths = spark.read.parquet(f"{folder}/trie/batch={batch}").where("fate = 'inserted'")
        _figures(paths, below).write.parquet(f"{folder}/nodes/batch={batch}")
        tops = spark.read.parquet(f"{folder}/nodes/batch={batch}").where("depth = at + 1")
        hanging = hanging.unionByName(tops.select(F.col("host").alias("path"), F.col("at").alias("depth"), F.col("n_convs").alias("convs"), F.col("conv_id").alias("conv"),
                                                  F.lit(1).cast("long").alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")))
    nodes = spark.read.parquet(f"{folder}/nodes").where("n_convs > 0").drop("batch")
    exits = trie.where("fate != 'waiting' AND at >= 0").select("key", F.when(F.col("fate") == "ended", F.col("path")).otherwise(F.col("key")).alias("path"),
                                                             F.size("prefixes").alias("depth"))
    ends = _id_digests(sequences.select("key", "conv_id").join(exits, "key").select("path", "depth", "conv_id"))
    parents = nodes.select(F.col("path").alias("host"), F.col("depth").alias("at"), F.col("conv_id").alias("above"))
    # only a path's first node has its parent on another path
    tops = nodes.where("depth = at + 1").join(parents, ["host", "at"], "left").withColumn("parent_conv_id", F.col("above")).drop("above")
    every = nodes.where("depth > at + 1").unionByName(tops)
    return (every.join(ends, ["path", "depth"], "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
