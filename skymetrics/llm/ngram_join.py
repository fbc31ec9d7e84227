"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
``SHINGLE``-word shingles is at least ``THRESHOLD`` percent; linked documents
form groups, named by their smallest id.  Words are compared with A-Z in
lower case.  A document with fewer words than a shingle has one shingle, its
whole word sequence; one without words has none and is linked with nothing.

How it works
------------
1. Each document is reduced to (number of shingles, hash of its shingle set).
   Documents with equal sets are one node from here on.
2. Shingles travel to buckets of the hash space in packed arrays, and only
   those that occur in several sets travel back, with their class of
   frequency.  A set in which fewer than the threshold's share of shingles
   occurs elsewhere can link with nothing and is dropped; few sets remain.
3. Shingles are ordered from rare to frequent.  Two linked sets share at least
   one shingle in a short prefix of each, and ``m + 1`` in prefixes that are
   longer by ``m``.  Sets are indexed by the single rare shingles of their
   prefix.  Frequent shingles are dealt into ``m`` hash classes and indexed by
   combinations of two of a class from the extended prefix: of ``m + 1`` shared
   ones, two are in the same class.  ``m`` grows with the set, so that the number of
   combinations grows only in proportion to its size.
   The smaller set of a link shares more of its shingles than the larger one,
   so its prefix is shorter.  Sets meet where one of them has an entry of this
   shorter prefix.  Long pages with the same boilerplate therefore stay apart
   if more than about a fifth of each one's shingles occur nowhere else.
4. Sets that meet in the index form clusters, in which links are verified by
   counting shared shingles.  Clusters are dealt over tasks in bounded blocks;
   a cluster larger than a block is first linked to a few of its sets, then
   what remains apart is compared with every block.  No pair is left out, and
   pairs within a group are never listed.

Shingles are 48-bit hashes at most, sets 64-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymetrics.llm.components import connected_components
from skymetrics.llm.memory import releasing, releasing_group
from skymetrics.llm.wordhash import (LOWER_AZ, TextBlock, gram_hashes, hash_spans, mix,
                                     row_hashes, text_blocks, words)
from skymetrics.session import ensure_checkpoint_dir
from skymetrics.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 75
FREQUENT = 32
BUCKET_SHINGLES = 1_500_000
HOME_SHINGLES = 500_000
BLOCK_SETS = 4_000
HUBS = 32

_LOW = np.uint64((1 << 40) - 1)


def _shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 48-bit shingles of a block by row: row numbers, shingles, set sizes, set hashes."""
    block = TextBlock(block.first, LOWER_AZ[block.data], block.offsets)
    starts, ends, first = words(block)
    hashes = hash_spans(block.data, starts, ends)
    grams, gram_first = gram_hashes(hashes, first, size)
    rows = np.repeat(np.arange(block.rows), np.diff(gram_first))
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        grams = np.concatenate((grams, row_hashes(hashes, first, short)))
        rows = np.concatenate((rows, short))
    distinct = []
    for low in range(0, block.rows, 1 << 16):  # a row number and a shingle share 64 bits
        part = (rows >= low) & (rows < low + (1 << 16))
        keys = ((rows[part] - low).astype(np.uint64) << np.uint64(48)) | (grams[part] >> np.uint64(16))
        keys.sort()
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
        distinct.append(((keys >> np.uint64(48)).astype(np.int64) + low, keys & np.uint64((1 << 48) - 1)))
    rows = np.concatenate([d[0] for d in distinct])
    grams = np.concatenate([d[1] for d in distinct])
    sizes = np.bincount(rows, minlength=block.rows)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    sets = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
    return rows, grams, sizes, sets


def _set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, set_hash) of each document; the hash is null for an empty set."""
    for batch in batches:
        sizes, sets = [], []
        for block in text_blocks(batch.column(1)):
            _, _, n, keys = _shingles(block, size)
            sizes.append(n)
            sets.append(keys)
        n = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        keys = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64(), mask=n == 0)],
                                         ["id", "n_shingles", "set_hash"])


_PACKED = "home long, bucket int, owners binary, shingles binary, set_hashes binary, set_sizes binary"
_PACKED_FIELDS = pa.schema([("home", pa.int64()), ("bucket", pa.int32()), ("owners", pa.binary()),
                            ("shingles", pa.binary()), ("set_hashes", pa.binary()), ("set_sizes", pa.binary())])


def _pack_home(rows: np.ndarray, grams: np.ndarray, sizes: np.ndarray, sets: np.ndarray,
               bits: int) -> pa.RecordBatch:
    """One home (up to 65,536 sets): a row with its sets, and one per bucket with its shingles.

    A shingle takes seven bytes: two for its set's place in the home and the
    low five of its hash, of which the bucket gives the upper bits.
    """
    home = int(np.bitwise_xor.reduce(mix(sets + np.uint64(len(sets)))).view(np.int64)) if len(sets) else 0
    buckets = (grams >> np.uint64(48 - bits)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    buckets, owners = buckets[order], rows[order].astype(np.uint16)
    low = grams[order].view(np.uint8).reshape(-1, 8)[:, :5]
    cuts = np.concatenate(([0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]))
    spans = [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
    count = len(spans) + 1
    return pa.RecordBatch.from_arrays([
        pa.array([home] * count, pa.int64()),
        pa.array([home % (1 << bits), *(int(buckets[a]) for a, _ in spans)], pa.int32()),
        pa.array([None, *(owners[a:b].tobytes() for a, b in spans)], pa.binary()),
        pa.array([None, *(low[a:b].tobytes() for a, b in spans)], pa.binary()),
        pa.array([sets.tobytes(), *[None] * len(spans)], pa.binary()),
        pa.array([sizes.astype(np.int64).tobytes(), *[None] * len(spans)], pa.binary())],
        schema=_PACKED_FIELDS)


def _pack_shingles(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Shingles of each distinct set of a home, sorted into buckets of the hash space."""
    held: list[tuple] = []
    sets_held = grams_held = 0

    def packed() -> pa.RecordBatch:
        rows = np.concatenate([h[0] for h in held])
        grams, sizes, sets = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
        _, one = np.unique(sets, return_index=True)
        one = one[sizes[one] > 0]
        place = np.full(len(sets), -1)
        place[one] = np.arange(len(one))
        keep = place[rows] >= 0
        return _pack_home(place[rows[keep]], grams[keep], sizes[one], sets[one], bits)

    for batch in batches:
        for block in text_blocks(batch.column(1)):
            for start in range(0, block.rows, 1 << 15):
                stop = min(start + (1 << 15), block.rows)
                part = TextBlock(0, block.data[block.offsets[start]:block.offsets[stop]],
                                 block.offsets[start:stop + 1] - block.offsets[start])
                if held and (sets_held + part.rows > 1 << 16 or grams_held > HOME_SHINGLES):
                    yield packed()
                    held, sets_held, grams_held = [], 0, 0
                rows, grams, sizes, sets = _shingles(part, size)
                held.append((rows + sets_held, grams, sizes, sets))
                sets_held += part.rows
                grams_held += len(grams)
    if held:
        yield packed()


_SHARED = "home long, owners binary, shingles binary, classes binary, set_hashes binary, set_sizes binary"
_SHARED_FIELDS = pa.schema([("home", pa.int64()), ("owners", pa.binary()), ("shingles", pa.binary()),
                            ("classes", pa.binary()), ("set_hashes", pa.binary()), ("set_sizes", pa.binary())])


def _shared_of_bucket(table: pa.Table) -> pa.Table:
    """Send back to each home the bucket's shingles that occur more than once, with their class.

    The class is the number of occurrences up to 255.  Rows that hold a
    home's sets pass through.
    """
    described = table.filter(table["owners"].is_null())
    packed = table.filter(table["owners"].is_valid())
    columns = [described[c].to_pylist() for c in ("home", "set_hashes", "set_sizes")]
    out = [(home, None, None, None, sets, sizes) for home, sets, sizes in zip(*columns, strict=True)]
    if packed.num_rows:
        owners = [np.frombuffer(o.as_buffer(), np.uint16) for o in packed["owners"]]
        low = np.concatenate([np.frombuffer(s.as_buffer(), np.uint8) for s in packed["shingles"]]).reshape(-1, 5)
        grams = np.zeros((len(low), 8), np.uint8)
        grams[:, :5] = low
        grams = grams.view(np.uint64).ravel()
        del low
        ordered = np.sort(grams)
        firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.concatenate((firsts, [len(ordered)])))
        several = ordered[firsts[counts > 1]]
        classes = np.minimum(counts[counts > 1], 255).astype(np.uint8)
        del ordered, firsts, counts
        prefix = np.uint64(packed["bucket"][0].as_py()) << np.uint64(40)
        at = 0
        for home, own in zip(packed["home"].to_pylist(), owners, strict=True):
            mine = grams[at:at + len(own)]
            at += len(own)
            if not len(several):
                continue
            place = np.minimum(np.searchsorted(several, mine), len(several) - 1)
            hit = several[place] == mine
            if hit.any():
                out.append((home, own[hit].tobytes(), (mine[hit] | prefix).tobytes(), classes[place[hit]].tobytes(),
                            None, None))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _SHARED_FIELDS, strict=True)],
                                schema=_SHARED_FIELDS) if out else _SHARED_FIELDS.empty_table()


_CANDIDATES = "set_hash long, n_shingles long, shingles array<long>, classes binary"
_CANDIDATE_FIELDS = pa.schema([("set_hash", pa.int64()), ("n_shingles", pa.int64()),
                               ("shingles", pa.list_(pa.int64())), ("classes", pa.binary())])


def _needed(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Least number of shingles that a set shares with any set it links with."""
    return -(-threshold * sizes // 100)


def _needed_of_larger(size: int, threshold: int) -> int:
    """Least number of shingles that a set shares with any set it links with that is no smaller."""
    return -(-2 * threshold * size // (100 + threshold))


def _candidates_of_home(table: pa.Table, threshold: int) -> pa.Table:
    """Sets of a home that share enough shingles with others, shingles ordered from rare to frequent."""
    described = table.filter(table["set_hashes"].is_valid())
    shared = table.filter(table["owners"].is_valid())
    if not described.num_rows or not shared.num_rows:
        return _CANDIDATE_FIELDS.empty_table()
    # two homes with the same sets have the same number; either describes both
    sets = np.frombuffer(described["set_hashes"][0].as_buffer(), np.int64)
    sizes = np.frombuffer(described["set_sizes"][0].as_buffer(), np.int64)
    owners = np.concatenate([np.frombuffer(o.as_buffer(), np.uint16) for o in shared["owners"]])
    grams = np.concatenate([np.frombuffer(o.as_buffer(), np.int64) for o in shared["shingles"]])
    classes = np.concatenate([np.frombuffer(o.as_buffer(), np.uint8) for o in shared["classes"]])
    copies = described.num_rows
    enough = np.bincount(owners, minlength=len(sets)) >= _needed(sizes, threshold) * copies
    keep = enough[owners]
    owners, grams, classes = owners[keep], grams[keep], classes[keep]
    order = np.lexsort((grams, classes, owners))
    if copies > 1:
        order = order[::copies]
    owners, grams, classes = owners[order], grams[order], classes[order]
    chosen = np.flatnonzero(enough)
    first = np.searchsorted(owners, np.append(chosen, len(sets)))
    return pa.Table.from_arrays([
        pa.array(sets[chosen]), pa.array(sizes[chosen]),
        pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams)),
        pa.array([classes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
        schema=_CANDIDATE_FIELDS)


def _hash_classes(size: int, threshold: int) -> list[int]:
    """Numbers of hash classes for links in which the larger set has ``size`` shingles or more, as far as they can link.

    A number is up to a sixteenth of the larger set's size.
    """
    largest = 100 * size // threshold
    return sorted({max(1, (1 << bits) >> 5) for bits in range(size.bit_length(), largest.bit_length() + 1)})


def _pairs_within(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b), a before b, of all pairs with equal classes."""
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], classes[order], side="right")
    after = ends - np.arange(len(order)) - 1
    a = np.repeat(np.arange(len(order)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    return order[a], order[b]


def _index_entries(size: int, grams: np.ndarray, frequent: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set in the index, and whether each belongs to the shorter prefix of the smaller set of a link."""
    # shingles that occur nowhere else come first and are not held
    alone = size - len(grams)
    prefix = size - int(_needed(size, threshold)) + 1 - alone
    shorter = size - _needed_of_larger(size, threshold) + 1 - alone
    rare = int(np.count_nonzero(~frequent))
    single = grams[:max(min(prefix, rare), 0)]
    keys, short = [mix(single + np.uint64(1))], [np.arange(len(single)) < shorter]
    for classes in _hash_classes(size, threshold):
        common = grams[rare:max(prefix + classes, rare)]
        a, b = _pairs_within(mix(common) % np.uint64(classes))
        keys.append(mix(mix(common[a] + np.uint64(classes)) + common[b]))
        short.append(rare + b < shorter + classes)
    return np.concatenate(keys), np.concatenate(short)


def _index_rows(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """(key, set_hash, short): the index entries of each candidate set."""
    for batch in batches:
        keys, owners, short = [], [], []
        for owner, n, grams, classes in zip(*(batch.column(k) for k in range(4)), strict=True):
            frequent = np.frombuffer(classes.as_buffer(), np.uint8) > FREQUENT
            own, own_short = _index_entries(n.as_py(), grams.values.to_numpy().view(np.uint64), frequent, threshold)
            keys.append(own)
            short.append(own_short)
            owners.append(np.full(len(own), owner.as_py(), np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners)),
                                              pa.array(np.concatenate(short))], ["key", "set_hash", "short"])


def spanning_links(sizes: np.ndarray, first: np.ndarray, grams: np.ndarray, threshold: int) -> np.ndarray:
    """For each set the first set of its linked group: groups are found exactly, by counting.

    Set ``i`` has ``sizes[i]`` shingles, of which ``grams[first[i]:first[i + 1]]``
    may be shared.  From each reached set the shared shingles with all sets
    not yet reached are counted at once.
    """
    count = len(sizes)
    root = np.arange(count)
    waiting = np.ones(count, bool)
    codes = np.unique(grams, return_inverse=True)[1]
    owners = np.repeat(np.arange(count), np.diff(first))

    def postings() -> tuple[np.ndarray, np.ndarray]:
        live = waiting[owners]
        order = np.argsort(codes[live], kind="stable")
        held = np.bincount(codes[live], minlength=codes.max(initial=0) + 1)
        return owners[live][order], np.concatenate(([0], np.cumsum(held)))

    posted, at = postings()
    left = posted_for = count
    for start in range(count):
        if not waiting[start]:
            continue
        waiting[start] = False
        left -= 1
        reached = [start]
        while reached and left:
            if left * 2 < posted_for:
                posted, at = postings()
                posted_for = left
            x = reached.pop()
            own = codes[first[x]:first[x + 1]]
            lengths = at[own + 1] - at[own]
            total = int(lengths.sum())
            if not total:
                continue
            places = np.arange(total) + np.repeat(at[own] - np.cumsum(lengths) + lengths, lengths)
            both = np.bincount(posted[places], minlength=count)
            linked = np.flatnonzero(waiting & (both > 0) & (100 * both >= threshold * (sizes[x] + sizes - both)))
            waiting[linked] = False
            root[linked] = start
            left -= len(linked)
            reached.extend(linked.tolist())
    return root


def _links_of_block(table: pa.Table, threshold: int) -> pa.Table:
    """(u, v): links that connect the groups among a block's sets."""
    table = table.combine_chunks()
    sets, one = np.unique(table["set_hash"].to_numpy(), return_index=True)
    table = table.take(pa.array(one)).combine_chunks()
    lists = table["shingles"].combine_chunks()
    first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    root = spanning_links(table["n_shingles"].to_numpy(), first, lists.flatten().to_numpy(), threshold)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"u": sets[moved], "v": sets[root[moved]]}, schema=pa.schema([("u", pa.int64()), ("v", pa.int64())]))


def _links_in_blocks(members: DataFrame, candidates: DataFrame, threshold: int) -> DataFrame:
    """Links found in each block; ``members`` has (block, set_hash)."""
    return (members.join(candidates.select("set_hash", "n_shingles", "shingles"), "set_hash")
            .groupBy("block").applyInArrow(releasing_group(lambda block: _links_of_block(block, threshold)), "u long, v long"))


def candidate_sets(texts: DataFrame, total: int, size: int, threshold: int) -> DataFrame:
    """Sets that can link with another, with the shingles they may share, rare ones first."""
    bits = max(1, (total // BUCKET_SHINGLES).bit_length())
    return (texts.mapInArrow(releasing(partial(_pack_shingles, size=size, bits=bits)), _PACKED)
            .groupBy("bucket").applyInArrow(releasing_group(_shared_of_bucket), _SHARED)
            .groupBy("home").applyInArrow(releasing_group(lambda home: _candidates_of_home(home, threshold)), _CANDIDATES)
            .dropDuplicates(["set_hash"]))


def candidate_clusters(candidates: DataFrame, threshold: int) -> DataFrame:
    """(node, component) of sets that meet in the index of rare shingles and combinations."""
    entries = candidates.mapInArrow(releasing(partial(_index_rows, threshold=threshold)),
                                    "key long, set_hash long, short boolean")
    leaders = entries.groupBy("key").agg(F.min(F.when(F.col("short"), F.col("set_hash"))).alias("leader"), F.count("*").alias("sets"))
    met = entries.join(leaders.where("sets > 1 AND leader IS NOT NULL"), "key").where("set_hash != leader")
    return connected_components(met.select("set_hash", "leader").distinct(), "set_hash", "leader")


def linked_sets(candidates: DataFrame, threshold: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """(node, component) of all sets that link with another set."""
    clusters = candidate_clusters(candidates, threshold).withColumnsRenamed({"node": "set_hash", "component": "cluster"})
    held = clusters.groupBy("cluster").agg(F.count("*").alias("sets"))
    clusters = clusters.join(held, "cluster").checkpoint()
    total = clusters.count()
    # small clusters share blocks; a larger one has blocks of its own
    pieces = F.ceil(F.col("sets") / block_sets)
    piece = F.pmod(F.xxhash64("set_hash"), pieces)
    shared = F.pmod(F.xxhash64("cluster"), F.lit(2 * total // block_sets + 1))
    small = clusters.where(F.col("sets") <= block_sets).select(F.struct(F.lit(0).cast("long").alias("cluster"), shared.alias("a"),
                                                                        F.lit(-1).cast("long").alias("b")).alias("block"), "set_hash")
    large = clusters.where(F.col("sets") > block_sets)
    own = large.select(F.struct("cluster", piece.alias("a"), F.lit(-1).cast("long").alias("b")).alias("block"), "set_hash")
    by_place = Window.partitionBy("cluster").orderBy("set_hash")
    hubs = (large.withColumn("place", F.row_number().over(by_place)).where(F.col("place") <= HUBS)
            .select("set_hash", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("a"), "cluster")
            .select(F.struct("cluster", "a", F.lit(-1).cast("long").alias("b")).alias("block"), "set_hash"))
    links = _links_in_blocks(small.union(own).union(hubs), candidates, threshold).checkpoint()
    groups = connected_components(links)
    if large.isEmpty():
        return groups

    # what a large cluster's main group has not taken in is compared with every block
    state = (large.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
             .withColumn("component", F.coalesce("component", "set_hash"))
             .withColumn("piece", piece).withColumn("pieces", pieces).checkpoint())
    main = (state.groupBy("cluster", "component").agg(F.count("*").alias("n"))
            .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    apart = state.join(main, "cluster").where("component != main")
    batches = apart.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).alias("batches"))
    apart = (apart.join(batches, "cluster").withColumn("b", F.pmod(F.xxhash64("set_hash", F.lit(1)), F.col("batches")))
             .withColumn("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .select(F.struct("cluster", "a", "b").alias("block"), "set_hash"))
    every = (state.join(batches, "cluster")
             .withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("batches") - 1)))
             .select(F.struct("cluster", F.col("piece").alias("a"), "b").alias("block"), "set_hash"))
    return connected_components(links.union(_links_in_blocks(apart.union(every), candidates, threshold)))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = SHINGLE, threshold: int = THRESHOLD) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    The component is the smallest id that links reach, the row's own at
    least.  Null and empty texts have no shingles and stand alone; rows with
    equal texts (repeated ids included) share a component.  An empty table
    gives an empty result, and other columns of ``docs`` play no part.
    The threshold must be above 50 percent: below, small sets may link by a single shingle.
    """
    if not 50 < threshold <= 100:
        raise ValueError(f"threshold must be above 50 and up to 100, not {threshold}")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.mapInArrow(releasing(partial(_set_rows, size=size)), "id long, n_shingles long, set_hash long").checkpoint()
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = candidate_sets(texts, total, size, threshold).checkpoint()
    groups = linked_sets(candidates, threshold)

    least = rows.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    grouped = least.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
    linked = grouped.where("component IS NOT NULL")
    named = linked.join(linked.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    copied = grouped.where("component IS NULL AND copies > 1").select("set_hash", F.col("least").alias("component_id"))
    return (rows.join(named.select("set_hash", "component_id").union(copied), "set_hash", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
