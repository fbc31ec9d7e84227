"""Nearest neighbours by inner product through learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours,
which is cut into parts of equal size with few links between them.  A softmax
classifier learns in which parts the neighbours of a vector lie.  It files every
vector under its most probable part and sends each query to as many probable
parts as the sample's own queries need for the wanted recall.  There, exact
inner products rank all vectors.

Only the sample and the classifier pass through the driver.  A part is
searched in blocks of bounded size, so one with a third of all vectors is
spread over many tasks; copies of one vector within a block are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymetrics.session import new_work_dir
from skymetrics.sources.tables import read_table

SAMPLE_ROWS = 8_192
PARTS = 32
ROWS_PER_PART = 256
BLOCK_ROWS = 65_536
RECALL = 0.93
_CELLS = 1 << 22


def nearest_in_sample(vectors: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of each row's ``count`` nearest other rows."""
    out = np.empty((len(vectors), count), np.int64)
    step = max(_CELLS // len(vectors), 1)
    for i in range(0, len(vectors), step):
        scores = vectors[i:i + step] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        out[i:i + step] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(neighbours: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) parts whose sizes differ by at most a few rows.

    Halves each part at the median of a vector that varies slowly along its links: averaging over neighbours
    again and again, with the mean taken out, leaves the slowest one.
    """
    random = np.random.default_rng(seed)
    part = np.zeros(len(neighbours), np.int64)
    sources = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    targets = neighbours.ravel()
    while parts > 1:
        parts //= 2
        inside = part[sources] == part[targets]
        a, b = sources[inside], targets[inside]
        degree = np.bincount(a, minlength=len(part)) + np.bincount(b, minlength=len(part)) + 1
        sizes = np.bincount(part)
        value = random.normal(size=len(part))
        for _ in range(40):
            value = (value + np.bincount(a, value[b], len(part)) + np.bincount(b, value[a], len(part))) / degree
            value -= (np.bincount(part, value) / sizes)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / sizes + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(part), np.int64)
        place[order] = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= (sizes // 2)[part])
    return part


@dataclass
class Router:
    """A softmax classifier of parts and the number of parts to search."""

    weights: np.ndarray
    bias: np.ndarray
    searched: int

    @classmethod
    def fit(cls, vectors: np.ndarray, parts: int, near: int, recall: float) -> Router:
        """Learn from the parts of each sampled vector's neighbours; the sample's own recall sets ``searched``."""
        if parts < 2:
            return cls(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        neighbours = nearest_in_sample((vectors / lengths.max()).astype(np.float32), near)
        vectors = (vectors / lengths).astype(np.float32)
        part = balanced_parts(neighbours, parts)
        wanted = np.zeros((len(vectors), parts), np.float32)
        np.add.at(wanted, (np.arange(len(vectors))[:, None], part[neighbours]), 1 / near)
        wanted[np.arange(len(vectors)), part] += 1
        wanted /= 2
        weights, bias = np.zeros((vectors.shape[1], parts), np.float32), np.zeros(parts, np.float32)
        for step in range(150):
            scores = vectors @ weights + bias
            guess = np.exp(scores - scores.max(1, keepdims=True))
            miss = guess / guess.sum(1, keepdims=True) - wanted
            rate = 200 / (1 + step / 50)
            weights -= rate * (vectors.T @ miss / len(vectors))
            bias -= miss.mean(0)
        order = np.argsort(-(vectors @ weights + bias), axis=1)
        filed = order[:, 0]
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(parts)[None, :], axis=1)
        found = np.cumsum(np.bincount(np.take_along_axis(rank, filed[neighbours], 1).ravel(), minlength=parts)) / neighbours.size
        return cls(weights, bias, int(np.searchsorted(found, recall)) + 1)

    def parts_of(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights + self.bias), axis=1, kind="stable")[:, :count]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows in order of id, with only the first ``count`` of equal vectors."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order]).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    _, kind = np.unique(rows, return_inverse=True)
    by_kind = np.argsort(kind, kind="stable")
    sizes = np.bincount(kind)
    place = np.empty(len(kind), np.int64)
    place[by_kind] = np.arange(len(kind)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[place < count]


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query's row, id, score)`` of each query's ``count`` nearest vectors other than itself, ties to smaller ids.

    Single precision finds the candidates with room to spare; each one's score is then computed in
    double precision, in the same order for equal vectors, so that ties are exact.
    """
    kept = _first_copies(ids, vectors, count + 1)
    vectors, ids = vectors[kept], ids[kept]
    rough = (vectors / np.linalg.norm(vectors, axis=1).max()).astype(np.float32)
    rough_queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    room = np.float32(1e-6 + 2e-7 * vectors.shape[1])
    found = []
    step = max(_CELLS // max(len(vectors), 1), 1)
    for i in range(0, len(queries), step):
        scores = rough_queries[i:i + step] @ rough.T
        scores[query_ids[i:i + step, None] == ids] = -np.inf
        if scores.shape[1] > count:
            least = np.partition(scores, -count, axis=1)[:, -count] - room
        else:
            least = np.full(len(scores), -np.finfo(np.float32).max)
        row, column = np.nonzero(scores >= least[:, None])
        exact = (queries[row + i].astype(np.float64) * vectors[column]).sum(1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < count
        found.append((row[best] + i, ids[column[best]], exact[best]))
    return tuple(np.concatenate([f[k] for f in found]) for k in range(3))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
                    sample_rows: int = SAMPLE_ROWS, parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row that ``is_query``, its ``count`` nearest other rows.

    The greatest inner products come first, ties go to smaller ids.  Vectors that are null or zero, hold nulls or
    non-finite numbers or have another length than most take no part.  ``parts`` is the number of parts (a power
    of two) for tables with at least ``ROWS_PER_PART`` rows a part; smaller ones have fewer, the smallest one, and are
    searched exactly.  Repeated ids count as one query each, and rows with a query's id aren't its neighbours.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, " + f"`{id_column}` long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, total = lengths
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    while parts > 1 and total < parts * ROWS_PER_PART:
        parts //= 2
    router = spark.sparkContext.broadcast(Router.fit(_matrix(sample.column(0)), parts, count, recall))
    searched = router.value.searched

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = router.value.parts_of(_matrix(batch.column(1)), searched).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], ["id", "vector", "asks", "parts"])

    path = new_work_dir(spark, "vector_parts")
    rows.mapInArrow(file_rows, "id long, vector array<double>, asks boolean, parts array<int>").write.parquet(path)
    filed = spark.read.parquet(path)
    # how many blocks hold each part's vectors and its queries; at most one row a part
    stored = filed.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    asked = filed.where("asks").select(F.explode("parts").alias("part")).groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks"))
    blocks = stored.join(asked, "part")
    block = F.struct("part", "block", "query_block")
    every = [F.explode(F.sequence(F.lit(0), F.col(c).cast("int") - 1)) for c in ("blocks", "query_blocks")]
    own = [F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("blocks", "query_blocks")]
    kept = (filed.select("id", "vector", F.col("parts")[0].alias("part")).join(F.broadcast(blocks), "part")
            .select("id", "vector", "part", own[0].alias("block"), every[1].alias("query_block")).select("id", "vector", block.alias("cell")))
    queries = (spark.read.parquet(path).where("asks").select("id", "vector", F.explode("parts").alias("part")).join(F.broadcast(blocks), "part")
               .select("id", "vector", "part", every[0].alias("block"), own[1].alias("query_block"))
               .select("id", "vector", block.alias("query_cell")))

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        ids = asking.column("id").to_numpy()
        if not len(ids) or not stored.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, found, score = nearest_rows(_matrix(asking.column("vector")), ids, _matrix(stored.column("vector")),
                                         stored.column("id").to_numpy(), count)
        return pa.table({"query_id": ids[row], "id": found, "score": score})

    found = (queries.groupBy("query_cell").cogroup(kept.groupBy("cell"))
             .applyInArrow(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows of every row of ``embeddings`` whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
