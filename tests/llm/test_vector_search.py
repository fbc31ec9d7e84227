"""Vector search against plain ranking of all pairs, and its recall where it searches parts only."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymetrics.llm import vector_search


def plain(rows, asks, count):
    """Every usable query's nearest other rows by exact score and id."""
    good = [(i, v) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = set()
    for q, v in good:
        if asks(q):
            ranked = sorted(((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in good if i != q))
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked[:count], 1)}
    return out


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_small_tables_are_searched_exactly(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(3)
    # whole numbers, so that sums are exact and ties are true ones; many copies of one vector
    rows = [(i, random.integers(-2, 3, 4).astype(float).tolist()) for i in range(60)] + [(i, [1.0, 1.0, 0.0, 2.0]) for i in range(60, 110)]
    rows += [(200, None), (205, [0.0] * 4), (210, [1.0, None, 0.0, 0.0]), (215, [float("nan"), 1.0, 1.0, 1.0]),
             (220, [float("inf"), 1.0, 1.0, 1.0]), (225, []), (230, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, rank string, id int")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 5 == 0, count=12)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain(rows, lambda i: i % 5 == 0, 12)
    few = table.where("vec_id < 4")
    assert {tuple(r) for r in vector_search.nearest_vectors(few, F.lit(True), count=12).collect()} == plain(rows[:4], lambda i: True, 12)
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).collect() == []


def test_recall_over_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_PART", 100)
    random = np.random.default_rng(4)
    centres = random.normal(size=(24, 16))
    vectors = (centres[random.integers(0, 24, 3000)] + 0.4 * random.normal(size=(3000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, count=10, parts=16, sample_rows=1500).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 3000, 20) for i in np.argsort(-scores[q])[:10]}
    assert len(got) == 1500 and all(np.isclose(r["score"], scores[r["query_id"], r["vec_id"]], rtol=1e-12) for r in got)
    assert len(best & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(best)
    router = vector_search.Router.fit(vectors.astype(float)[:1500], 16, 10, 0.93)
    assert router.searched < 8  # grouped vectors need only some of the parts


def test_parts_are_balanced_and_keep_neighbours_together():
    random = np.random.default_rng(5)
    vectors = np.repeat(np.eye(8), 64, axis=0) + 0.05 * random.normal(size=(512, 8))
    neighbours = vector_search.nearest_in_sample(vectors, 10)
    part = vector_search.balanced_parts(neighbours, 8)
    assert np.ptp(np.bincount(part)) <= 3
    assert (part[neighbours] == part[:, None]).mean() > 0.8
