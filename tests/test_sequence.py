import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymetrics.operators.sequence import with_max_before, with_previous, with_range_bucket


def _rows(seed, n):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 1)
    return [(i, rnd.choice(["a", "b", "hot", "hot", "hot"]),
             base + timedelta(minutes=rnd.randint(0, 3000)), rnd.randint(-5, 5))
            for i in range(n)]


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 80))
def test_matches_brute_force(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v int")
    bucket = F.window("ts", "3 hours").start
    prev = {r["id"]: r["prev_v"] for r in
            with_previous(df, ["k"], ["ts", "id"], ["v"], bucket).collect()}
    best = {r["id"]: r["m"] for r in
            with_max_before(df, ["k"], ["ts", "id"], "v", bucket, "m").collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    for seq in by_key.values():
        for i, r in enumerate(seq):
            assert prev[r[0]] == (seq[i - 1][3] if i else None)
            assert best[r[0]] == (max(x[3] for x in seq[:i]) if i else None)


def _brute(rows):
    by_key = {}
    ordered = sorted(rows, key=lambda r: (r[2] is not None, r[2] or datetime.min, r[0]))
    for r in ordered:
        by_key.setdefault(r[1], []).append(r)
    prev, best = {}, {}
    for seq in by_key.values():
        for i, r in enumerate(seq):
            prev[r[0]] = seq[i - 1][3] if i else None
            earlier = [x[3] for x in seq[:i] if x[3] is not None]
            best[r[0]] = max(earlier) if earlier else None
    return prev, best


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 120), st.integers(1, 7))
def test_range_buckets_match_brute_force(spark, seed, n, per_bucket):
    rnd = random.Random(seed)
    rows = _rows(seed, n)
    # odd rows: null keys, null order values, a burst of equal times in the hot key
    rows = [(i, None if rnd.random() < 0.1 else k, None if rnd.random() < 0.1 else ts, v)
            for i, k, ts, v in rows]
    rows += [(n + j, "hot", datetime(2026, 3, 2), j) for j in range(5)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v int")
    got_prev = {r["id"]: r["prev_v"] for r in
                with_previous(df, ["k"], ["ts", "id"], ["v"],
                              rows_per_bucket=per_bucket).collect()}
    got_best = {r["id"]: r["m"] for r in
                with_max_before(df, ["k"], ["ts", "id"], "v", name="m",
                                rows_per_bucket=per_bucket).collect()}
    want_prev, want_best = _brute(rows)
    assert got_prev == want_prev
    assert got_best == want_best


def test_a_burst_of_a_hot_key_is_split(spark):
    base = datetime(2026, 3, 1)
    rows = [(i, "hot", base) for i in range(4000)]  # one moment, told apart by id
    rows += [(-i, "hot", base - timedelta(days=i)) for i in range(1, 30)] + [(9000, "cold", base)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp")
    sizes = with_range_bucket(df, ["k"], ["ts", "id"], rows_per_bucket=200).groupBy("k", "_bucket").count().collect()
    hot = [r["count"] for r in sizes if r["k"] == "hot"]
    assert sum(hot) == 4029 and max(hot) <= 3 * 200
