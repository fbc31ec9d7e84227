"""Packing against a plain best-fit decreasing, and the placement of whole tables."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from skymetrics.llm import sharding


def _plain_best_fit(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting)[1]] -= size
        else:
            rooms.append(max(capacity, size) - size)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_packs_as_plain_best_fit(seed, monkeypatch):
    monkeypatch.setattr(sharding, "_LEAF", 3)
    rng = random.Random(seed)
    sizes = [rng.choice([rng.randint(1, 12), rng.randint(1, 120)]) for _ in range(rng.randint(1, 200))]
    placed = sharding.pack(list(Counter(sizes).items()), 100)
    used = Counter()
    ranks = defaultdict(list)
    for size, first, last, shard in placed:
        used[shard] += size * (last - first + 1)
        ranks[size] += range(first, last + 1)
    assert {size: len(r) for size, r in ranks.items()} == Counter(sizes)
    assert all(r == list(range(len(r))) for r in ranks.values())
    rooms = _plain_best_fit(sizes, 100)
    assert len(used) == len(rooms)
    assert sum(u * u for u in used.values() if u <= 100) == sum((100 - r) ** 2 for r in rooms) - sum(
        (100 ** 2) for s in sizes if s > 100)


def test_shares_are_even_and_a_giant_stands_alone():
    rng = random.Random(1)
    classes = list(Counter(rng.randint(10, 3_000) for _ in range(5_000)).items())
    for more, alone in (([], False), ([(10 ** 8, 1)], True)):
        used = Counter()
        for size, first, last, shard in sharding.pack_evenly(classes + more, 8):
            used[shard] += size * (last - first + 1)
        rest = sorted(used.values())[:7 if alone else 8]
        assert len(used) == 8 and rest[-1] - rest[0] < 3_000


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 50)
    rng = random.Random(2)
    texts = [None, "", "é" * 9_000] + ["".join(rng.choices("abc ", k=rng.randint(1, 400))) for _ in range(300)]
    rows = [(i, rng.choice(texts), i) for i in range(900)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, shard long")
    out = sharding.shard_texts(docs).collect()
    text = {i: t or "" for i, t, _ in rows}
    assert sorted(r["doc_id"] for r in out) == sorted([i for i, *_ in rows] + [0, 1, 2])
    slots, shards, used = defaultdict(list), defaultdict(set), Counter()
    for r in out:
        raw = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        slots[r["shard"]].append(r["slot"])
        shards[raw].add(r["shard"])
        used[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    filled = sharding.shard_texts(docs, shards=None, capacity=60_000).groupBy("shard").sum("size").collect()
    assert sorted(filled)[-1][0] == len(filled) - 1
    assert sharding.shard_texts(docs.limit(0)).collect() == []
