"""The Jaccard join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from skymetrics.llm import ngram_join
from skymetrics.llm.components import connected_components


def _shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def _brute_force(rows):
    sets = [_shingles(text) for _, text in rows]
    label = [doc for doc, _ in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return sorted((doc, len(s), lab) for (doc, _), s, lab in zip(rows, sets, label, strict=True))


def _corpus(seed, docs=160):
    """Random word texts with exact copies, edited copies of edited copies and a shared passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(docs):
        kind = rng.random()
        if kind < 0.3 or not texts:
            words = rng.choices(vocabulary, k=rng.choice([3, 5, 9, 40, 170, 260]))
        elif kind < 0.75:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind < 0.85:
            words = list(rng.choice(texts))
        else:
            words = passage + rng.choices(vocabulary, k=rng.randrange(16))
        texts.append(words)
    spaces = [" ", "\n", "\t ", "  "]
    return [(i, rng.choice(spaces).join(w.upper() if rng.random() < 0.1 else w for w in words))
            for i, words in enumerate(texts)]


ODD = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one"), (1004, "ONE"), (1005, "Été à la mer"),
       (1006, "été à la mer"), (1007, "a b c d e"), (1008, "a b c d e f"), (1009, " x   y"), (1009, " x   y"),
       (1010, "long " * 30_000), (1011, "x" * 200_000 + " tail"), (1012, "x" * 200_000 + " tail")]


@pytest.mark.parametrize("seed, frequent, block_sets", [(1, 32, 4_000), (2, 3, 4_000), (3, 3, 8)])
def test_equals_brute_force(spark, monkeypatch, seed, frequent, block_sets):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    monkeypatch.setattr(ngram_join.linked_sets, "__defaults__", (block_sets,))
    rows = _corpus(seed) + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect())
    assert got == _brute_force(rows)


def test_linked_sets_always_meet_in_the_index():
    rng = random.Random(5)
    met = 0
    for _ in range(3_000):
        size = rng.choice([2, 3, 4, 7, 12, 31, 64, 150, 400, 1_300])
        first = set(rng.sample(range(1, 1 << 40), size))
        second = set(first)
        for gram in rng.sample(sorted(first), rng.randrange(size // 3 + 1)):
            second.discard(gram)
            if rng.random() < 0.5:
                second.add(rng.randrange(1, 1 << 40))
        if first == second or 100 * len(first & second) < 75 * len(first | second):
            continue
        met += 1
        border = rng.choice([0, 1 << 39, 1 << 40])  # grams from here on are frequent
        entries = []
        for grams in (first, second):
            ordered = np.array(sorted(grams), np.uint64)
            keys, short = ngram_join._index_entries(len(ordered), ordered, ordered >= border, 75)
            assert len(keys) <= 4 * len(ordered)
            entries.append((set(keys.tolist()), set(keys[short].tolist())))
        (keys, short), (others, others_short) = entries
        assert short & others or others_short & keys
    assert met > 1_000


def test_pages_that_share_boilerplate_form_no_cluster(spark):
    frame = [f"menu{i}" for i in range(400)]
    rows = [(page, " ".join(frame + [f"p{page}w{i}" for i in range(110)])) for page in range(80)]
    texts = spark.createDataFrame(rows, "id long, text string")
    candidates = ngram_join.candidate_sets(texts, 80 * 506, 5, 75).checkpoint()
    assert candidates.count() == 80
    assert ngram_join.candidate_clusters(candidates, 75).isEmpty()


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, key long, set_hash string")
    assert ngram_join.near_duplicate_groups(empty).collect() == []
    one = spark.createDataFrame([(5, "a b c", 1, None), (6, "A b  c", None, "x")],
                                "doc_id long, text string, component_id long, set_hash string")
    assert sorted(map(tuple, ngram_join.near_duplicate_groups(one).collect())) == [(5, 1, 5), (6, 1, 5)]


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(20)]
    edges = spark.createDataFrame(path + [(50, i) for i in range(51, 60)] + [(70, 70), (None, 3)], "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 50 for i in range(50, 60)}, 70: 70}
