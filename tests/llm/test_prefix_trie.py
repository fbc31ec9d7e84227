"""Prefix nodes against a plain dictionary of all prefixes; the conversations are made up for the test."""

import hashlib
import random

from skymetrics.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"


def plain(rows):
    """The declared figures of every prefix, from a dictionary of its members."""
    convs = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {prefix: [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix] for prefix in members}

    def below(prefix):
        yield prefix
        for child in children[prefix]:
            yield from below(child)

    out = set()
    for prefix, own in members.items():
        here = list(below(prefix))
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(prefix))
        out.add((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(children[prefix]),
                 sum(not children[p] for p in here), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in here if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def nodes(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = prefix_trie.prefix_nodes(prefix_trie.conversation_turns(table))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_random_conversations(spark):
    chance = random.Random(7)
    rows = [(conv, turn, chance.choice(["user", "assistant"]) if turn > 1 else "user", chance.choice(["a b", "c", "d e f"]))
            for conv in range(150) for turn in range(chance.randint(1, 7))]
    assert nodes(spark, rows) == plain(rows)


def test_copies_long_ones_and_nulls(spark):
    long = [(turn, "user", f"turn {turn}") for turn in range(70)]
    rows = [(1, *t) for t in long] + [(2, *t) for t in long] + [(3, *t) for t in long[:40]] + [(4, *t) for t in long[:41]]
    rows += [(5, *t) for t in long[:33]] + [(5, 33, "user", "else"), (5, 34, "user", "more")]
    rows += [(6, None, None, "first"), (6, 0, "user", None), (7, 0, "", "first"), (7, 1, "user", "")]
    assert nodes(spark, rows) == plain(rows)


def test_no_conversations(spark):
    assert nodes(spark, []) == set()
