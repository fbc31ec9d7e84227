"""Trie counts against a search over all divisions, and against the merges of the same vocabulary."""

import math
import os
import random

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from skymetrics.llm import token_counts
from skymetrics.llm.byte_bpe import SPLIT_PATTERN, VOCABULARY, ByteBpe, read_ranks

SCORES = {b"a": -5.0, b"b": -5.0, b"c": -6.0, b"ab": -3.0, b"ba": -4.0, b"abc": -8.5, b"bcab": -5.0, b"cc": -2.0}


def _best(token):
    """(score, piece lengths from the last one back) of the best division, by trying all."""
    if not token:
        return 0.0, ()
    found = []
    for start in range(len(token)):
        if token[start:] in SCORES:
            score, lengths = _best(token[:start])
            found.append((score + SCORES[token[start:]], (len(token) - start, *lengths)))
    return max(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="abc", max_size=9).map(str.encode), max_size=12))
def test_equals_search_over_all_divisions(tokens):
    trie = token_counts.PrefixTrie(SCORES)
    assert [trie.count(t) for t in tokens * 2] == [len(_best(t)[1]) for t in tokens * 2]
    assert len(trie) == 1 + len({t[:i] for t in tokens for i in range(1, len(t) + 1)})


def _ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return read_ranks(file.read())


def test_counts_are_close_to_merging():
    ranks = _ranks()
    counter, codec = token_counts.TokenCounter(ranks), ByteBpe(ranks)
    text = "The committee will publish its findings about the proposed railway next spring, and no earlier. " * 3
    assert 0.8 < counter.count(text) / len(codec.encode(text)) <= 1.05


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_NODES", 40)
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n  x", "日本", "z" * 3_000] + ["".join(rng.choices("ab é1.\n", k=40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_tokens string")
    scores = token_counts.zipf_scores(_ranks())
    whole = token_counts.PrefixTrie(scores)
    want = {i: sum(whole.count(m.encode()) for m in regex.findall(SPLIT_PATTERN, t or "")) for i, t in enumerate(texts)}
    got = token_counts.count_tokens(docs).collect()
    assert len(got) == 2 * len(texts) and {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(math.isfinite(s) for s in scores.values()) and token_counts.count_tokens(docs.limit(0)).collect() == []
