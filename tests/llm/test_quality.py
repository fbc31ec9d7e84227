"""Quality counts against a plain restatement, and verdicts on made-up texts."""

import base64
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from skymetrics.llm import quality
from skymetrics.llm.wordhash import text_blocks

WORD = re.compile("[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def _counts(texts):
    blocks = text_blocks(pa.array(texts, pa.string()), block_bytes=200)
    return [tuple(row) for block in blocks for row in quality.base_counts(block).T.tolist()]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t#\x85", max_size=120)), max_size=8))
def test_counts_equal_plain_rules(texts):
    assert _counts(texts) == [_plain(t) for t in texts]


def _prose(rng, words):
    syllables = ["ka", "to", "mi", "ren", "sol", "ve", "dra", "un", "pel", "os", "qui", "tha", "ber", "lin"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_verdicts(spark):
    rng = random.Random(5)
    noise = base64.b64encode(rng.randbytes(60_000)).decode()
    good = {1: _prose(rng, 40), 2: _prose(rng, 900), 3: _prose(rng, 60_000)}
    bad = {4: None, 5: "", 6: "too short", 7: "again and again it says " * 40,
           8: " ".join(noise[i:i + 60] for i in range(0, 20_000, 60)),  # random data in long words
           9: _prose(rng, 3_000) + " " + " ".join(noise[i:i + 60] for i in range(0, 60_000, 60)),
           10: " ".join(f"item{i:05d}" for i in range(4_000))}  # no window repeats, yet hardly any content
    rows = [(i, t, i) for i, t in (good | bad).items()]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, kept long")
    verdict = quality.judge_documents(docs).collect()
    assert len(verdict) == len(rows) + 1
    assert {r["doc_id"] for r in verdict if r["kept"]} == set(good)
    left = quality.good_documents(docs)
    assert left.schema == docs.schema and sorted(r["doc_id"] for r in left.collect()) == [1, 1, 2, 3]
    assert quality.judge_documents(docs.limit(0)).collect() == []
