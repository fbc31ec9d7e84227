"""The encoder against the tiktoken library, exact round trips and offsets."""

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skymetrics.llm import byte_bpe


@pytest.fixture(scope="module")
def codecs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.ByteBpe(ranks), plain


ODD = [None, "", " ", "  a", "a  ", " \n b\n\n  c \t", "don't we'll 12345 ½ x²", "日本語のテキスト 👩‍👩‍👧 né é", "<|endoftext|>",
       "\x1c \x1f\x85 \xa0 x  ", "a" * 5_000, "aba " * 9_000, "\x00\x01 ​ ", "ÀÉÎ straße " * 50]


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet=" \n\tab'sé1.\x1c\x85　日", max_size=60)))
def test_equals_tiktoken_and_round_trips(codecs, text):
    own, plain = codecs
    ids = own.encode(text)
    assert ids.tolist() == plain.encode_ordinary(text)
    assert own.decode(ids) == text


def test_offsets_cover_split_characters(codecs):
    own, _ = codecs
    text = "né 日本 👩‍👧 x"
    ids = own.encode(text)
    starts, ends = own.offsets(ids)
    for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
        assert b"".join(own.decode_bytes(ids[i:i + 1])) in text[a:b].encode()
    assert starts[0] == 0 and ends[-1] == len(text)
    assert len(ids) > len(set(zip(starts, ends, strict=True)))  # some character is spread over tokens
    assert "�" in own.decode(ids[:next(i for i in range(1, len(ids)) if starts[i] < ends[i - 1])])


def test_documents(spark, codecs, monkeypatch):
    monkeypatch.setattr(byte_bpe, "HELD_PIECES", 3)
    rows = [(i, text, "x") for i, text in enumerate(ODD)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    want = {i: codecs[1].encode_ordinary(text or "") for i, text, _ in rows}
    got = byte_bpe.encoding_digests(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["n_tokens"] == len(want[row["doc_id"]])
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, want[row["doc_id"]])).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((ODD[row["doc_id"]] or "").encode()).hexdigest()
    encoded = byte_bpe.encode_documents(docs)
    assert all(r["ids"] == want[r["doc_id"]] and len(r["starts"]) == len(r["ends"]) == len(r["ids"]) for r in encoded.collect())
    assert {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert byte_bpe.encoding_digests(docs.limit(0)).collect() == []
