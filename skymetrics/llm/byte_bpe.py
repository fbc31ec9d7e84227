"""Byte-level BPE: texts to token ids and character offsets, and back.

The vocabulary is a rank file: one token per line as base64, then its rank.
Merging is done by the tokenizers library, which works on characters, so each
byte stands for one printable character (``byte_characters``).  Its merge
list follows from the ranks: every way to put a token together from two
others, in the order of the resulting token.

A space before a visible character always starts a new match of the split
pattern, so texts fall apart there at no cost, and each distinct piece is
split and encoded once per task, in bounded memory.  Special tokens are
ordinary text.  Null texts count as empty.

Decoding looks up each id's bytes.  A character may be spread over several
tokens: offsets then name that character for each of them, and text is decoded
only from joined bytes.  Characters cut off at either end of an id list become
the replacement character.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from skymetrics.llm.memory import releasing
from skymetrics.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HELD_PIECES = 400_000
_SLICE = 1 << 20


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: its own where Latin-1 has one, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(lines: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def split_pieces(text: str) -> list[str]:
    """Cut a text before each space that a visible character follows; no match of the split pattern spans a cut."""
    first, *rest = text.split(" ")
    out = [first]
    for part in rest:
        if part and not part[0].isspace():
            out.append(" " + part)
        else:
            out[-1] += " " + part
    return out


class _Table:
    """Byte strings by number, looked up for many numbers at once."""

    def __init__(self, values: Iterable[bytes]):
        values = list(values)
        self.data = np.frombuffer(b"".join(values), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(v) for v in values])))
        self.lengths = np.diff(self.offsets)

    def joined(self, numbers: np.ndarray) -> Iterator[bytes]:
        for i in range(0, len(numbers), _SLICE):
            part = numbers[i:i + _SLICE]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            yield self.data[np.arange(ends[-1]) + np.repeat(self.offsets[part] - ends + lengths, lengths)].tobytes()


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        characters = byte_characters()
        self._characters = str.maketrans({chr(b): c for b, c in characters.items()})
        self._split = regex.compile(pattern)
        self._held: dict[str, bytes] = {}
        tokens = sorted(ranks, key=ranks.get)
        merges = []
        for token in tokens:
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            halves = [(ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(self._printable(a), self._printable(b)) for _, _, a, b in sorted(halves)]
        vocabulary = {self._printable(token): rank for token, rank in ranks.items()}
        self._merger = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        size = max(ranks.values(), default=-1) + 1
        by_rank = dict(zip(ranks.values(), ranks, strict=True))
        self._bytes = _Table(by_rank.get(i, b"") for i in range(size))
        self._decimals = _Table(b"%d," % i for i in range(size))

    def _printable(self, token: bytes) -> str:
        return token.decode("latin-1").translate(self._characters)

    def _hold(self, pieces: set[str]) -> None:
        """Encode pieces that aren't held yet, each distinct match of the pattern once."""
        matches = {piece: self._split.findall(piece) for piece in pieces}
        distinct = list({match for found in matches.values() for match in found})
        encoded = self._merger.encode_batch_fast([self._printable(m.encode()) for m in distinct], add_special_tokens=False)
        ids = {match: np.array(e.ids, np.int32).tobytes() for match, e in zip(distinct, encoded, strict=True)}
        self._held.update((piece, b"".join([ids[m] for m in found])) for piece, found in matches.items())

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text."""
        pieces = split_pieces(text or "")
        missing = set(pieces).difference(self._held)
        if missing:
            if len(self._held) > HELD_PIECES:
                self._held.clear()
                missing = set(pieces)
            self._hold(missing)
        return np.frombuffer(b"".join([self._held[p] for p in pieces]), np.int32)

    def forget(self) -> None:
        """Let go of the held pieces, which a long-lived Python process would keep after its task."""
        self._held.clear()

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last, counted in the decoded text."""
        raw = np.frombuffer(b"".join(self._bytes.joined(ids)), np.uint8)
        characters = np.cumsum((raw & 0xC0) != 0x80)
        ends = np.cumsum(self._bytes.lengths[ids])
        starts = ends - self._bytes.lengths[ids]
        return characters[starts] - 1, characters[ends - 1]

    def decode_bytes(self, ids: np.ndarray) -> Iterator[bytes]:
        return self._bytes.joined(ids)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.decode_bytes(ids)).decode("utf-8", errors="replace")

    def decimals(self, ids: np.ndarray) -> Iterator[bytes]:
        """The ids as decimal numbers, each followed by a comma."""
        return self._decimals.joined(ids)


_codecs: dict[tuple[bytes, str], ByteBpe] = {}


def _codec(lines: bytes, pattern: str) -> ByteBpe:
    """The codec of a rank file, built once per Python process."""
    key = (hashlib.sha256(lines).digest(), pattern)
    if key not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        _codecs[key] = ByteBpe(read_ranks(lines), pattern)
    return _codecs[key]


def vocabulary(spark: SparkSession, path: str | None):
    """The rank file, read once on the driver (it has a fixed size of about 1 MB) and sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def encode_documents(docs: DataFrame, path: str | None = None, pattern: str = SPLIT_PATTERN,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids, starts, ends)`` per row: token ids and each token's character offsets."""
    lines = vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value, pattern)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column(1)]
            spans = [codec.offsets(i) if len(i) else (i, i) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array([s for s, _ in spans], pa.list_(pa.int32())),
                                              pa.array([e for _, e in spans], pa.list_(pa.int32()))],
                                             ["id", "ids", "starts", "ends"])
        codec.forget()

    texts = _texts(docs, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(releasing(encode), f"id {kind}, ids array<int>, starts array<int>, ends array<int>")
            .withColumnRenamed("id", id_column))


def decode_documents(encoded: DataFrame, path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """``(id, text)`` per row of token ids, the reverse of :func:`encode_documents`; null ids give an empty text."""
    lines = vocabulary(encoded.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value, SPLIT_PATTERN)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    return rows.mapInArrow(releasing(decode), f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)


def encoding_digests(docs: DataFrame, path: str | None = None, pattern: str = SPLIT_PATTERN,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text, decode the ids again and keep what proves both.

    ``(id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids as
    decimal numbers joined by commas, and of the decoded bytes.
    """
    lines = vocabulary(docs.sparkSession, path)

    def digest(parts: Iterable[bytes]) -> str:
        found = hashlib.sha256()
        for part in parts:
            found.update(part)
        return found.hexdigest()

    def without_last_comma(ids: np.ndarray, codec: ByteBpe) -> Iterator[bytes]:
        yield from codec.decimals(ids[:-1])
        yield from (b"%d" % i for i in ids[-1:])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value, pattern)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(digest(without_last_comma(ids, codec)))
                decoded.append(digest(codec.decode_bytes(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                              pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
        codec.forget()

    texts = _texts(docs, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(releasing(encode), f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_column))


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every text of ``documents``."""
    return encoding_digests(read_table(spark, base, "documents"))
