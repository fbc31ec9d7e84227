"""Alignment of two tokenizers over the same text, by products of sparse matrices.

A byte-level BPE (side A) encodes a space and the text; a sentencepiece model
(side B), which adds that space itself, encodes the text.  Each side is a matrix of
tokens by the bytes they cover, in compressed sparse rows.  The product of A
with the transpose of B holds the pairs of tokens that share bytes, with the
number of bytes shared.  Bytes where tokens of both sides end cut the tokens
into groups, and the product of the two token-by-group matrices holds the
pairs that share a group.

Neither tokenizer joins a visible character with a space after it, so texts
fall apart there: each distinct part of a block of texts is encoded and
aligned once, and a text's figures are sums over its parts.

Texts that are null or empty, or that a side doesn't give back byte by byte, have
no tokens.  Strings of special tokens are ordinary text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from skymetrics.llm.memory import releasing
from skymetrics.session import new_work_dir
from skymetrics.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# A part starts at a space that follows a visible character.
PARTS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
BLOCK_CHARACTERS = 32_000_000
SLICE_CHARACTERS = 2_000_000
JOINED_PARTS = 512


@dataclass
class SparseRows:
    """A matrix in compressed sparse rows: row i has ``values`` at ``columns``, both from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ones(cls, lengths: np.ndarray, columns: np.ndarray, width: int) -> SparseRows:
        return cls(np.concatenate(([0], np.cumsum(lengths))), columns, np.ones(len(columns), np.int64), width)

    def rows(self) -> np.ndarray:
        """The row of each stored value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return SparseRows(starts, self.rows()[order], self.values[order], len(self.starts) - 1)

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Row by row: each value picks a row of ``other``, and the picked rows are added up."""
        counts = np.diff(other.starts)[self.columns]
        ends = np.cumsum(counts)
        picked = np.arange(counts.sum()) + np.repeat(other.starts[self.columns] - ends + counts, counts)
        cells = np.repeat(self.rows(), counts) * other.width + other.columns[picked]
        values = np.repeat(self.values, counts) * other.values[picked]
        cells, place = np.unique(cells, return_inverse=True)
        rows, columns = np.divmod(cells, max(other.width, 1))
        sums = np.zeros(len(cells), np.int64)
        np.add.at(sums, place, values)
        return SparseRows(np.searchsorted(rows, np.arange(len(self.starts))), columns, sums, other.width)


class _ByteTable:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, values: list[bytes]):
        self.lengths = np.array([len(v) for v in values], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(values), np.uint8)

    def joined(self, numbers: np.ndarray) -> bytes:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.data[np.arange(lengths.sum()) + np.repeat(self.starts[numbers] - ends + lengths, lengths)].tobytes()


@dataclass
class Alignment:
    """Tokens of both sides over consecutive parts, with the byte after each one's last."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def _over_bytes(self, ends: np.ndarray) -> SparseRows:
        size = int(ends[-1]) if len(ends) else 0
        return SparseRows.of_ones(np.diff(ends, prepend=0), np.arange(size), size)

    def overlaps(self) -> SparseRows:
        """Tokens of A by tokens of B: the number of bytes they share."""
        return self._over_bytes(self.a_ends) @ self._over_bytes(self.b_ends).transposed()

    def group_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token of A and of B."""
        ends = self.group_ends()
        return np.searchsorted(ends, self.a_ends), np.searchsorted(ends, self.b_ends)

    def shared_groups(self) -> SparseRows:
        """Tokens of A by tokens of B: one where both lie in the same group."""
        count = len(self.group_ends())
        a, b = (SparseRows.of_ones(np.ones(len(g), np.int64), g, count) for g in self.groups())
        return a @ b.transposed()


class TokenizerPair:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, piece_model: bytes):
        back = {c: b for b, c in byte_characters().items()}
        names = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(back.__getitem__, name)): i for name, i in names.items() if back.keys() >= set(name)}
        self._a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.width = self._b.get_piece_size()
        self._a_bytes = _ByteTable(sorted(ranks, key=ranks.get))
        self._b_bytes = _ByteTable([self._piece_bytes(i) for i in range(self.width)])
        size = max(len(ranks), self.width)
        self._listed = _ByteTable([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)])
        self._size = size

    def _piece_bytes(self, piece: int) -> bytes:
        name = self._b.id_to_piece(piece)
        return bytes([int(name[3:-1], 16)]) if self._b.is_byte(piece) else name.replace("▁", " ").encode()

    def _encoded(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both sides' ids of each text; each text starts with a space."""
        a = [np.array(self._a.encode_ordinary(text), np.int64) for text in texts]
        b = [np.array(ids, np.int64) for ids in self._b.encode([t[1:] for t in texts], num_threads=1)]
        return list(zip(a, b, strict=True))

    def _gives_back(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        raw = text.encode("utf-8", "surrogatepass")
        return self._a_bytes.joined(a) == raw and self._b_bytes.joined(b) == raw

    def align(self, parts: list[str]) -> tuple[Alignment, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all parts, each part's number of tokens on both sides, and whether both give its bytes back.

        Parts that a side changes have no tokens.  Each part starts with a space.  Parts that end in a visible
        character are encoded many at a time, as one text, and one by one if a side changes that text.
        """
        n_a, n_b, same = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), np.ones(len(parts), bool)
        ids = []
        for first in range(0, len(parts), JOINED_PARTS):
            some = parts[first:first + JOINED_PARTS]
            text = "".join(some)
            ends = np.cumsum([len(p.encode("utf-8", "surrogatepass")) for p in some])
            if not any(p[-1].isspace() for p in some[:-1]):
                [(a, b)] = self._encoded([text])
                if self._gives_back(text, a, b):
                    ids.append((a, b))
                    for counts, side, table in ((n_a, a, self._a_bytes), (n_b, b, self._b_bytes)):
                        last = np.searchsorted(np.cumsum(table.lengths[side]), ends, side="right")
                        counts[first:first + len(some)] = np.diff(last, prepend=0)
                    continue
            for i, (part, (a, b)) in enumerate(zip(some, self._encoded(some), strict=True), first):
                same[i] = self._gives_back(part, a, b)
                if same[i]:
                    ids.append((a, b))
                    n_a[i], n_b[i] = len(a), len(b)
        a, b = (np.concatenate([pair[i] for pair in ids] or [np.empty(0, np.int64)]) for i in (0, 1))
        return Alignment(a, np.cumsum(self._a_bytes.lengths[a]), b, np.cumsum(self._b_bytes.lengths[b])), n_a, n_b, same

    def listed_groups(self, alignment: Alignment, n_a: np.ndarray, n_b: np.ndarray) -> list[bytes]:
        """Each part's groups as text: ``a1,a2|b1;a3|b2,b3;`` with decimal ids."""
        in_a, in_b = alignment.groups()
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (in_a, in_b))
        numbers = np.concatenate((alignment.a + self._size * last_a, alignment.b + 2 * self._size * last_b))
        parts = np.concatenate((np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)))
        order = np.argsort(np.concatenate((2 * in_a, 2 * in_b + 1)), kind="stable")
        numbers, parts = numbers[order], parts[order]
        text = self._listed.joined(numbers)
        ends = np.cumsum(self._listed.lengths[numbers])
        bounds = np.concatenate(([0], ends))[np.searchsorted(parts, np.arange(len(n_a) + 1))]
        return [text[s:e] for s, e in zip(bounds[:-1], bounds[1:], strict=True)]


_pairs: dict[str, TokenizerPair] = {}


def _tokenizer_pair(byte_level: str, piece_model: bytes) -> TokenizerPair:
    """The tokenizers of two files, built once per Python process."""
    key = hashlib.sha256(byte_level.encode() + piece_model).hexdigest()
    if key not in _pairs:
        _pairs[key] = TokenizerPair(byte_level, piece_model)
    return _pairs[key]


def _vocabularies(spark: SparkSession, folder: str | None):
    """Both files, read once on the driver (a few MB of fixed size) and sent to the tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def text_parts(text: str | None) -> list[str]:
    """A space and the text, cut before each space that follows a visible character; no parts without text."""
    if not text:
        return []
    parts = PARTS.findall(" " + text)
    if len(parts) > 1 and parts[-1] == " ":  # the piece model adds no space to an empty text
        parts[-2:] = [parts[-2] + " "]
    return parts


class _Block:
    """Distinct parts of a run of texts: their figures, their groups and their links by pair of ids."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self.number: dict[str, int] = {}
        self.listed: list[bytes] = []
        self.figures = np.empty((0, 4), np.int64)  # tokens of A, tokens of B, groups, links
        self.same = np.empty(0, bool)
        self._links: list[np.ndarray] = []
        self.uses = np.empty(0, np.int64)
        self.characters = 0

    def add(self, new: list[str]) -> None:
        alignment, n_a, n_b, same = self._pair.align(new)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.listed += self._pair.listed_groups(alignment, n_a, n_b)
        links = alignment.overlaps()
        part_of_a = np.repeat(np.arange(len(new)), n_a)
        part_of_link = part_of_a[links.rows()]
        in_a, _ = alignment.groups()
        group_ends = np.diff(in_a, append=-1) != 0
        counts = [n_a, n_b, np.bincount(part_of_a[group_ends], minlength=len(new)), np.bincount(part_of_link, minlength=len(new))]
        self.figures = np.concatenate((self.figures, np.stack(counts, 1).astype(np.int64)))
        self.same = np.concatenate((self.same, same))
        self.uses = np.concatenate((self.uses, np.zeros(len(new), np.int64)))
        self._links.append(alignment.a[links.rows()] * self._pair.width + alignment.b[links.columns])

    def use(self, texts: list[list[str]]) -> tuple[list[list[int]], np.ndarray, list[str]]:
        """Numbers of each text's parts (none if a side changes one), figures and digests of groups; counts each use."""
        used, digests = [], []
        changed = set(np.flatnonzero(~self.same).tolist())
        for parts in texts:
            numbers = list(map(self.number.__getitem__, parts))
            if changed and not changed.isdisjoint(numbers):
                numbers = []
            used.append(numbers)
            digests.append(hashlib.sha256(b"".join(map(self.listed.__getitem__, numbers))[:-1]).hexdigest() if numbers else "")
        every = np.fromiter(chain.from_iterable(used), np.int64)
        self.uses += np.bincount(every, minlength=len(self.uses))
        sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(self.figures[every], 0)))
        ends = np.cumsum([len(numbers) for numbers in used])
        return used, np.diff(sums[ends], axis=0, prepend=0), digests

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of ids, how often texts link each, and the pairs of each part (starts, places)."""
        links = np.concatenate(self._links or [np.empty(0, np.int64)])
        keys, places = np.unique(links, return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, places, np.repeat(self.uses, self.figures[:, 3]))
        return keys, counts, np.concatenate(([0], np.cumsum(self.figures[:, 3]))), places.astype(np.int32)


_STAGED = ("block long, {id}n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, parts array<int>, "
           "pairs array<long>, counts array<long>, starts array<int>, places array<int>")


def _staged_schema(id_column: str, kind: str) -> str:
    return _STAGED.format(id=f"`{id_column}` {kind}, ")


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[list[str]], int]]:
    """First row, parts per text and characters of runs of whole texts."""
    first, cut, size = 0, [], 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        cut.append(text_parts(text))
        size += len(text)
        if size >= SLICE_CHARACTERS:
            yield first, cut, size
            first, cut, size = row + 1, [], 0
    if cut:
        yield first, cut, size


def _stage(docs: DataFrame, id_column: str, text_column: str, folder: str | None) -> DataFrame:
    """Figures and part numbers per text, and one row per block with the pairs of ids that its parts link."""
    files = _vocabularies(docs.sparkSession, folder)
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["block", id_column, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "parts", "pairs", "counts", "starts", "places"]

    def finished(number: int, block: _Block, id_type: pa.DataType) -> pa.RecordBatch:
        keys, counts, starts, places = block.pairs()
        nulls = [pa.nulls(1, t) for t in (id_type, *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()))]
        lists = [pa.array([v], pa.list_(t)) for v, t in ((keys, pa.int64()), (counts, pa.int64()), (starts, pa.int32()), (places, pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *nulls, *lists], names)

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizer_pair(*files.value)
        number = TaskContext.get().partitionId() << 32
        block, id_type = _Block(pair), None
        for batch in batches:
            id_type = batch.column(0).type
            for first, cut, size in _slices(batch.column(1)):
                new = list({p for parts in cut for p in parts}.difference(block.number))
                if new:
                    block.add(new)
                used, figures, digests = block.use(cut)
                rows = len(cut)
                columns = [pa.array(np.ascontiguousarray(c)) for c in figures.T]
                nulls = [pa.nulls(rows, pa.list_(t)) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, number)), batch.column(0).slice(first, rows), *columns, pa.array(digests, pa.string()),
                     pa.array(used, pa.list_(pa.int32())), *nulls], names)
                block.characters += size
                if block.characters >= BLOCK_CHARACTERS:
                    yield finished(number, block, id_type)
                    number, block = number + 1, _Block(pair)
        if block.number:
            yield finished(number, block, id_type)

    texts = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    return texts.mapInArrow(releasing(stage), _staged_schema(id_column, kind))


def alignment_figures(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well the tokens of each text's two encodings go together, by counts over all texts.

    Per row: ``n_a, n_b`` tokens, ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links
    whose pair of ids is linked as often as any pair with that id of B), ``count_sum`` (how often each link's
    pair of ids is linked in all texts, added up) and ``groups_sha256`` of the groups' ids.

    Texts are read once and staged in the shared work folder as numbers of parts.  Only counts per pair
    of ids, at most one per block and pair, are added up across blocks; they then return to their blocks.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "token_alignment")
    _stage(docs, id_column, text_column, folder).write.parquet(path)
    staged = spark.read.parquet(path)
    width = _tokenizer_pair(*_vocabularies(spark, folder).value).width
    pairs = staged.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("uses"))
    totals = pairs.groupBy("pair").agg(F.sum("uses").alias("n"))
    best = totals.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("most"))
    judged = totals.join(best, F.col("pair") % width == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    returned = (pairs.select(F.col("block").alias("to_block"), "place", "pair").join(judged, "pair")
                .select("to_block", "place", "n", "is_best"))

    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        is_block = texts.column("pairs").is_valid()
        block = texts.filter(is_block)
        texts = texts.filter(pc.invert(is_block))
        place = counts.column("place").to_numpy()
        values = np.zeros((len(place), 2), np.int64)
        values[place, 0] = counts.column("is_best").to_numpy()
        values[place, 1] = counts.column("n").to_numpy()
        starts, places = (block.column(c).combine_chunks().flatten().to_numpy() for c in ("starts", "places"))
        by_link = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(values[places], 0)))
        by_part = by_link[starts[1:]] - by_link[starts[:-1]]
        sums = np.array([by_part[p.values.to_numpy()].sum(0) for p in texts.column("parts")], np.int64).reshape(-1, 2)
        columns = {c: texts.column(c) for c in names if c in texts.column_names}
        columns |= {"n_best": pa.array(sums[:, 0]), "count_sum": pa.array(sums[:, 1])}
        return pa.table([columns[c] for c in names], names)

    kind = docs.schema[id_column].dataType.simpleString()
    return (staged.groupBy("block").cogroup(returned.groupBy("to_block"))
            .applyInArrow(add_up, f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string"))


def align_documents(docs: DataFrame, folder: str | None = None, shared_groups: bool = False,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Both encodings of each text and their links: ``(id, a, a_ends, b, b_ends, link_a, link_b, weight)``.

    ``a_ends`` and ``b_ends`` are byte offsets in a space and the text.  Link i joins token ``link_a[i]`` of A with
    token ``link_b[i]`` of B, which share ``weight[i]`` bytes or, with ``shared_groups``, lie in one group.
    """
    files = _vocabularies(docs.sparkSession, folder)
    lists = ["a", "a_ends", "b", "b_ends", "link_a", "link_b", "weight"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizer_pair(*files.value)
        none = np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, _, _, same = pair.align(text_parts(text.as_py()))
                if not same.all():
                    found = Alignment(none, none, none, none)
                links = found.shared_groups() if shared_groups else found.overlaps()
                rows.append((found.a, found.a_ends, found.b, found.b_ends, links.rows(), links.columns, links.values))
            columns = [pa.array([row[i] for row in rows], pa.list_(pa.int64())) for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *lists])

    texts = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(align, f"`{id_column}` {kind}, " + ", ".join(f"{c} array<long>" for c in lists))


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Alignment figures of every text of ``documents``."""
    return alignment_figures(read_table(spark, base, "documents"))
