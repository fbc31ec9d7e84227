"""Quality rules on document texts: repetition counts and compression bands.

Base counts describe each text: words, their code points, symbol characters,
repeated lines and words inside repeated ``WINDOW``-word windows.  A text
with fewer than ``LEAST_WORDS`` words, or with more than ``MOST_REPEATED``
percent of its words in repeated windows, fails at once.

The rest is judged by how well zstandard compresses it.  Repetitive text
compresses far better than prose of its length, and encoded or random data
hardly at all.  Because longer prose compresses better, too, each length has
its own band (``BANDS``).  The whole text must lie in its band, and so must
fixed pieces of ``CHUNK`` bytes holding most of it, which finds long texts
that are only partly junk.

Nulls and empty texts have zero counts and fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.memory import releasing
from skymetrics.llm.wordhash import TextBlock, gram_hashes, hash_spans, mix, text_blocks, words
from skymetrics.sources.tables import read_table

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30

# From so many bytes on: the least and the greatest ratio of size to compressed size.
BANDS = [(0, 0.0, 3.0), (128, 1.02, 3.0), (256, 1.1, 3.5), (1024, 1.25, 4.0), (4096, 1.4, 4.4), (65536, 1.5, 6.0)]
CHUNK = 4096
# A text fails when pieces with more than this share of its bytes lie outside their band.
BAD_CHUNK_SHARE = 0.3
LEVEL = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = ", ".join(f"{name} long" for name in COUNTS) + ", compression_ratio double, base_failed boolean, kept boolean"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys by row and value, and whether each equals its predecessor or successor there."""
    keys = keys ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    edge = np.zeros(min(len(keys), 1), dtype=bool)
    return order, np.concatenate((edge, same)), np.concatenate((same, edge))


def base_counts(block: TextBlock) -> np.ndarray:
    """The five counts of ``COUNTS`` for each row of a block, as columns."""
    data, offsets = block.data, block.offsets
    starts, ends, first = words(block)
    n_words = np.diff(first)

    characters = _running((data & 0xC0) != 0x80)
    chars = _running(characters[ends] - characters[starts])
    symbols = _running(_IS_SYMBOL[data])

    # lines end at a newline or with the text; those without a word don't count
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[held], line_ends[held]
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    order, repeated, _ = _seen_before(hash_spans(data, line_starts, line_ends), line_rows)
    dup_lines = np.bincount(line_rows[order[repeated]], minlength=block.rows)

    grams, gram_first = gram_hashes(hash_spans(data, starts, ends), first, WINDOW)
    gram_rows = np.repeat(np.arange(block.rows), np.diff(gram_first))
    order, after, before = _seen_before(grams, gram_rows)
    places = order[after | before]
    at = places - gram_first[gram_rows[places]] + first[gram_rows[places]]
    change = np.bincount(at, minlength=len(starts) + WINDOW + 1) - np.bincount(at + WINDOW, minlength=len(starts) + WINDOW + 1)
    covered = _running(np.cumsum(change)[:len(starts)] > 0)

    return np.stack([n_words, chars[first[1:]] - chars[first[:-1]], symbols[offsets[1:]] - symbols[offsets[:-1]],
                     dup_lines, covered[first[1:]] - covered[first[:-1]]])


def _outside(size: int, packed: int) -> bool:
    _, least, most = next(band for band in reversed(BANDS) if size >= band[0])
    return not least <= size / packed <= most


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """The ratio of a whole text, and whether it and enough of its pieces lie in their bands."""
    packed = len(compressor.compress(text))
    if not text or _outside(len(text), packed):
        return len(text) / packed, False
    if len(text) <= CHUNK:
        return len(text) / packed, True
    view = memoryview(text)
    pieces = [view[i:i + CHUNK] for i in range(0, len(text), CHUNK)]
    bad = sum(len(piece) for piece in pieces if _outside(len(piece), len(compressor.compress(piece))))
    return len(text) / packed, bad <= BAD_CHUNK_SHARE * len(text)


def _judge(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``RESULT`` for a column of texts."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    counts, ratios, kept, failed = [], [], [], []
    for block in text_blocks(texts):
        found = base_counts(block)
        base_failed = (found[0] < LEAST_WORDS) | (100 * found[4] > MOST_REPEATED * found[0])
        verdicts = [compression_verdict(block.data[a:b].tobytes(), compressor)
                    for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        counts.append(found)
        ratios += [ratio for ratio, _ in verdicts]
        failed.append(base_failed)
        kept.append(~base_failed & np.array([good for _, good in verdicts]))
    if not counts:
        return [pa.array([], kind) for kind in [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]]
    return [*(pa.array(column, pa.int64()) for column in np.concatenate(counts, axis=1)), pa.array(ratios, pa.float64()),
            pa.array(np.concatenate(failed)), pa.array(np.concatenate(kept))]


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the base counts, the ratio, ``base_failed`` and ``kept``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_judge(batch.column(1))],
                                             ["id", *COUNTS, "compression_ratio", "base_failed", "kept"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string"))
    return rows.mapInArrow(releasing(judge), f"id long, {RESULT}").withColumnRenamed("id", id_column)


def good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text is kept, with all their columns."""
    place = docs.columns.index(text_column)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_judge(batch.column(place))[-1])

    return docs.mapInArrow(releasing(choose), docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``."""
    return judge_documents(read_table(spark, base, "documents"))
