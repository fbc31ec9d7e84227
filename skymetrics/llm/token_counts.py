"""Token counts under a unigram model, computed once per shared prefix.

A text is split into pre-tokens, and each is divided into the pieces with the
greatest joint probability.  The best score of a prefix depends only on the
prefix, so the distinct pre-tokens go into a trie whose nodes keep the best
score and the number of pieces up to there; a new pre-token pays only for the
bytes after its longest known prefix.  The node of its last byte holds its
token count.

Pieces come from a rank file.  Their probabilities follow Zipf's law over the
ranks, which list merges from frequent to rare; single bytes stand first in
the file whatever their frequency and count as the rarest.  Each task has its
own trie and starts it anew beyond ``MOST_NODES`` nodes, so memory is bounded
and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.byte_bpe import SPLIT_PATTERN, read_ranks, split_pieces, vocabulary
from skymetrics.llm.memory import releasing
from skymetrics.sources.tables import read_table

MOST_NODES = 1_000_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probability of each piece, up to a constant: minus the logarithm of its place."""
    return {piece: -math.log(rank + 1 if len(piece) > 1 else len(ranks) + 1) for piece, rank in ranks.items()}


class PrefixTrie:
    """Best division of every prefix of the inserted byte strings."""

    def __init__(self, scores: dict[bytes, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self.clear()

    def clear(self) -> None:
        self._children: dict[int, int] = {}  # parent's number and byte -> node
        self._best = [0.0]
        self._counts = [0]

    def __len__(self) -> int:
        return len(self._best)

    def count(self, token: bytes) -> int:
        """Number of pieces of ``token``, inserting it if it is new.

        Of equally probable divisions the one with the longest last piece holds.
        """
        node, path = 0, [0]
        children, best, counts, scores = self._children, self._best, self._counts, self._scores
        for end, byte in enumerate(token, 1):
            key = node << 8 | byte
            node = children.get(key)
            if node is None:
                top, pieces = -math.inf, 0
                for start in range(max(0, end - self._longest), end):
                    score = scores.get(token[start:end])
                    if score is not None and best[path[start]] + score > top:
                        top = best[path[start]] + score
                        pieces = counts[path[start]] + 1
                node = children[key] = len(best)
                best.append(top)
                counts.append(pieces)
            path.append(node)
        return counts[node]


class TokenCounter:
    """Counts tokens of texts; distinct pieces of text are looked up after their first time."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._trie = PrefixTrie(zipf_scores(ranks))
        self._split = regex.compile(pattern)
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        pieces = split_pieces(text or "")
        known = self._known
        for piece in set(pieces).difference(known):
            known[piece] = sum(self._trie.count(match.encode()) for match in self._split.findall(piece))
        total = sum(map(known.__getitem__, pieces))
        if len(self._trie) > MOST_NODES:
            self._trie.clear()
            known.clear()
        return total


def count_tokens(docs: DataFrame, path: str | None = None, pattern: str = SPLIT_PATTERN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens)`` for every row; null and empty texts have no tokens."""
    lines = vocabulary(docs.sparkSession, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(read_ranks(lines.value), pattern)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([counter.count(t.as_py()) for t in batch.column(1)], pa.int64())],
                                             ["id", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
    return (rows.mapInArrow(releasing(count), f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
            .withColumnRenamed("id", id_column))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every text of ``documents``."""
    return count_tokens(read_table(spark, base, "documents"))
