"""Give memory back after each Python task.

Spark reuses its Python processes.  What a task has freed stays with the process's
allocators, so the processes of several stages together would hold far more than any
one stage needs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory of Arrow and, where the C library can do so, of everything else to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that gives memory back after its last batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            give_back()
    return run


def releasing_group(task: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """An ``applyInArrow`` function that gives memory back after each group."""
    def run(group: pa.Table) -> pa.Table:
        try:
            return task(group)
        finally:
            give_back()
    return run
