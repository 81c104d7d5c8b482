"""Memory of the Python workers, which Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Run = Callable[..., Iterator[pa.RecordBatch]]


def release() -> None:
    """Hand memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    # What numpy and Python free stays with the C library until it is asked; only glibc can be.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Run) -> Run:
    """``run``, which maps batches in a task, and at its end hands all freed memory back to the system.

    Allocators keep what was freed for the next task. Over a chain of jobs every worker would stay as large
    as its largest task has made it, beside an executor that needs the room for its own work.
    """

    @wraps(run)
    def released(*args, **options) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(*args, **options)
        finally:
            release()

    return released
