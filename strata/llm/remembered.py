"""What Python workers remember from task to task: the tables of one step at a time.

Spark keeps its workers for later jobs.  The words that one step has learned would
otherwise stay in memory beside those of every step that follows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_held: dict[tuple, object] = {}


def release_memory() -> None:
    """Hands freed memory back to the system, as far as the platform's allocator can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def remembered(make: Callable, *args):
    """``make(*args)``, made once until the worker is asked for something else."""
    key = (make, *args)
    if key not in _held:
        if _held:
            _held.clear()
            release_memory()
        _held[key] = make(*args)
    return _held[key]
