"""What a Python worker keeps from task to task.

Spark uses a worker for many tasks, one stage after another. Each operator may keep one costly
object there, such as a vocabulary with the words met so far. The next operator's object takes
its place, and an operator that needs much memory but keeps nothing drops it, so that a pipeline
needs the memory of its largest stage, not of all stages together. For the same
reason a task that has read many texts gives the memory that it no longer uses back to the machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def keep(key: Hashable, make: Callable[[], T]) -> T:
    """The object kept under ``key``; if another is kept, that is dropped before this one is made."""
    if key not in _kept:
        drop()
        _kept[key] = make()
    return _kept[key]


def drop() -> None:
    """Drops what an earlier operator has kept."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Returns unused memory that the allocators of Arrow and, on Linux, of C hold on to."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
