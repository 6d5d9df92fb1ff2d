"""Memory that a Python worker keeps from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict[tuple, Any] = {}


def give_back_memory() -> None:
    """Return freed memory to the system, which shares it with Spark's JVM. The
    C library otherwise keeps it for the worker's next tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def kept_by_worker(make: Callable[..., T]) -> Callable[..., T]:
    """Keep the last result of ``make`` for its next call with equal arguments.

    A worker holds one such result in all, so a large one (a tokenizer with the
    words it has seen, a table of a model) is freed as soon as the worker turns
    to another operator.
    """
    @wraps(make)
    def get(*args: Any) -> T:
        key = (make.__module__, make.__qualname__, args)
        if key not in _kept:
            if _kept:
                _kept.clear()
                give_back_memory()
            _kept[key] = make(*args)
        return _kept[key]
    return get
