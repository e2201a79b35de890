"""Buffer pools for reusing scratch arrays across training steps.

A step holds on the order of a hundred megabytes of activations. Freeing them returns the memory to the OS, which then
has to map and zero every page again for the next step.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator
from contextlib import contextmanager
from threading import get_ident

import numpy as np

_CACHE_LINE = 64
# NumPy ufunc buffer size. NumPy copies rows shorter than this buffer before operating on them.
BufferPool = 128

# Maps each buffer name to its backing bytes and their cached array views, keyed by shape and dtype.
Memory = dict[Hashable, tuple[np.ndarray, dict[tuple, np.ndarray]]]

# Buffer pools by thread ID. Uses a plain dict because this module is pickled for the executors.
_BUFFER_POOLS: dict[int, Memory] = {}


@contextmanager
def reused_buffers(memory: Memory | None = None) -> Iterator[None]:
    """Pool :func:`get_buffer` allocations within this context. Pass ``memory`` to reuse them in later contexts."""
    _BUFFER_POOLS[get_ident()] = {} if memory is None else memory
    try:
        with np.errstate():
            np.setbufsize(BufferPool)
            yield
    finally:
        _BUFFER_POOLS.pop(get_ident(), None)


def get_buffer(name: Hashable, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Return an uninitialised array. Within :func:`reused_buffers`, it overwrites the previous buffer of that name."""
    pool = _BUFFER_POOLS.get(get_ident(), {})
    storage, views = pool.get(name, (None, {}))
    if (view := views.get((shape, dtype))) is None:
        num_bytes = math.prod(shape) * dtype.itemsize
        if storage is None or len(storage) < num_bytes:
            storage, views = pool[name] = _allocate_aligned(num_bytes), {}
        view = views[shape, dtype] = np.ndarray(shape, dtype, storage)
    return view


def thread_local_key(name: str) -> Hashable:
    """Return a per-thread key for :func:`get_buffer`, so threads that share a pool get separate buffers."""
    return name, get_ident()


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD loads do not span two cache lines."""
    copy = np.ndarray(values.shape, values.dtype, _allocate_aligned(values.nbytes))
    copy[...] = values
    return copy


def buffered_matmul(name: Hashable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` into a pooled buffer. If ``right`` is batched, ``left`` needs the same batch size."""
    return np.matmul(
        left,
        right,
        out=get_buffer(name, (*left.shape[:-1], right.shape[-1]), right.dtype),
    )


def _allocate_aligned(num_bytes: int) -> np.ndarray:
    storage = np.empty(num_bytes + _CACHE_LINE, np.uint8)
    return storage[-storage.ctypes.data % _CACHE_LINE :]
